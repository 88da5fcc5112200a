"""Periodic runs against a search of every period, on word lists made up for these tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from promolab.llm.periodic_runs import collapse_runs, drop_repeats, find_runs, summarize_runs


def slow_runs(words, min_words, min_exponent):
    found = set()
    for period in range(1, len(words)):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[at:stop + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if stop > at and len(run) >= max(min_words, min_exponent * period) and not smaller:
                found.add((at, len(run), period))
            at = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@st.composite
def repetitive(draw):
    words = draw(st.lists(st.integers(0, 2), max_size=40))
    for _ in range(draw(st.integers(0, 2))):
        words += draw(st.lists(st.integers(0, 3), min_size=1, max_size=6)) * draw(st.integers(1, 7))
    return words


@settings(max_examples=500, deadline=None)
@given(repetitive(), st.sampled_from([2, 8, 24]), st.sampled_from([2, 3]))
def test_every_run_is_found(words, min_words, min_exponent):
    runs = find_runs(words, min_words, min_exponent)
    assert runs == slow_runs(words, min_words, min_exponent)
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    assert drop_repeats(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_documents_with_odd_texts(spark):
    texts = [None, "", " \n\t", "x " * 30, "x " * 23, "start " + "a\tb  c\n" * 10 + "end", "no runs here", "x " * 30,
             "w " * 100_000 + "é 😀"]
    docs = spark.createDataFrame([(i % 8, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = summarize_runs(docs).collect()
    assert len(found) == len(texts)
    by_id = {r.doc_id: r for r in found if r.length != 100_000}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    nothing = (0, None, None, None, None, digest(""))
    assert all(tuple(by_id[i])[1:] == (*nothing, digest("")) for i in (0, 1, 2))
    assert tuple(by_id[3])[1:] == (1, 0, 30, 1, 30_000, digest("0,30,1\n"), digest("x"))
    assert by_id[4].n_runs == 0
    assert tuple(by_id[5])[1:] == (1, 1, 30, 3, 10_000, digest("1,30,3\n"), digest("start a b c end"))
    assert tuple(by_id[6])[1:] == (*nothing, digest("no runs here"))
    assert [r.exponent_milli for r in found if r.length == 100_000] == [100_000_000]
    assert collapse_runs(docs, into="runs").columns == docs.columns
    assert summarize_runs(docs.limit(0)).collect() == []
