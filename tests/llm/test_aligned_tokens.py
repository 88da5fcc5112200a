"""Token alignment against whole-text encodings and plain counting, on texts made up for these tests."""

import hashlib
import os
import random
from collections import Counter

import pytest

from promolab.llm import token_alignment as alignment

JSON_PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
A_PATH = f"{os.environ['TOKENIZER_DIR']}/{alignment.BYTE_LEVEL_FILE}"
B_PATH = f"{os.environ['TOKENIZER_DIR']}/{alignment.PIECE_FILE}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = "unbelievable tokenization straße naïve 漢字 x 1234567 e.g. don't 😀".split()
    return [None, "", " ", "plain words", "two  spaces\n\n and\ttabs ", "<|endoftext|> and </s> are text",
            "a lower▁block is not kept", "é" * 50, " ".join(rng.choices(words, k=400)), "plain words"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, alignment string")


def slow_groups(text):
    """Groups of ids by looking at every byte of the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text or "▁" in text:
        return []
    tokenizer = Tokenizer.from_file(JSON_PATH)
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode(" " + text, add_special_tokens=False)
    # Each character of a byte-level token stands for one byte.
    a = [(i, len(token)) for i, token in zip(encoded.ids, encoded.tokens, strict=True)]
    model = SentencePieceProcessor(model_file=B_PATH)
    b = [(i, 1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode())) for i in model.encode(text)]
    groups, now, a_end, b_end = [], ([], []), 0, 0
    for byte in range(1, len((" " + text).encode()) + 1):
        ends = 0
        if a and a_end + a[0][1] == byte:
            i, size = a.pop(0)
            a_end, ends = a_end + size, ends + 1
            now[0].append(i)
        if b and b_end + b[0][1] == byte:
            i, size = b.pop(0)
            b_end, ends = b_end + size, ends + 1
            now[1].append(i)
        if ends == 2:
            groups.append(now)
            now = ([], [])
    return groups


def test_groups_links_and_counts_equal_a_slow_version(spark, texts, docs, tmp_path):
    docs.drop("alignment").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in alignment.tokenizer_agreement(spark, str(tmp_path)).collect()}
    groups = [slow_groups(t) for t in texts]
    links = [[(a[-1], b[-1]) for a, b in g] for g in groups]
    counts = Counter(pair for one in links for pair in one)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    for i, (own, pairs) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert tuple(found[i]) == (
            i, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs),
            sum(counts[p] == top[p[1]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(written.encode()).hexdigest() if own else "")


def test_long_texts_are_encoded_in_parts_without_a_difference(texts):
    vocabularies = alignment.byte_level_vocabulary(A_PATH), alignment.piece_vocabulary(B_PATH)
    text = " ".join(t for t in texts if t and "▁" not in t)
    assert len(list(alignment.parts(text, 40))) > 20
    assert alignment.align(text, *vocabularies, size=40) == alignment.align_part(text, *vocabularies)


def test_other_columns_stay_and_empty_tables_work(docs):
    aligned = alignment.align_tokens(docs, A_PATH, B_PATH)
    assert aligned.columns == docs.columns
    assert len(aligned.where("alignment.groups is not null").collect()) == docs.count()
    assert alignment.align_tokens(docs.limit(0), A_PATH, B_PATH).collect() == []


def test_no_documents_have_no_links(spark, docs, tmp_path):
    docs.drop("alignment").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.tokenizer_agreement(spark, str(tmp_path)).collect() == []


def test_links_are_scored_without_passing_them_to_python(spark):
    linked = spark.createDataFrame([(1, [7, 7, 8], [3, 3, 3]), (2, [8], [3]), (3, [], [])],
                                   "row long, a_links array<int>, b_links array<int>").localCheckpoint()
    scores = alignment.score_links(linked, alignment.count_links(linked).localCheckpoint())
    assert "Python" not in scores._jdf.queryExecution().executedPlan().toString()
    # 7 and 8 are linked to 3 twice each.
    assert sorted(map(tuple, scores.collect())) == [(1, 3, 6), (2, 1, 2)]
