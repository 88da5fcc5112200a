"""Text operators against brute force on small documents made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from promolab.llm import decontaminate, mixing, near_duplicates, pii, quality, repeated_passages, secret_scan, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentence(rng, n) for n in (1, 3, 40, 90, 200, 60)]
    near = base[3].split()
    near[50] = "changed"
    passage = sentence(rng, 30)
    return [None, "", " \n\t ", *base, base[2], base[2].upper(), " ".join(near),
            sentence(rng, 20) + passage + sentence(rng, 20), "É " + passage + passage, "x y z " * 2000, "a" * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    def shingles(t):
        words = WORD.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, words=4).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def without_repeats(texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = set()
        for a in range(len(raw) - 99):
            if raw[a:a + 100] in seen:
                gone.update(range(a, a + 100))
            seen.add(raw[a:a + 100])
        want[i] = bytes(b for k, b in enumerate(raw) if k not in gone)
    return want


def test_repeats_equal_brute_force(docs, texts):
    want = without_repeats(texts)
    assert {r.doc_id: bytes(r.kept_text) for r in repeated_passages.remove_repeats(docs).collect()} == want


def test_no_task_merges_all_excerpts_of_a_common_passage(spark, monkeypatch):
    merged_blocks, limit = repeated_passages.merged_blocks, 6000

    def bounded(shards):
        assert sum(len(order) for order, _, _ in shards) <= 1.1 * limit
        return merged_blocks(shards)

    monkeypatch.setattr(repeated_passages, "merged_blocks", bounded)
    monkeypatch.setattr(repeated_passages, "MERGE_BYTES", limit)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
    rng = random.Random(8)
    passage, beside = sentence(rng, 40), [sentence(rng, 12) for _ in range(40)]
    texts = [rng.choice(beside)[-rng.randint(5, 50):] + passage + rng.choice(beside)[:rng.randint(5, 50)] for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept_text) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == without_repeats(texts)


def test_repeats_in_texts_longer_than_an_anchor_position(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_PLACE", np.uint64((1 << 12) - 1))
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 1000)
    rng = random.Random(9)
    passages = [sentence(rng, 50) for _ in range(60)]
    texts = [" ".join(passages), *passages[::7], sentence(rng, 900) + passages[3] + passages[50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept_text) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == without_repeats(texts)


def test_documents_without_id_come_last_among_repeats(spark):
    rng = random.Random(10)
    passage, other = sentence(rng, 40), sentence(rng, 40)
    docs = spark.createDataFrame([(None, passage), (1, passage), (2, passage), (None, other + passage)],
                                 "doc_id long, text string")
    found = [(r.doc_id, bytes(r.kept_text).decode()) for r in repeated_passages.remove_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, ""), (1, passage), (2, ""), (None, other)], key=str)


def test_merged_shards_find_the_same_blocks_as_one():
    rng = random.Random(1)
    parts = [bytes(rng.choices(b"ab", k=60)) + b"common passage " * 8 for _ in range(12)]
    one = repeated_passages.merged_blocks([repeated_passages.shard_transform(parts)])
    many = repeated_passages.merged_blocks([repeated_passages.shard_transform(parts[i:i + 3]) for i in range(0, 12, 3)])

    def groups(found):
        out = {}
        for position, block in zip(*found, strict=True):
            out.setdefault(int(block), set()).add(int(position))
        joined = b"\xff".join([*parts, b""])
        return {frozenset(g) for g in out.values() if b"\xff" not in joined[min(g):min(g) + 100]}

    assert groups(one) == groups(many) != set()


def test_rule_statistics_and_empty_texts(docs, texts):
    rows = {r.doc_id: r.rules for r in quality.judge_quality(docs, None).collect()}
    assert [rows[i].n_words for i in range(len(texts))] == [len(WORD.findall(t or "")) for t in texts]
    assert not rows[0].kept and rows[len(texts) - 2].base_failed and rows[6].kept


def test_benchmark_passage_with_edits_is_found(spark):
    rng = random.Random(5)
    item = sentence(rng, 40)
    edited = item[:50] + "X" + item[51:120] + item[121:]
    docs = spark.createDataFrame([(1, "before " + edited.upper() + " after"), (2, sentence(rng, 300)), (3, None)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r.doc_id: [p.item_id for p in r.passages] for r in decontaminate.find_passages(docs, bench).collect()}
    assert found == {1: [7], 2: [], 3: []}


def test_accented_benchmark_passage_in_capitals_is_found():
    rng = random.Random(6)
    item = " ".join(w + rng.choice(["é", "ß", "ı", "ö", "ж"]) for w in sentence(rng, 40).split())
    index = decontaminate.PassageIndex.build([(7, item.encode())])
    before, copy = "İẞK ".encode() * 20, item.upper().encode()
    (found,), = index.search([before + copy + b" after"])
    assert found == {"item_id": 7, "start": len(before), "stop": len(before + copy), "edits": 0}


def test_pseudonyms_keep_format_and_link_equal_values():
    # Made-up personal data; the second card number has a wrong check digit.
    text = "a.b1@mail.test 4111 1111 1111 1111 4111111111111112 2024-02-29 2023-02-29 10.0.0.1 +1 (212) 555-0100"
    new, found = pii.pseudonymize_text(text, b"k")
    assert found == {"email": 1, "phone": 1, "date": 1, "ip": 1, "social": 0, "card": 1, "account": 0}
    assert "4111111111111112" in new and "2023-02-29" in new and "4111 1111 1111 1111" not in new
    card = re.sub(r"\D", "", re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0])
    assert pii.check_digit(card[:-1]) == int(card[-1])
    assert pii.pseudonymize_text("4111111111111111", b"k")[0] == card
    assert sorted(pii.permute(i, 97, b"k", "x") for i in range(97)) == list(range(97))


@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "4111111111111111"])
@pytest.mark.parametrize("beside", ["{} 12/27", "{} 123", "7 {}", "5678 {}", "12/27 {} 123", "{} 2024-02-29", "1234 5678 {} 99 1"])
def test_card_beside_other_numbers_gets_the_same_pseudonym(card, beside):
    # Well-known test card numbers, with made-up numbers beside them.
    alone, _ = pii.pseudonymize_text(card, b"k")
    new, found = pii.pseudonymize_text(beside.format(card), b"k")
    day, n_days = pii.pseudonymize_text("2024-02-29", b"k")
    assert new == beside.replace("2024-02-29", day).format(alone) != beside.format(card)
    assert found["card"] == 1 and found["date"] == ("2024" in beside) * n_days["date"]


def test_secret_spans(spark):
    # Invented credentials.
    text = 'é api_key: "abcdefgh12" token=short AKIAABCDEFGHIJKL ' + "0f" * 16 + " kT9xQ2mZ7vB4nL8wR1yC5dH3"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, two = (r.secrets for r in secret_scan.find_secrets(docs, dict.fromkeys(range(6), 15)).orderBy("doc_id").collect())
    assert (one.n_assign, one.n_access, one.n_hex, one.n_random) == (1, 1, 1, 1)
    fixed = ",".join(s for s in one.spans.split(",") if not s.startswith("random"))
    assert one.base_sha256 == hashlib.sha256(fixed.encode()).hexdigest() and two.spans == ""


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = toxicity.toxicity_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    n = Counter((r.toxic, r.predicted) for r in scores.where("held_out").join(labels, "doc_id").collect())
    assert n[0, 1] <= 0.02 * (n[0, 0] + n[0, 1]) and n[1, 1] >= 0.75 * (n[1, 0] + n[1, 1])


def test_mix_reaches_targets(spark):
    rows = [(i, "big" if i % 3 else None, 1 + i % 40, 1.0 + i % 2) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, preference double")
    taken = Counter()
    for r in mixing.mix_sources(sized).collect():
        assert 0 <= r.copies <= 2
        taken[r.source, r.target] += r.copies * r.size
    assert len(taken) == 2 and all(abs(words - target) <= 20 for (_, target), words in taken.items())
    assert mixing.mix_sources(sized.limit(0)).count() == 0
