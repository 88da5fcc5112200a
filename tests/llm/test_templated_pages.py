"""Near duplicates among pages that share a template, made up for these tests."""

import random

import numpy as np
import pytest

from promolab.llm import near_duplicates as near


def word_list(rng, n):
    return ["".join(rng.choices("abcdefghijklmnopqrstuvw", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def pages():
    """500 pages with the same 100 words first, and a copy of every 25th page with one word changed."""
    rng = random.Random(8)
    template = word_list(rng, 100)
    own = [template + word_list(rng, 100) for _ in range(500)]
    changed = [[*words[:150], "changed", *words[151:]] for words in own[::25]]
    return [" ".join(words) for words in own + changed]


def test_only_likely_pairs_are_compared(spark, pages, monkeypatch):
    compared = {}
    in_blocks = near.in_blocks

    def counted(members, sizes, group):
        blocks = in_blocks(members, sizes, group)
        compared[group] = blocks.count()
        return blocks

    monkeypatch.setattr(near, "in_blocks", counted)
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near.group_near_duplicates(docs, words=4).collect()}
    assert found == {i: (i - 500) * 25 if i >= 500 else i for i in range(len(pages))}
    # All pairs of templated pages would be over 100,000.
    assert compared["cluster"] < 100 and compared["bucket"] < 2 * len(pages)


def test_pairs_at_the_limit_share_buckets_and_look_likely():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(1000):
        # 80 shared of 100: exactly the limit.
        keys = rng.integers(0, 2 ** 63, 100, dtype=np.uint64)
        sets += [keys[:90], keys[10:]]
    registers = near.sketches(sets)
    bands = near.band_keys(registers)
    shared = (bands[::2] == bands[1::2]).any(axis=1)
    kept = registers[:, :near.KEPT_REGISTERS]
    likely = (kept[::2] == kept[1::2]).mean(axis=1) >= near.LIKELY_SHARE
    assert (shared & likely).mean() > 0.99
