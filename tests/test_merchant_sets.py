"""Frequent merchant sets against counting every set, on orders made up for the tests."""

import itertools
import random

import pytest

from promolab.operators.merchant_sets import compare_merchant_sets
from promolab.plans import effects


@pytest.mark.parametrize("seed", [1, 2])
def test_sets_equal_counting_every_subset(spark, seed):
    rng = random.Random(seed)
    visits = {(c, "test" if c % 3 else "control", w, m) for c in range(60) for w in ("before", "after") if rng.random() < 0.8
              for m in rng.choices(range(1, 9), weights=[30, 20, 10, 5, 3, 2, 1, 1], k=rng.randint(1, 6))}
    visits = {v for v in visits if v[1:3] != ("control", "after")}
    rows = compare_merchant_sets(spark.createDataFrame(sorted(visits), "customer_id bigint, arm string, window string, merchant_id bigint"),
                                 min_customers=5, min_share=0.2).collect()
    baskets = {}
    for c, arm, window, merchant in visits:
        baskets.setdefault((arm, window), {}).setdefault(c, set()).add(merchant)
    expected = set()
    for arm in ("test", "control"):
        for size in range(1, 9):
            for chosen in itertools.combinations(range(1, 9), size):
                have = {w: {c for c, b in baskets.get((arm, w), {}).items() if b.issuperset(chosen)} for w in ("before", "after")}
                n = {w: len(baskets.get((arm, w), {})) for w in have}
                if any(len(have[w]) >= max(5, 0.2 * n[w]) for w in have):
                    expected.add((arm, ",".join(map(str, chosen)), len(have["before"]), len(have["after"]), len(have["before"] & have["after"]),
                                  *[len(have[w]) / n[w] if n[w] else None for w in have]))
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 10


def test_no_orders_have_no_sets(spark):
    assert compare_merchant_sets(spark.createDataFrame([], "customer_id bigint, arm string, window string, merchant_id bigint")).collect() == []


def test_study_orders(spark, data_root):
    rows = effects.merchant_switching_patterns(spark, f"{data_root}/sf0.01").collect()
    assert {r.arm for r in rows} == {"test", "control"} and all(max(r.customers_before, r.customers_after) >= 5 for r in rows)
