"""Offers under a budget, against every possible choice on small cases made up for the tests."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from promolab.operators.allocation import CELL, CONTROL, Offer, allocate, spend
from promolab.plans import next_campaign

OFFERS = [Offer("percent", 10), Offer("percent", 20), Offer("fixed", 10)]


@pytest.mark.parametrize("seed", range(30))
def test_choice_is_nearly_the_best(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 4, 3)
    effects = pd.DataFrame([(k, 0, 0, n, o.name, rng.normal(3, 4), rng.choice([0.0, *rng.uniform(0, 5, 4)]))
                            for k, n in enumerate(sizes) for o in OFFERS],
                           columns=[*CELL, "part", "customers", "offer", "gain", "cost"])
    budget = rng.uniform(0, 12)
    terms = {(r.last, r.offer): (r.gain, r.cost) for r in effects.itertuples()} | {(k, None): (0, 0) for k in range(3)}
    people = [k for k, n in enumerate(sizes) for _ in range(n)]
    totals = [np.sum([terms[k, o] for k, o in zip(people, choice, strict=True)], axis=0)
              for choice in itertools.product([None, *[o.name for o in OFFERS]], repeat=len(people))]
    best = max(gain for gain, cost in totals if cost <= budget)
    gain = cost = 0.0
    for row in spend(effects, budget).itertuples():
        for offer, n in ((row.upgraded, row.n_upgraded), (row.offer, sizes[row.last] - row.n_upgraded)):
            own = terms[row.last, offer if isinstance(offer, str) else None]
            gain, cost = gain + n * own[0], cost + n * own[1]
    assert cost <= budget and gain >= best - effects.gain.abs().max()


def test_offers_go_where_they_work_and_own_outcomes_do_not_count(spark):
    # Only frequent customers spend more with a coupon, 30 on average, at a cost of 5.
    names = [CONTROL, *[o.name for o in OFFERS]]
    people = spark.range(4000).select(
        F.col("id").alias("customer_id"), (F.col("id") % 2 * 4).alias("n_last"), F.lit(1).alias("n_earlier"),
        F.element_at(F.array(*map(F.lit, names)), (F.xxhash64("id") % 4 + 4).cast("int") % 4 + 1).alias("received"))
    coupon = F.col("received") != CONTROL
    people = (people.withColumn("gmv", F.when(coupon & (F.col("n_last") > 0), 40).otherwise(10))
              .withColumn("discount", F.when(coupon, 5).otherwise(0)))
    rows = allocate(people, OFFERS, 5000.0).toPandas()
    assert len(rows) == 12_000
    chosen = rows[rows.chosen]
    assert (chosen.customer_id % 2 == 1).all() and chosen.customer_id.is_unique
    assert chosen.expected_cost.sum() <= 5000 and len(chosen) == pytest.approx(1000, abs=5)
    changed = people.withColumn("gmv", F.when(F.col("customer_id") == 8, 99_999).otherwise(F.col("gmv")))
    own = rows[rows.customer_id == 8].set_index(["coupon_type", "coupon_value"]).expected_gain.sort_index()
    other = allocate(changed, OFFERS, 5000.0).where("customer_id = 8").toPandas()
    assert own.equals(other.set_index(["coupon_type", "coupon_value"]).expected_gain.sort_index())


def test_budget_of_the_last_campaign_holds(spark, data_root, tmp_path):
    rows = next_campaign.allocate_coupon_budget(spark, f"{data_root}/sf0.01", output_dir=str(tmp_path)).toPandas()
    assert (rows.groupby("customer_id").size() == 4).all() and rows.expected_cost.min() >= 0
    assert rows.expected_gain.nunique() > 4 and not rows.isna().any().any()
    chosen = rows[rows.chosen]
    assert len(chosen) and chosen.customer_id.is_unique
    assert spark.read.parquet(str(tmp_path / "send_list")).count() == len(chosen)
