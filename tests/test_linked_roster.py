"""Arms drawn by linked group, on groups made up for the tests."""

import numpy as np
import pytest

from promolab.functions.balancing import balance
from promolab.operators.planning import split_groups
from promolab.plans import next_campaign


@pytest.mark.parametrize("seed", range(20))
def test_totals_differ_by_a_few_of_the_largest(seed):
    rng = np.random.default_rng(seed)
    measures = np.column_stack([rng.integers(1, 9, 500), rng.poisson(2, 500), rng.pareto(1.5, 500) * 50])
    arms = balance(measures, np.zeros(500), rng, True)
    assert set(arms) == {-1, 1}
    assert (np.abs(arms @ measures) <= 3 * measures.max(axis=0) + 1e-6).all()


def test_undecided_rows_keep_the_totals_even():
    rng = np.random.default_rng(1)
    measures = rng.normal(size=(90, 3))
    leaning = balance(measures, np.zeros(90), rng, False)
    assert (np.abs(leaning) < 1).sum() <= 3 and leaning @ measures == pytest.approx([0, 0, 0], abs=1e-9)


def test_every_group_can_get_either_arm():
    measures = np.column_stack([np.ones(9), np.arange(9)])
    arms = [balance(measures, np.zeros(9), np.random.default_rng(s), True) for s in range(400)]
    assert np.abs(np.mean(arms, axis=0)).max() < 0.25


def test_splitting_in_shares_stays_within_the_bound(spark, monkeypatch):
    monkeypatch.setattr("promolab.operators.planning.GROUPS_PER_TASK", 50)
    groups = spark.createDataFrame([(i, 1 + i % 4, float(i * i % 97)) for i in range(600)], "group_id bigint, customers bigint, gmv double")
    rows = split_groups(groups, ("customers", "gmv"), 1).join(groups, "group_id").toPandas()
    again = split_groups(groups.repartition(3), ("customers", "gmv"), 1).toPandas().set_index("group_id").arm
    assert len(rows) == 600 and (rows.set_index("group_id").arm.sort_index() == again.sort_index()).all()
    totals = rows.groupby("arm")[["customers", "gmv"]].sum()
    assert abs(totals.customers.diff().iloc[1]) <= 2 * 4 and abs(totals.gmv.diff().iloc[1]) <= 2 * 96


def test_roster_keeps_groups_whole_and_arms_alike(spark, data_root):
    rows = next_campaign.assign_linked_groups(spark, f"{data_root}/sf0.01").toPandas()
    rows["gmv_before"] = rows.gmv_before.astype(float)
    assert rows.customer_id.is_unique and set(rows.arm) == {"test", "control"}
    assert (rows.groupby("group_id").arm.nunique() == 1).all() and (rows.group_id <= rows.customer_id).all()
    assert (rows.group_id.value_counts() > 1).any()
    groups = rows.assign(customers=1).groupby(["group_id", "arm"], as_index=False)[["customers", "orders_before", "gmv_before"]].sum()
    groups = groups.drop(groups.gmv_before.idxmax())
    totals = groups.groupby("arm")[["customers", "orders_before", "gmv_before"]].sum()
    largest = groups[["customers", "orders_before", "gmv_before"]].max()
    assert ((totals.loc["test"] - totals.loc["control"]).abs() <= 3 * largest + 0.01).all()
