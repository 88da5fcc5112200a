"""Boxplots, histograms, approximate quantiles and the KS distance."""

import math
import random

import pytest

from promolab.operators import distributions


def test_boxplot_example(spark):
    values = spark.createDataFrame([("test", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "arm string, value double")
    row = distributions.boxplot_stats(values, "value", ["arm"]).collect()[0]
    assert (row.q1, row.median, row.q3) == pytest.approx((2.75, 4.5, 6.25))
    assert (row.lower_fence, row.upper_fence) == pytest.approx((-2.5, 11.5))
    assert (row.lower_whisker, row.upper_whisker, row.n_outliers) == (1.0, 7.0, 1)
    outliers = distributions.boxplot_outliers(values, "value", ["arm"]).collect()
    assert [(r.value, r.side) for r in outliers] == [(100.0, "high")]


def test_boxplot_ignores_nulls(spark):
    values = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0)], "arm string, value double")
    row = distributions.boxplot_stats(values, "value", ["arm"]).collect()[0]
    assert row.n == 2 and row.median == pytest.approx(2.0)


def test_histogram_shares_bins_between_arms(spark):
    values = spark.createDataFrame([("test", 5.0), ("test", 15.0), ("control", 35.0)], "arm string, ticket double")
    rows = {(r.arm, r.bin): r for r in distributions.histogram(values, "ticket", 10.0).collect()}
    assert set(rows) == {(a, b) for a in ("test", "control") for b in (0, 1, 3)}
    assert rows[("test", 3)].customers == 0
    assert rows[("test", 3)].cum_share == pytest.approx(1.0)
    assert rows[("control", 1)].cum_share == pytest.approx(0.0)


def _rank_ok(sorted_values, value, target_rank, tolerance):
    low = sum(1 for v in sorted_values if v < value)
    high = sum(1 for v in sorted_values if v <= value) - 1
    return low - tolerance <= target_rank <= high + tolerance


def test_approx_deciles_within_rank_tolerance(spark):
    rng = random.Random(7)
    data = [("test", rng.lognormvariate(3, 1)) for _ in range(3000)] + [("test", 50.0)] * 200
    values = spark.createDataFrame(data, "arm string, ticket double")
    rows = distributions.approx_deciles(values, "ticket", ["arm"]).orderBy("d").collect()
    ordered = sorted(v for _, v in data)
    n = len(ordered)
    assert [r.d for r in rows] == list(range(1, 10))
    assert all(a.value <= b.value for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert _rank_ok(ordered, r.value, r.d * n / 10, 0.01 * n)


def test_approx_quartiles_within_rank_tolerance(spark):
    rng = random.Random(11)
    data = [("control", float(rng.randint(0, 500))) for _ in range(5000)]
    values = spark.createDataFrame(data, "arm string, ticket double")
    row = distributions.boxplot_stats(values, "ticket", ["arm"], exact=False).collect()[0]
    ordered = sorted(v for _, v in data)
    n = len(ordered)
    for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert _rank_ok(ordered, q, p * (n - 1), 0.01 * n)


def brute_force_ks(test, control):
    best = 0.0
    for v in set(test) | set(control):
        ft = sum(1 for x in test if x <= v) / len(test)
        fc = sum(1 for x in control if x <= v) / len(control)
        best = max(best, abs(ft - fc))
    return best


def test_ks_matches_brute_force(spark):
    rng = random.Random(3)
    test = [float(rng.randint(0, 60)) for _ in range(400)]
    control = [float(rng.randint(5, 70)) for _ in range(300)]
    values = spark.createDataFrame([("test", v) for v in test] + [("control", v) for v in control],
                                   "arm string, ticket double")
    row = distributions.ks_statistic(values, "ticket", partitions=7).collect()[0]
    assert (row.n_test, row.n_control) == (400, 300)
    assert row.ks_d == pytest.approx(brute_force_ks(test, control))


def test_ks_null_without_one_arm(spark):
    values = spark.createDataFrame([("test", 1.0), ("test", 2.0)], "arm string, ticket double")
    row = distributions.ks_statistic(values, "ticket").collect()[0]
    assert row.n_control == 0 and row.ks_d is None


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_exact_quantiles_equal_full_sort(spark, accuracy):
    from promolab.operators.quantiles import exact_quantiles
    rng = random.Random(5)
    rows = []
    for group, n in (("a", 20_000), ("b", 7), ("c", 1), ("d", 2_000)):
        rows += [(group, float(rng.randint(0, 300)) if rng.random() < 0.5 else rng.random() * 300) for _ in range(n)]
    rows += [("a", None)] * 10
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", ["g"], probs, accuracy=accuracy).collect()}
    for group in ("a", "b", "c", "d"):
        ordered = sorted(v for g, v in rows if g == group and v is not None)
        assert got[group].n == len(ordered)
        for i, p in enumerate(probs):
            pos = p * (len(ordered) - 1)
            lo, hi = ordered[math.floor(pos)], ordered[math.ceil(pos)]
            assert getattr(got[group], f"q{i}") == pytest.approx(lo + (pos - math.floor(pos)) * (hi - lo), rel=1e-12)


def test_approx_distinct_buyers_within_five_percent(spark, data_root):
    from promolab.plans import distributions as jobs
    from promolab.plans import headline
    data_dir = f"{data_root}/sf0.01"
    approx = {(r.period, r.arm): (r.orders, r.buyers) for r in jobs.approx_distinct_buyers(spark, data_dir).collect()}
    exact = {(r.period, r.arm): (r.orders, r.buyers) for r in headline.purchase_frequency(spark, data_dir).collect()
             if r.orders > 0}
    assert set(approx) == set(exact)
    for key, (orders, buyers) in exact.items():
        assert approx[key][0] == orders
        assert abs(approx[key][1] - buyers) <= 0.05 * buyers
