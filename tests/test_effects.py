"""Effect measures against direct calculations, on customers made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolab.functions.simplex import mixing_weights
from promolab.operators import survival
from promolab.plans import effects, streams
from promolab.sources.calendar import load_calendar
from promolab.streaming import effect_monitor
from tests import builders
from tests.builders import purchase, roster, ts


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 9), st.integers(1, 12), st.booleans())
def test_weights_are_the_closest_mix(seed, months, cities, reachable):
    rng = np.random.default_rng(seed)
    series = rng.normal(size=(months, cities))
    target = series @ rng.dirichlet(np.ones(cities)) if reachable else rng.normal(size=months)
    weights = mixing_weights(series, target)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    # Moving weight to any single city brings the mix no closer.
    slope = series.T @ (series @ weights - target)
    assert (slope - slope @ weights).min() > -1e-6


def test_equally_close_mixes_share_weight():
    twins = np.array([[1.0, 1.0, 5.0], [2.0, 2.0, 1.0]])
    assert mixing_weights(twins, np.array([1.0, 2.0])) == pytest.approx([0.5, 0.5, 0.0], abs=1e-6)


def test_synthetic_control_recovers_the_mix_and_the_effect(spark, tmp_path):
    # Test customers order as 1/4 of city a and 3/4 of city b until the campaign adds one order each.
    orders, people = [], []

    def order(customer, month, times):
        for _ in range(times):
            orders.append(purchase(len(orders), customer, f"2023-{month:02d}-05 10:00:00" if month < 13 else "2024-01-05 10:00:00", "5"))

    for customer in range(1, 13):
        city = "A" if customer > 8 else "b "
        people.append((customer, ts("2022-01-01 00:00:00"), city if customer > 4 else "elsewhere", "standard", None, None, None))
        for month in range(1, 14):
            a, b = 4 * (month % 3), 4 * (month % 4)
            order(customer, month, (a + 3 * b) // 4 + (month == 13) if customer <= 4 else a if city == "A" else b)
    folder = builders.write_study(spark, str(tmp_path / "study"), orders, roster(range(1, 5), range(5, 13)), shoppers=people)
    rows = {r.period: r for r in effects.synthetic_control_report(spark, folder, output_dir=str(tmp_path / "out")).collect()}
    weights = {r.city: r.weight for r in spark.read.parquet(str(tmp_path / "out/weights")).collect()}
    assert weights == pytest.approx({"a": 0.25, "b": 0.75}, abs=1e-5)
    assert len(rows) == 18 and rows["2024-01"].gap == pytest.approx(1, abs=1e-4)
    assert [rows[f"2023-{m:02d}"].gap for m in range(1, 13)] == pytest.approx([0] * 12, abs=1e-4)
    assert [p for p, r in rows.items() if r.campaign] and not rows["2023-12"].campaign and rows["2024-01"].campaign
    one_arm = builders.write_study(spark, str(tmp_path / "one"), orders, roster(range(1, 5), []), shoppers=people)
    assert effects.synthetic_control_report(spark, one_arm).collect() == []


def test_lifetimes_end_with_the_sixtieth_idle_date(spark):
    calendar = load_calendar(spark.createDataFrame(builders.monthly_calendar(), "period string, period_idx int, start_date date, end_date date"))
    rows = [(1, "2024-01-01 23:59:59"), (1, "2024-03-01 00:00:00"),  # 59 idle dates, then the 60th on April 30
            (2, "2024-01-01 08:00:00"), (2, "2024-03-02 00:00:00"),  # 60 idle dates
            (3, "2024-01-31 08:00:00"), *[(3, f"2024-0{m}-15 08:00:00") for m in range(2, 7)],
            (4, "2024-02-01 00:00:00"), (5, "2024-01-05 00:00:00")]
    counted = spark.createDataFrame([(c, ts(t)) for c, t in rows], "customer_id bigint, order_ts timestamp_ntz")
    arms = spark.createDataFrame([(1, "test"), (2, "test"), (3, "control"), (4, "test")], "customer_id bigint, arm string")
    found = survival.observed_lifetimes(counted, arms, calendar["2024-01"], dt.date(2024, 6, 30)).collect()
    assert {tuple(r) for r in found} == {(1, "test", 120, True), (2, "test", 60, True), (3, "control", 151, False)}


def test_log_rank_equals_a_direct_sum(spark):
    rng = np.random.default_rng(2)
    people = [(int(c), "test" if c % 2 else "control", int(rng.integers(60, 75)), bool(rng.random() < 0.7)) for c in range(120)]
    risks = survival.risk_sets(spark.createDataFrame(people, "customer_id bigint, arm string, day int, lapsed boolean"))
    expected = variance = 0.0
    for day in {p[2] for p in people if p[3]}:
        there = [p for p in people if p[2] >= day]
        n, n_test = len(there), sum(p[1] == "test" for p in there)
        gone = sum(p[2] == day and p[3] for p in there)
        expected += gone * n_test / n
        variance += gone * n_test / n * (1 - n_test / n) * (n - gone) / (n - 1) if n > 1 else 0
    observed = sum(p[3] for p in people if p[1] == "test")
    found = survival.log_rank_test(risks).first()
    assert (found.lapsed_test, found.expected_test) == (observed, pytest.approx(expected))
    assert found.chi_squared == pytest.approx((observed - expected) ** 2 / variance) and 0 < found.p_value < 1


def test_bounds_rarely_fail_without_an_effect():
    # Both arms rise at the same pace; the gap is read every day and stops at the first alarm.
    rng = np.random.default_rng(5)
    days, customers, alarms = 31, np.array([400, 300]), 0
    pace = np.full(days + 1, 0.02)
    pace[-1] = 1 - pace[:-1].sum()
    for _ in range(400):
        shares = np.array([rng.multinomial(n, pace)[:-1].cumsum() / n for n in customers])
        covariance = effect_monitor.gap_covariance(shares, customers)
        error = np.sqrt(np.diag(covariance))
        factor = effect_monitor.simultaneous_factor(covariance, draws=20_000)
        alarms += bool((np.abs(shares[0] - shares[1]) > factor * error).any())
    assert alarms / 400 < 0.09
    assert effect_monitor.simultaneous_factor(np.eye(1)) == pytest.approx(1.96, rel=0.01)
    assert effect_monitor.simultaneous_factor(np.zeros((3, 3))) == 0


def test_effect_monitor_over_batches_and_replays_equals_counting(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    expected = {r.date: tuple(r) for r in streams.sequential_effect_monitor(spark, folder, out_dir=str(tmp_path / "once")).collect()}
    study = effects.open_study(spark, folder)
    orders = study.counted().where("order_ts >= '2023-12-01' and order_ts < '2024-02-01'").join(study.roster, "customer_id")
    per_customer = {}
    for r in orders.collect():
        before, since = per_customer.setdefault(r.customer_id, (r.arm, [], []))[1:]
        (since if r.order_ts >= dt.datetime(2024, 1, 1) else before).append(r.order_ts.date())
    sizes = {r.arm: r["count"] for r in study.roster.groupBy("arm").count().collect()}
    assert len(expected) == 31
    for date, row in expected.items():
        shares = [sum(a == arm and sum(d <= date for d in since) > len(before) for a, before, since in per_customer.values()) / sizes[arm]
                  for arm in ("test", "control")]
        assert row[1:4] == pytest.approx((*shares, 100 * (shares[0] - shares[1])))
        assert row[4] <= row[3] <= row[5]
    # The log in four parts, newest first, the second part twice.
    log = study.tables.purchases.withColumn("_part", F.pmod(F.xxhash64("order_id", "ingested_at"), F.lit(4)))
    roster_table = study.roster.persist()
    sizes_table = roster_table.groupBy("arm").agg(F.count(F.lit(1)).alias("customers"))
    for batch, part in ((0, 3), (1, 2), (1, 2), (2, 1), (3, 0)):
        effect_monitor.apply_batch(spark, log.where(F.col("_part") == part).drop("_part"), batch, str(tmp_path / "parts"),
                                   roster_table, sizes_table, study.period("2023-12"), study.period("2024-01"))
    found = {r.date: tuple(r) for r in effect_monitor.published_bounds(spark, str(tmp_path / "parts")).collect()}
    assert found.keys() == expected.keys()
    assert all(found[d][1:] == pytest.approx(expected[d][1:]) for d in expected)


def test_percentiles_of_date_ranges_come_from_real_ranks(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    study = effects.open_study(spark, folder)
    amounts = (study.counted().join(study.roster, "customer_id")
               .select("arm", F.to_date("order_ts").alias("date"), F.col("amount").cast("double").alias("amount")).toPandas())
    found = effects.ticket_sketch_store(spark, folder, output_dir=str(tmp_path)).toPandas()
    assert len(found) == 4 * 2 * 5
    for (start, end, arm), rows in found.sort_values("percent").groupby(["from_date", "to_date", "arm"]):
        own = np.sort(amounts.amount[(amounts.arm == arm) & (amounts.date >= start) & (amounts.date < end)])
        assert (rows.n == len(own)).all() and rows.value.is_monotonic_increasing
        for percent, value in zip(rows.percent, rows.value, strict=True):
            first, last = np.searchsorted(own, value) + 1, np.searchsorted(own, value, "right")
            wanted, slack = percent * len(own) / 100, max(1, 0.01 * len(own))
            assert last >= first and first - slack <= wanted <= last + slack
