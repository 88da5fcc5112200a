"""Effects over time: horizons, cohorts, lifetime value, seasonality and timing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolab.functions.numeric import MONEY_SUM, count_where, ratio, zero_money
from promolab.operators.panel import arm_sizes, customer_windows, period_arm_frame
from promolab.operators.quality import days_between
from promolab.operators.quantiles import exact_quantiles
from promolab.session import materialize
from promolab.sources.calendar import Calendar, Period, in_range, period_of, ts_literal
from promolab.sources.customers import customer_tiers


def _pivot_arms(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    aggs = []
    for value in values:
        for arm in ("test", "control"):
            aggs.append(F.max(F.when(F.col("arm") == arm, F.col(value))).alias(f"{value}_{arm}"))
    return df.groupBy(*keys).agg(*aggs)


def effect_over_horizon(sparse: DataFrame, roster: DataFrame, calendar: Calendar, post: str) -> DataFrame:
    """Per month from ``post`` on: cumulative orders and GMV per assigned customer by arm, and gaps."""
    start = calendar[post]
    months = [p for p in calendar.periods if p.idx >= start.idx]
    frame = period_arm_frame(arm_sizes(roster), calendar, months)
    monthly = (sparse.where(F.col("period_idx") >= start.idx)
               .groupBy("period_idx", "arm")
               .agg(F.sum("n_orders").alias("orders"), F.sum("gmv").alias("gmv")))
    running = Window.partitionBy("arm").orderBy("period_idx").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = (frame.join(monthly, ["period_idx", "arm"], "left")
                  .withColumn("cum_orders", F.sum(F.coalesce("orders", F.lit(0))).over(running))
                  .withColumn("cum_gmv", F.sum(F.coalesce("gmv", zero_money())).over(running))
                  .select("period", "period_idx", "arm",
                          ratio(F.col("cum_orders"), F.col("customers")).alias("orders_per_customer"),
                          ratio(F.col("cum_gmv"), F.col("customers")).alias("gmv_per_customer")))
    sides = _pivot_arms(cumulative, ["period", "period_idx"], ["orders_per_customer", "gmv_per_customer"])
    return sides.select(
        "period",
        "orders_per_customer_test", "orders_per_customer_control",
        (F.col("orders_per_customer_test") - F.col("orders_per_customer_control")).alias("gap_orders"),
        "gmv_per_customer_test", "gmv_per_customer_control",
        (F.col("gmv_per_customer_test") - F.col("gmv_per_customer_control")).alias("gap_gmv"))


def cohort_retention(sparse: DataFrame, calendar: Calendar) -> DataFrame:
    """Per arm, first-order cohort month and k: cohort size, active customers, share.

    The cohort of a customer is the window minimum over their own (at most
    one row per month) sparse panel rows, so no customer's orders are ever
    gathered in one task.
    """
    by_customer = Window.partitionBy("customer_id")
    tagged = sparse.withColumn("cohort_idx", F.min("period_idx").over(by_customer))
    active = (tagged.groupBy("arm", "cohort_idx", "period_idx")
              .agg(F.count(F.lit(1)).alias("active"))
              .withColumn("k", (F.col("period_idx") - F.col("cohort_idx")).cast("int")))
    last_idx = max(p.idx for p in calendar.periods)
    sizes = (active.where(F.col("k") == 0)
             .select("arm", "cohort_idx", F.col("active").alias("cohort_size")))
    grid = sizes.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(last_idx) - F.col("cohort_idx"))))
    known = [p.idx for p in calendar.periods]
    names = F.create_map(*[x for p in calendar.periods for x in (F.lit(p.idx), F.lit(p.name))])
    return (grid.where((F.col("cohort_idx") + F.col("k")).isin(known))
            .join(active.select("arm", "cohort_idx", "k", "active"), ["arm", "cohort_idx", "k"], "left")
            .select("arm", names[F.col("cohort_idx")].alias("cohort"), F.col("k").cast("int").alias("k"),
                    "cohort_size",
                    F.coalesce("active", F.lit(0).cast("bigint")).alias("active"),
                    ratio(F.coalesce("active", F.lit(0)), F.col("cohort_size")).alias("share")))


def customer_ltv(counted: DataFrame, roster: DataFrame, horizon: Sequence[Period]) -> DataFrame:
    """Per assigned customer: orders and realised GMV over the horizon months."""
    summary = customer_windows(counted, roster, {"h": list(horizon)})
    return summary.select("customer_id", "arm", F.col("n_h").alias("orders"), F.col("gmv_h").alias("ltv"))


def ltv_gap_by_arm(ltv: DataFrame) -> DataFrame:
    """One row: customers and mean LTV per arm, and the gap."""
    out = ltv.agg(count_where(F.col("arm") == "test").alias("customers_test"),
                  count_where(F.col("arm") == "control").alias("customers_control"),
                  F.sum(F.when(F.col("arm") == "test", F.col("ltv"))).alias("_sum_test"),
                  F.sum(F.when(F.col("arm") == "control", F.col("ltv"))).alias("_sum_control"))
    test = ratio(F.col("_sum_test"), F.col("customers_test"))
    control = ratio(F.col("_sum_control"), F.col("customers_control"))
    return out.select("customers_test", "customers_control", test.alias("ltv_test"),
                      control.alias("ltv_control"), (test - control).alias("gap"))


def month_days(spark, start: dt.date, end: dt.date) -> DataFrame:
    """Days per calendar month (1-12) summed over the whole months in [start, end)."""
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.expr("INTERVAL 1 MONTH")))
        .alias("month_start"))
    whole = spine.where(F.add_months("month_start", 1) <= F.lit(end))
    return (whole.groupBy(F.month("month_start").alias("month"))
            .agg(F.sum(F.datediff(F.add_months("month_start", 1), F.col("month_start"))).cast("bigint")
                 .alias("days")))


def seasonality_index(counted: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per calendar month pooled across years: orders per day relative to the
    overall rate, ranked by distance from 1."""
    if start.day != 1 or end.day != 1:
        raise ValueError("the seasonality window must consist of whole months")
    days = month_days(counted.sparkSession, start, end)
    orders = (counted.where(in_range(F.col("order_ts"), start, end))
              .groupBy(F.month("order_ts").alias("month")).agg(F.count(F.lit(1)).alias("orders")))
    whole = Window.partitionBy()
    rates = (days.join(orders, "month", "left")
             .withColumn("orders", F.coalesce("orders", F.lit(0).cast("bigint")))
             .withColumn("orders_per_day", ratio(F.col("orders"), F.col("days")))
             .withColumn("_overall", ratio(F.sum("orders").over(whole), F.sum("days").over(whole)))
             .withColumn("seasonal_index", F.try_divide(F.col("orders_per_day"), F.col("_overall"))))
    distance = Window.orderBy(F.abs(F.col("seasonal_index") - 1.0).desc())
    return rates.select(F.col("month").cast("int").alias("month"), "days", "orders", "orders_per_day",
                        "seasonal_index", F.rank().over(distance).cast("int").alias("distance_rank"))


def pre_trend_check(period_totals: DataFrame, calendar: Calendar, post: str) -> DataFrame:
    """Per month before ``post``: orders per customer by arm, their difference
    and its month-on-month change."""
    before = [p.idx for p in calendar.before(post)]
    rates = (period_totals.where(F.col("period_idx").isin(before))
             .withColumn("opc", ratio(F.col("orders"), F.col("customers"))))
    sides = _pivot_arms(rates, ["period", "period_idx"], ["opc"])
    diff = F.col("opc_test") - F.col("opc_control")
    ordered = Window.orderBy("period_idx")
    return (sides.withColumn("diff", diff)
            .select("period", F.col("opc_test").alias("orders_per_customer_test"),
                    F.col("opc_control").alias("orders_per_customer_control"), "diff",
                    (F.col("diff") - F.lag("diff").over(ordered)).alias("diff_change")))


def daily_order_series(counted: DataFrame, roster: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per calendar day and arm: orders, buyers, GMV and discount.

    Orders are folded per (customer, day) before the roster join.
    """
    per_customer = (counted.where(in_range(F.col("order_ts"), start, end))
                    .groupBy("customer_id", F.to_date("order_ts").alias("day"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("gmv"),
                         F.sum(F.coalesce("discount_amount", F.lit(0))).alias("discount")))
    return (per_customer.join(roster.select("customer_id", "arm"), "customer_id", "inner")
            .groupBy("day", "arm")
            .agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("buyers"),
                 F.sum("gmv").cast(MONEY_SUM).alias("gmv"), F.sum("discount").cast(MONEY_SUM).alias("discount")))


def previous_order_ts(orders: DataFrame) -> DataFrame:
    """Add ``prev_ts``: the customer's previous order time (null for the first).

    Orders are split into (customer, day, hour) buckets. Within a bucket the
    previous order is a ``lag``; for a bucket's first order it is the
    latest order of the customer's nearest earlier bucket, found by a
    per-customer window over bucket maxima. A customer's timeline is thus
    never sorted in one task, however many orders they place.
    """
    bucketed = orders.withColumn("_day", F.to_date("order_ts")).withColumn("_hour", F.hour("order_ts"))
    in_bucket = Window.partitionBy("customer_id", "_day", "_hour").orderBy("order_ts")
    buckets = (bucketed.groupBy("customer_id", "_day", "_hour")
               .agg(F.max("order_ts").alias("_bucket_last")))
    timeline = Window.partitionBy("customer_id").orderBy("_day", "_hour")
    carried = buckets.withColumn("_carry", F.lag("_bucket_last").over(timeline)).drop("_bucket_last")
    with_lag = bucketed.withColumn("_lag", F.lag("order_ts").over(in_bucket))
    return (with_lag.join(carried, ["customer_id", "_day", "_hour"], "left")
            .withColumn("prev_ts", F.coalesce("_lag", "_carry"))
            .drop("_day", "_hour", "_lag", "_carry"))


def inter_order_gap_stats(counted: DataFrame, roster: DataFrame, calendar: Calendar) -> DataFrame:
    """Per arm and month: gaps between consecutive orders, count, mean and median days."""
    ts = F.col("order_ts")
    inside = counted.where(in_range(ts, calendar.start, calendar.end)).select("customer_id", "order_ts")
    gaps = (previous_order_ts(inside).where(F.col("prev_ts").isNotNull())
            .select("customer_id", period_of(ts, calendar).alias("period"),
                    days_between(F.col("prev_ts"), ts).alias("gap_days"))
            .where(F.col("period").isNotNull()))
    tagged = materialize(gaps.join(roster.select("customer_id", "arm"), "customer_id", "inner"))
    means = tagged.groupBy("arm", "period").agg(F.count(F.lit(1)).alias("n_gaps"),
                                                F.avg("gap_days").alias("mean_gap_days"))
    medians = exact_quantiles(tagged, "gap_days", ["arm", "period"], [0.5], names=["median_gap_days"])
    return means.join(medians.drop("n"), ["arm", "period"]) \
        .select("arm", "period", "n_gaps", "mean_gap_days", "median_gap_days")


def time_to_first_order(counted: DataFrame, roster: DataFrame, post: Period) -> DataFrame:
    """Per arm: customers, those ordering in ``post``, and how many days in
    their first order came (mean and median)."""
    firsts = (counted.where(in_range(F.col("order_ts"), post.start, post.end))
              .groupBy("customer_id").agg(F.min("order_ts").alias("first_ts")))
    joined = materialize(roster.select("customer_id", "arm").join(firsts, "customer_id", "left")
                         .withColumn("days", days_between(ts_literal(post.start), F.col("first_ts"))))
    medians = exact_quantiles(joined, "days", ["arm"], [0.5], names=["median_days"]).drop("n")
    return (joined.groupBy("arm")
            .agg(F.count(F.lit(1)).alias("customers"),
                 count_where(F.col("first_ts").isNotNull()).alias("converted"),
                 F.avg("days").alias("mean_days"))
            .join(medians, "arm", "left")
            .select("arm", "customers", "converted",
                    ratio(F.col("converted"), F.col("customers")).alias("conversion"),
                    "mean_days", "median_days"))


def customer_baseline_features(counted: DataFrame, roster: DataFrame, shoppers: DataFrame,
                               start: dt.date, cutoff: dt.date) -> DataFrame:
    """One row of pre-campaign history per assigned customer."""
    history = (counted.where(in_range(F.col("order_ts"), start, cutoff))
               .groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("orders_before"), F.sum("amount").alias("gmv_before"),
                    F.max("order_ts").alias("last_order_ts")))
    profile = customer_tiers(shoppers).join(shoppers.select("customer_id", "signup_ts"), "customer_id")
    cut = ts_literal(cutoff)
    return (roster.select("customer_id", "arm")
            .join(history, "customer_id", "left")
            .join(profile, "customer_id", "left")
            .select("customer_id", "arm",
                    F.coalesce("orders_before", F.lit(0).cast("bigint")).alias("orders_before"),
                    F.coalesce("gmv_before", zero_money()).cast(MONEY_SUM).alias("gmv_before"),
                    "last_order_ts",
                    F.floor(days_between(F.col("last_order_ts"), cut)).cast("int").alias("recency_days"),
                    "tier",
                    F.floor(days_between(F.col("signup_ts"), cut)).cast("int").alias("tenure_days")))
