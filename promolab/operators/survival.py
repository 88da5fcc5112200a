"""How long customers stay active, with those still active at the end counted only while observed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolab.functions.numeric import count_where, ratio
from promolab.functions.stats import chi2_one_dof_sf_udf
from promolab.sources.calendar import Period, in_range

#: Dates in a row without an order after which a customer has lapsed.
IDLE_DATES = 60
ARMS = ("control", "test")


def observed_lifetimes(counted: DataFrame, roster: DataFrame, entry: Period, end: dt.date,
                       idle: int = IDLE_DATES) -> DataFrame:
    """``customer_id, arm, day, lapsed`` for assigned customers who ordered in ``entry``.

    ``day`` counts from a customer's first order there to the date that ends ``idle``
    dates without an order, or to ``end`` if none does. Orders are folded to dates
    first, so no customer has more rows than the study has days.
    """
    dates = (counted.where(in_range(F.col("order_ts"), entry.start, end + dt.timedelta(days=1)))
             .select("customer_id", F.to_date("order_ts").alias("date")).distinct())
    following = F.lead("date").over(Window.partitionBy("customer_id").orderBy("date"))
    lapse = F.date_add("date", idle)
    quiet = dates.withColumn("_next", following).groupBy("customer_id").agg(
        F.min("date").alias("_entered"),
        F.min(F.when(F.coalesce("_next", F.lit(end + dt.timedelta(days=1))) > lapse, lapse)).alias("_lapse"))
    lapsed = F.coalesce(F.col("_lapse") <= F.lit(end), F.lit(False))
    return (quiet.where(F.col("_entered") < F.lit(entry.end)).join(roster.select("customer_id", "arm"), "customer_id")
            .select("customer_id", "arm", F.date_diff(F.when(lapsed, F.col("_lapse")).otherwise(F.lit(end)), "_entered").alias("day"),
                    lapsed.alias("lapsed")))


def risk_sets(lifetimes: DataFrame) -> DataFrame:
    """Per day on which anybody left: ``lapsed_<arm>`` and ``at_risk_<arm>`` of both arms.

    One row per day of observation, so running totals over them fit any task.
    """
    per_day = lifetimes.groupBy("day").agg(*[c for arm in ARMS for c in (
        count_where((F.col("arm") == arm) & F.col("lapsed")).alias(f"lapsed_{arm}"),
        count_where(F.col("arm") == arm).alias(f"left_{arm}"))])
    later = Window.partitionBy(F.lit(0)).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", *[c for arm in ARMS for c in (
        F.col(f"lapsed_{arm}"), F.sum(f"left_{arm}").over(later).alias(f"at_risk_{arm}"))])


def survival_curves(risks: DataFrame) -> DataFrame:
    """``arm, day, at_risk, lapsed, active_share`` for days on which customers of the arm lapse (Kaplan-Meier)."""
    rows = F.array(*[F.struct(F.lit(arm).alias("arm"), F.col(f"at_risk_{arm}").alias("at_risk"),
                              F.col(f"lapsed_{arm}").alias("lapsed")) for arm in ARMS])
    so_far = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (risks.select("day", F.inline(rows)).where("lapsed > 0")
            .select("arm", "day", "at_risk", "lapsed",
                    F.product(1 - ratio(F.col("lapsed"), F.col("at_risk"))).over(so_far).alias("active_share")))


def log_rank_test(risks: DataFrame) -> DataFrame:
    """``lapsed_test, expected_test, chi_squared, p_value``: whether the arms' curves differ.

    On each day the lapses are expected to fall on both arms by their customers at
    risk. Null where there is nothing to compare.
    """
    at_risk = F.col("at_risk_test") + F.col("at_risk_control")
    lapsed = F.col("lapsed_test") + F.col("lapsed_control")
    share = ratio(F.col("at_risk_test"), at_risk)
    spread = lapsed * share * (1 - share) * ratio(at_risk - lapsed, at_risk - 1)
    total = risks.agg(F.sum("lapsed_test").alias("lapsed_test"), F.sum(lapsed * share).alias("expected_test"),
                      F.sum(spread).alias("_variance"))
    chi = F.when(F.col("_variance") > 0, F.pow(F.col("lapsed_test") - F.col("expected_test"), 2) / F.col("_variance"))
    return (total.select("lapsed_test", "expected_test", chi.alias("chi_squared"))
            .withColumn("p_value", F.when(F.col("chi_squared").isNotNull(), chi2_one_dof_sf_udf(F.coalesce("chi_squared", F.lit(0.0))))))
