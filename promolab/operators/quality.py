"""Checks of the raw order log, run before metrics are trusted.

Rows equal in ``order_id`` and ``ingested_at`` are copies, so a *version*
of an order is one distinct ``ingested_at``; versions are counted with a
fixed-width hash aggregation instead of a distinct over every column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions import text
from promolab.functions.numeric import count_where, ratio, zero_money, MONEY_SUM
from promolab.sources.calendar import Calendar, in_calendar, in_range, period_of, ts_literal
from promolab.sources.order_log import DEFAULT_WINDOW

KNOWN_STATUSES = ("delivered", "cancelled", "refunded")
DAY_MICROS = 86_400_000_000.0

# Checks of the quality report, in output order.
QUALITY_CHECKS = (
    "all_rows", "exact_repeat", "superseded_version", "null_customer", "null_order_ts",
    "null_amount", "outside_calendar", "unknown_customer", "unknown_status",
    "negative_amount", "late_arrival",
)


def days_between(start: F.Column, end: F.Column) -> F.Column:
    """(end - start) in days as double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(DAY_MICROS)


def order_versions(purchases: DataFrame) -> DataFrame:
    """One row per (order_id, ingested_at): copies, order_ts, status, amount."""
    return (purchases.where(F.col("order_id").isNotNull())
            .groupBy("order_id", "ingested_at")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.max("customer_id").alias("customer_id"),
                 F.max("order_ts").alias("order_ts"),
                 F.max("status").alias("status"),
                 F.max("amount").alias("amount"),
                 count_where(F.col("amount").isNull()).alias("null_amounts")))


def order_history(purchases: DataFrame) -> DataFrame:
    """One row per order: n_rows, n_versions, first/last ingested_at and first order_ts."""
    versions = order_versions(purchases)
    return (versions.groupBy("order_id")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"),
                 F.min_by("order_ts", "ingested_at").alias("first_order_ts"),
                 F.max_by("order_ts", "ingested_at").alias("current_order_ts")))


def order_quality_report(purchases: DataFrame, shoppers: DataFrame,
                         window: tuple[dt.date, dt.date] = DEFAULT_WINDOW) -> DataFrame:
    """One row per check with the number of rows or orders it finds.

    One pipeline serves every check: versions per (order, ingested_at), one
    row per order with its current version, then one row per current
    customer (the busiest account folds map-side), joined to the customer
    table and summed once.
    """
    versions = order_versions(purchases)
    current = F.max_by(F.struct("customer_id", "order_ts", "amount", "status"), "ingested_at")
    history = (versions.groupBy("order_id")
               .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                    F.min("ingested_at").alias("first_ingested_at"),
                    F.min_by("order_ts", "ingested_at").alias("first_order_ts"),
                    current.alias("_cur")))
    start, end = window
    ts = F.col("_cur.order_ts")
    late = days_between(F.col("first_order_ts"), F.col("first_ingested_at")) > 1.0
    status = F.col("_cur.status")
    flags = {
        "null_order_ts": ts.isNull(),
        "null_amount": F.col("_cur.amount").isNull(),
        "outside_calendar": ts.isNotNull() & ~in_range(ts, start, end),
        "unknown_status": status.isNull() | ~text.folded(status).isin(*KNOWN_STATUSES),
        "negative_amount": F.col("_cur.amount") < 0,
        "late_arrival": late,
    }
    per_customer = (history.groupBy(F.col("_cur.customer_id").alias("customer_id"))
                    .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_versions").alias("n_versions"),
                         F.count(F.lit(1)).alias("orders"),
                         *[count_where(cond).alias(name) for name, cond in flags.items()]))
    known = shoppers.select("customer_id", F.lit(True).alias("_known")).distinct()
    joined = per_customer.join(known, "customer_id", "left")
    no_customer = F.col("customer_id").isNull()
    unknown = F.col("customer_id").isNotNull() & F.col("_known").isNull()
    totals = joined.agg(
        F.sum("n_rows").alias("all_rows"),
        (F.sum("n_rows") - F.sum("n_versions")).alias("exact_repeat"),
        (F.sum("n_versions") - F.sum("orders")).alias("superseded_version"),
        F.sum(F.when(no_customer, F.col("orders"))).alias("null_customer"),
        *[F.sum(name).alias(name) for name in ("null_order_ts", "null_amount", "outside_calendar")],
        F.sum(F.when(unknown, F.col("orders"))).alias("unknown_customer"),
        *[F.sum(name).alias(name) for name in ("unknown_status", "negative_amount", "late_arrival")])
    rows = F.array(*[F.struct(F.lit(c).alias("check"),
                              F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows")) for c in QUALITY_CHECKS])
    return totals.select(F.inline(rows))


def duplicate_order_versions(purchases: DataFrame) -> DataFrame:
    """Orders with two or more distinct versions and what changed between the
    first and the current one."""
    versions = order_versions(purchases)
    history = (versions.groupBy("order_id")
               .agg(F.sum("copies").alias("n_rows"),
                    F.count(F.lit(1)).alias("n_versions"),
                    F.min("ingested_at").alias("first_ingested_at"),
                    F.max("ingested_at").alias("last_ingested_at"),
                    F.min_by(F.struct("status", "amount"), "ingested_at").alias("_first"),
                    F.max_by(F.struct("status", "amount"), "ingested_at").alias("_last")))
    return (history.where(F.col("n_versions") >= 2)
            .select("order_id", "n_rows", "n_versions", "first_ingested_at", "last_ingested_at",
                    text.folded(F.col("_first.status")).alias("first_status"),
                    text.folded(F.col("_last.status")).alias("last_status"),
                    (~F.col("_first.amount").eqNullSafe(F.col("_last.amount"))).alias("amount_changed")))


def late_arrival_report(purchases: DataFrame, calendar: Calendar) -> DataFrame:
    """Per study month: orders, those first seen after the month closed, and
    the largest delay."""
    history = order_history(purchases).where(F.col("current_order_ts").isNotNull())
    ts = F.col("current_order_ts")
    ends = {p.name: p.end for p in calendar.periods}
    end_of = F.create_map(*[x for name, end in ends.items()
                            for x in (F.lit(name), ts_literal(end))])
    tagged = (history.where(in_calendar(ts, calendar))
              .withColumn("period", period_of(ts, calendar)))
    late = F.col("first_ingested_at") >= end_of[F.col("period")]
    return (tagged.groupBy("period")
            .agg(F.count(F.lit(1)).alias("orders"),
                 count_where(late).alias("late_orders"),
                 F.max(days_between(ts, F.col("first_ingested_at"))).alias("max_delay_days"))
            .select("period", "orders", "late_orders",
                    ratio(F.col("late_orders"), F.col("orders")).alias("late_share"),
                    "max_delay_days"))


def unassigned_buyers(counted: DataFrame, roster: DataFrame, calendar: Calendar) -> DataFrame:
    """Per study month: buyers and orders, and the part from outside the valid roster."""
    ts = F.col("order_ts")
    per_customer = (counted.where(in_calendar(ts, calendar))
                    .withColumn("period", period_of(ts, calendar))
                    .groupBy("customer_id", "period")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("gmv")))
    flagged = per_customer.join(roster.select("customer_id", F.lit(True).alias("_assigned")),
                                "customer_id", "left")
    outside = F.col("_assigned").isNull()
    return (flagged.groupBy("period")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 count_where(outside).alias("unassigned_buyers"),
                 F.sum("n").alias("orders"),
                 F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("bigint").alias("unassigned_orders"),
                 F.coalesce(F.sum(F.when(outside, F.col("gmv"))), zero_money()).cast(MONEY_SUM)
                 .alias("unassigned_gmv"))
            .withColumn("unassigned_order_share", ratio(F.col("unassigned_orders"), F.col("orders"))))
