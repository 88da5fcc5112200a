"""Lifecycle segmentation of customers for a chosen month.

With ``previous`` the month before ``current`` and *earlier* every study
month before ``previous``:

  ordered in current | in previous | earlier | label
  yes                | yes         | any     | active
  yes                | no          | yes     | reactivated
  yes                | no          | no      | new
  no                 | yes         | any     | churned
  no                 | no          | yes     | dormant
  no                 | no          | no      | never

Labels taken in the campaign month are themselves an outcome of the
campaign, so comparisons use labels of the baseline month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions.numeric import count_where, growth, ratio
from promolab.operators.panel import customer_windows
from promolab.sources.calendar import Calendar, Period

LIFECYCLE_LABELS = ("active", "reactivated", "new", "churned", "dormant", "never")


def lifecycle_label(current: F.Column, previous: F.Column, earlier: F.Column) -> F.Column:
    return (F.when((current > 0) & (previous > 0), "active")
            .when((current > 0) & (earlier > 0), "reactivated")
            .when(current > 0, "new")
            .when(previous > 0, "churned")
            .when(earlier > 0, "dormant")
            .otherwise("never"))


def lifecycle_windows(calendar: Calendar, previous: str, current: str) -> dict[str, Period | list[Period]]:
    prev = calendar[previous]
    cur = calendar[current]
    if cur.idx != prev.idx + 1:
        raise ValueError(f"{previous} must be the study month right before {current}")
    return {"current": cur, "previous": prev, "earlier": calendar.before(previous)}


def with_lifecycle(summary: DataFrame) -> DataFrame:
    """Add ``lifecycle`` from n_current, n_previous and n_earlier."""
    return summary.withColumn(
        "lifecycle", lifecycle_label(F.col("n_current"), F.col("n_previous"), F.col("n_earlier")))


def lifecycle_segments(counted: DataFrame, roster: DataFrame, calendar: Calendar,
                       previous: str, current: str) -> DataFrame:
    """Per assigned customer: lifecycle and the three order counts behind it."""
    summary = customer_windows(counted, roster, lifecycle_windows(calendar, previous, current))
    return (with_lifecycle(summary)
            .select("customer_id", "arm", "lifecycle",
                    F.col("n_current").alias("orders_current"),
                    F.col("n_previous").alias("orders_previous"),
                    F.col("n_earlier").alias("orders_earlier")))


def lifecycle_summary(counted: DataFrame, roster: DataFrame, calendar: Calendar,
                      previous: str, pre: str, post: str) -> DataFrame:
    """Per assigned customer: baseline lifecycle (current = pre) and pre/post totals."""
    windows = lifecycle_windows(calendar, previous, pre)
    windows["post"] = calendar[post]
    summary = with_lifecycle(customer_windows(counted, roster, windows))
    return (summary.withColumnRenamed("n_current", "n_pre")
            .withColumnRenamed("gmv_current", "gmv_pre"))


def lifecycle_breakdown(summary: DataFrame, by: Sequence[str] = ("lifecycle", "arm")) -> DataFrame:
    """Per lifecycle and arm: customers, increase share, order and GMV growth."""
    return (summary.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("customers"),
                 count_where(F.col("n_post") > F.col("n_pre")).alias("_increased"),
                 F.sum("n_pre").alias("_orders_pre"), F.sum("n_post").alias("_orders_post"),
                 F.sum("gmv_pre").alias("_gmv_pre"), F.sum("gmv_post").alias("_gmv_post"))
            .select(*by, "customers",
                    ratio(F.col("_increased"), F.col("customers")).alias("increase_share"),
                    growth(F.col("_orders_pre"), F.col("_orders_post")).alias("order_growth"),
                    growth(F.col("_gmv_pre"), F.col("_gmv_post")).alias("gmv_growth")))


def retention_by_lifecycle(summary: DataFrame) -> DataFrame:
    """Per baseline lifecycle of pre buyers and arm: buyers_pre, retained, rate."""
    buyers = summary.where(F.col("n_pre") > 0)
    return (buyers.groupBy("lifecycle", "arm")
            .agg(F.count(F.lit(1)).alias("buyers_pre"),
                 count_where(F.col("n_post") > 0).alias("retained"))
            .withColumn("rate", ratio(F.col("retained"), F.col("buyers_pre"))))
