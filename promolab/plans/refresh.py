"""Incremental refresh of a stored customer panel with late-arriving log rows.

The stored panel is a full build (``panel``) plus one folder of changes per
refresh (``changes/since=<bound>``, in microseconds). ``_bounds`` lists, for the
build and each refresh, the ingested_at bound below which every log row has
been applied. A refresh takes the rows at or above the last bound, finds the
orders they touch, and stores per (customer, month) by how much refunds,
cancellations, corrected amounts and late first arrivals change n_orders and
gmv: only changed panel rows are written.

Adding the new bound completes a refresh. Changes count only once a later
bound exists, and a rerun after a stop starts from the same bound and so
replaces the folder that the stopped run left, whatever rows came since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolab.functions.numeric import MONEY_SUM
from promolab.operators import panel as panel_ops
from promolab.plans.ingest import read_panel, write_panel
from promolab.sources import order_log
from promolab.sources.calendar import Calendar, ts_literal

BOUNDS_SCHEMA = T.StructType([T.StructField("applied_below", T.TimestampNTZType())])
CHANGES_SCHEMA = "customer_id bigint, period string, dn bigint, dgmv decimal(28,2), since bigint"


def _paths(root: str) -> tuple[str, str, str]:
    root = root.rstrip("/")
    return f"{root}/panel", f"{root}/_bounds", f"{root}/changes"


def _micros(bound: dt.datetime) -> int:
    return (bound - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def applied_bounds(spark: SparkSession, root: str) -> list[dt.datetime]:
    """The bounds reached by the build and each refresh since (one per run), in order."""
    rows = spark.read.schema(BOUNDS_SCHEMA).parquet(_paths(root)[1]).distinct().collect()
    return sorted(r.applied_below for r in rows)


def read_watermark(spark: SparkSession, root: str) -> dt.datetime:
    """The ingested_at bound below which every log row is in the panel."""
    return applied_bounds(spark, root)[-1]


def write_watermark(spark: SparkSession, root: str, applied_below: dt.datetime, mode: str = "append") -> None:
    spark.createDataFrame([(applied_below,)], BOUNDS_SCHEMA).coalesce(1).write.mode(mode).parquet(_paths(root)[1])


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel as of the last completed refresh."""
    panel_path, _, changes_path = _paths(root)
    built = read_panel(spark, panel_path)
    completed = [_micros(b) for b in applied_bounds(spark, root)[:-1]]
    if not completed:
        return built
    changes = (spark.read.schema(CHANGES_SCHEMA).parquet(changes_path).where(F.col("since").isin(completed))
               .groupBy("customer_id", "period").agg(F.sum("dn").alias("dn"), F.sum("dgmv").alias("dgmv")))
    return (built.join(changes, ["customer_id", "period"], "left")
            .withColumns({"n_orders": F.col("n_orders") + F.coalesce("dn", F.lit(0)),
                          "gmv": (F.col("gmv") + F.coalesce("dgmv", F.lit(0))).cast(MONEY_SUM)})
            .select(built.columns))


def build_panel_snapshot(spark: SparkSession, root: str, log: DataFrame, roster: DataFrame,
                         calendar: Calendar, applied_below: dt.datetime) -> DataFrame:
    """Build and store the panel from the log rows ingested before ``applied_below``."""
    before = log.where(F.col("ingested_at") < ts_literal(applied_below))
    dense = panel_ops.customer_panel(order_log.counted_orders(before), roster, calendar)
    stored = write_panel(spark, dense, _paths(root)[0])
    write_watermark(spark, root, applied_below, mode="overwrite")
    return stored


def _contribution(versions: DataFrame, calendar: Calendar, sign: int) -> DataFrame:
    current = order_log.current_versions(versions, ["customer_id", "order_ts", "amount", "status"])
    counted = current.where(order_log.counted_filter())
    labelled = panel_ops.label_periods(counted, calendar)
    return labelled.select("customer_id", "period", "period_idx",
                           F.lit(sign).cast("bigint").alias("dn"),
                           (F.col("amount") * F.lit(sign)).cast(MONEY_SUM).alias("dgmv"))


def panel_changes(log: DataFrame, roster: DataFrame, calendar: Calendar,
                  applied_below: dt.datetime, new_bound: dt.datetime) -> DataFrame:
    """Per assigned (customer, month): the change in n_orders and gmv."""
    old_bound = ts_literal(applied_below)
    upper = ts_literal(new_bound)
    touched = (log.where((F.col("ingested_at") >= old_bound) & (F.col("ingested_at") < upper))
               .select("order_id").distinct())
    versions = log.where(F.col("ingested_at") < upper).join(touched, "order_id", "left_semi")
    before = versions.where(F.col("ingested_at") < old_bound)
    deltas = (_contribution(before, calendar, -1).unionByName(_contribution(versions, calendar, 1))
              .groupBy("customer_id", "period", "period_idx")
              .agg(F.sum("dn").alias("dn"), F.sum("dgmv").alias("dgmv"))
              .where((F.col("dn") != 0) | (F.col("dgmv") != 0)))
    return deltas.join(roster.select("customer_id"), "customer_id", "left_semi")


def refresh_panel(spark: SparkSession, root: str, log: DataFrame, roster: DataFrame,
                  calendar: Calendar) -> DataFrame:
    """Apply log rows at or above the stored watermark to the stored panel."""
    applied_below = read_watermark(spark, root)
    high = (log.where(F.col("ingested_at") >= ts_literal(applied_below))
            .agg(F.max("ingested_at").alias("m")).collect()[0].m)
    if high is not None:
        new_bound = high + dt.timedelta(microseconds=1)
        (panel_changes(log, roster, calendar, applied_below, new_bound)
         .select("customer_id", "period", "dn", F.col("dgmv").cast(MONEY_SUM).alias("dgmv"))
         .write.mode("overwrite").parquet(f"{_paths(root)[2]}/since={_micros(applied_below)}"))
        write_watermark(spark, root, new_bound)
    return stored_panel(spark, root)
