"""Streaming jobs run to completion over the order log present in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolab.operators.redemptions import sent_coupons
from promolab.plans.context import COUNTED_AND_ASSIGNED_SQL, POST, PRE, open_study
from promolab.plans.ingest import INGEST_ORDER_LOG_SQL
from promolab.session import materialize, new_work_dir
from promolab.sources import roster as roster_rules
from promolab.sources.tables import read_table, table_path
from promolab.streaming import coupon_misuse, effect_monitor, monitor, order_ingest, order_totals


def log_files(spark: SparkSession, data_dir: str, name: str = "purchases") -> tuple[str, str]:
    """Folder and file pattern of a log, which is one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (path.toString(), "*.parquet") if status.isDirectory() else (data_dir, path.getName())


def streaming_order_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order log into the clean order table and return the table
    once every available file is processed."""
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "streaming_order_ingest")
    folder, pattern = log_files(spark, data_dir)
    calendar = open_study(spark, data_dir).calendar
    query = order_ingest.start_order_ingest(spark, folder, f"{out}/table", f"{out}/checkpoint", file_pattern=pattern,
                                            window=(calendar.start, calendar.end))
    query.awaitTermination()
    return order_ingest.clean_table(spark, f"{out}/table")


def streaming_campaign_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order log through the campaign monitor and return the final totals."""
    study = open_study(spark, data_dir)
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "streaming_campaign_monitor")
    roster = materialize(roster_rules.assigned_customers(study.tables.assignments))
    folder, pattern = log_files(spark, data_dir)
    query = monitor.start_campaign_monitor(spark, folder, roster, study.calendar, f"{out}/monitor",
                                           f"{out}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    return monitor.published_totals(spark, f"{out}/monitor")


def stateful_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The totals of ``streaming_campaign_monitor`` from a stream that keeps its own state, so that
    a batch costs the same however much history came before it."""
    study = open_study(spark, data_dir)
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "stateful_order_totals")
    roster = materialize(roster_rules.assigned_customers(study.tables.assignments))
    folder, pattern = log_files(spark, data_dir)
    query = order_totals.start_order_totals(spark, folder, roster, study.calendar, f"{out}/monitor",
                                            f"{out}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    return monitor.published_totals(spark, f"{out}/monitor")


def streaming_coupon_misuse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the redemption log and return the campaign codes used by people they were not sent to."""
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "streaming_coupon_misuse")
    sent = materialize(sent_coupons(read_table(spark, data_dir, "coupon_sends")))
    folder, pattern = log_files(spark, data_dir, "coupon_redemptions")
    query = coupon_misuse.start_misuse_watch(spark, folder, sent, f"{out}/misuse", f"{out}/checkpoint",
                                             file_pattern=pattern)
    query.awaitTermination()
    return coupon_misuse.flagged_codes(spark, f"{out}/misuse")


def sequential_effect_monitor(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST,
                              out_dir: str | None = None) -> DataFrame:
    """Stream the order log and return the headline gap per date, with bounds valid however often they are read."""
    study = open_study(spark, data_dir)
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "sequential_effect_monitor")
    roster = materialize(roster_rules.assigned_customers(study.tables.assignments))
    folder, pattern = log_files(spark, data_dir)
    query = effect_monitor.start_effect_monitor(spark, folder, roster, study.period(pre), study.period(post),
                                                f"{out}/monitor", f"{out}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    return effect_monitor.published_bounds(spark, f"{out}/monitor")


# Equivalent DuckDB SQL for the jobs above; tests compare the jobs with it.
STREAMING_ORDER_INGEST_SQL = INGEST_ORDER_LOG_SQL

STREAMING_CAMPAIGN_MONITOR_SQL = COUNTED_AND_ASSIGNED_SQL + """
SELECT p.period, a.arm, count(*)::BIGINT AS orders, count(DISTINCT o.customer_id)::BIGINT AS buyers,
       sum(o.amount)::DECIMAL(28,2) AS gmv
FROM counted o JOIN assigned a ON a.customer_id = o.customer_id
JOIN study_periods p ON o.order_ts >= CAST(p.start_date AS TIMESTAMP) AND o.order_ts < CAST(p.end_date AS TIMESTAMP)
GROUP BY p.period, a.arm"""

STATEFUL_ORDER_TOTALS_SQL = STREAMING_CAMPAIGN_MONITOR_SQL

STREAMING_COUPON_MISUSE_SQL = """
WITH sent AS (SELECT DISTINCT customer_id, upper(trim(coupon_code)) AS code FROM coupon_sends),
used AS (SELECT DISTINCT redemption_id, upper(trim(coupon_code)) AS code, customer_id, discount_amount, redeemed_at
         FROM coupon_redemptions)
SELECT u.code AS coupon_code, count(DISTINCT u.customer_id)::BIGINT AS foreign_customers,
       count(*)::BIGINT AS foreign_redemptions, sum(u.discount_amount)::DECIMAL(28,2) AS foreign_discount,
       min(u.redeemed_at) AS first_foreign_at
FROM used u
WHERE u.code IN (SELECT code FROM sent)
  AND NOT EXISTS (SELECT 1 FROM sent s WHERE s.customer_id = u.customer_id AND s.code = u.code)
GROUP BY u.code"""
