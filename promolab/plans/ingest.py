"""Ingest jobs: turn the raw inputs into the clean tables the study reads.

Each job writes its outputs below ``output_dir`` (a fresh folder under the
cluster's shared folder when none is given) with ``mode("overwrite")``, so a
rerun replaces earlier output instead of adding to it, and returns the main
table read back from storage, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolab.operators import panel
from promolab.plans.context import PANEL_SQL, open_study
from promolab.session import new_work_dir
from promolab.sources.calendar import Calendar
from promolab.sources import coupons, order_log, roster
from promolab.sources.schemas import PURCHASES

CLEAN_ORDERS_SCHEMA = T.StructType(
    [f for f in PURCHASES.fields if f.name in order_log.CLEAN_COLUMNS and f.name != "period"]
    + [T.StructField("period", T.StringType())])

PANEL_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("arm", T.StringType()),
    T.StructField("period_idx", T.IntegerType()),
    T.StructField("n_orders", T.LongType()),
    T.StructField("gmv", T.DecimalType(28, 2)),
    T.StructField("period", T.StringType()),
])


def _output(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    return output_dir.rstrip("/") if output_dir else new_work_dir(spark, purpose)


def _clean_in_order(df: DataFrame) -> DataFrame:
    ordered = [c for c in order_log.CLEAN_COLUMNS]
    return df.select(*ordered)


def write_clean_orders(spark: SparkSession, purchases: DataFrame, calendar: Calendar,
                       output_dir: str) -> DataFrame:
    """Write clean orders by period and the quarantine with reasons; return the clean table.

    Orders placed outside the study calendar go to the quarantine.
    """
    tagged = order_log.clean_and_quarantine(purchases, (calendar.start, calendar.end)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (tagged.where(F.col("reason").isNull()).drop("reason")
         .write.mode("overwrite").partitionBy("period").parquet(f"{output_dir}/clean_orders"))
        (tagged.where(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{output_dir}/quarantine_orders"))
    finally:
        tagged.unpersist()
    return _clean_in_order(spark.read.schema(CLEAN_ORDERS_SCHEMA).parquet(f"{output_dir}/clean_orders"))


def ingest_order_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep each order's current version, normalise and validate it, quarantine
    rejected orders and write the clean order table partitioned by month."""
    study = open_study(spark, data_dir)
    return write_clean_orders(spark, study.tables.purchases, study.calendar, _output(spark, output_dir, "ingest_order_log"))


def write_roster(spark: SparkSession, assignments: DataFrame, shoppers: DataFrame,
                 output_dir: str) -> DataFrame:
    """Write the valid roster, its quarantine and per-arm counts; return the roster."""
    status = roster.roster_status(assignments)
    known = shoppers.select("customer_id", F.lit(True).alias("_known")).distinct()
    valid = (status.where(F.col("reason").isNull())
             .join(known, "customer_id", "left")
             .select("customer_id", "arm", "assigned_at",
                     F.coalesce("_known", F.lit(False)).alias("in_customer_table")))
    valid.write.mode("overwrite").parquet(f"{output_dir}/roster")
    (status.where(F.col("reason").isNotNull())
     .select("customer_id", "reason", "n_rows", "labels")
     .write.mode("overwrite").parquet(f"{output_dir}/roster_quarantine"))
    written = spark.read.parquet(f"{output_dir}/roster")
    (written.groupBy("arm").agg(F.count(F.lit(1)).alias("customers"))
     .write.mode("overwrite").parquet(f"{output_dir}/roster_counts"))
    return written.select("customer_id", "arm", "assigned_at", "in_customer_table")


def ingest_roster(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Normalise roster labels, set aside unknown or conflicting customers and
    write one arm per customer."""
    study = open_study(spark, data_dir)
    return write_roster(spark, study.tables.assignments, study.tables.shoppers,
                        _output(spark, output_dir, "ingest_roster"))


def coupon_variants(coupon_sends: DataFrame, assignments: DataFrame) -> DataFrame:
    """The coupon that counts per recipient, with send counts and roster arm."""
    arms = roster.customer_arms(assignments)
    return (coupons.first_coupons(coupon_sends).join(arms, "customer_id", "left")
            .select("customer_id", "coupon_code", "coupon_type", "coupon_value", "first_sent_at",
                    "n_sends", "n_codes", "arm"))


def ingest_coupon_sends(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the coupon variants table and flag recipients who are in the control
    arm or not validly on the roster."""
    study = open_study(spark, data_dir)
    out = _output(spark, output_dir, "ingest_coupon_sends")
    variants = coupon_variants(study.tables.coupon_sends, study.tables.assignments)
    variants.write.mode("overwrite").parquet(f"{out}/coupon_variants")
    written = spark.read.parquet(f"{out}/coupon_variants")
    flag = (F.when(F.col("arm") == "control", "control_arm")
            .when(F.col("arm").isNull(), "not_on_valid_roster"))
    (written.withColumn("flag", flag).where(F.col("flag").isNotNull())
     .write.mode("overwrite").parquet(f"{out}/coupon_flags"))
    return written


def write_panel(spark: SparkSession, panel_df: DataFrame, path: str) -> DataFrame:
    """Write a customer panel partitioned by period and read it back."""
    panel_df.select(*[f.name for f in PANEL_SCHEMA.fields]).write.mode("overwrite") \
        .partitionBy("period").parquet(path)
    return read_panel(spark, path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(PANEL_SCHEMA).parquet(path)
            .select("customer_id", "arm", "period", "period_idx", "n_orders", "gmv"))


def build_customer_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Orders and GMV of every assigned customer in every study month, zeros
    included, written partitioned by month as the table metrics read."""
    study = open_study(spark, data_dir)
    dense = panel.customer_panel(study.counted(), study.roster, study.calendar)
    return write_panel(spark, dense, f"{_output(spark, output_dir, 'customer_panel')}/panel")


# Equivalent DuckDB SQL for the jobs above; tests compare the jobs with it.
INGEST_ORDER_LOG_SQL = """
WITH current_version AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rk
                 FROM purchases WHERE order_id IS NOT NULL) WHERE rk = 1
)
SELECT order_id, customer_id, order_ts, amount,
       coalesce(discount_amount, 0)::DECIMAL(18,2) AS discount_amount,
       nullif(upper(trim(coupon_code)), '') AS coupon_code,
       lower(trim(status)) AS status, channel,
       nfc_normalize(regexp_replace(trim(delivery_city), '\\s+', ' ', 'g')) AS delivery_city,
       item_count, ingested_at, strftime(order_ts, '%Y-%m') AS period
FROM current_version
WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL AND amount IS NOT NULL
  AND order_ts >= TIMESTAMP '2023-01-01' AND order_ts < TIMESTAMP '2024-07-01'"""

_ROSTER_STATUS = """
WITH labelled AS (
  SELECT customer_id, assigned_at,
         arm IS NULL AS is_null,
         CASE WHEN lower(trim(arm)) IN ('test', 'teste') THEN 'test'
              WHEN lower(trim(arm)) IN ('control', 'controle') THEN 'control' END AS mapped
  FROM assignments WHERE customer_id IS NOT NULL
), status AS (
  SELECT customer_id, min(assigned_at) AS assigned_at,
         CASE WHEN count(*) = count(mapped) AND count(DISTINCT mapped) = 1 THEN min(mapped) END AS arm
  FROM labelled GROUP BY customer_id
)"""

INGEST_ROSTER_SQL = _ROSTER_STATUS + """
SELECT s.customer_id, s.arm, s.assigned_at,
       s.customer_id IN (SELECT customer_id FROM shoppers) AS in_customer_table
FROM status s WHERE s.arm IS NOT NULL"""

INGEST_COUPON_SENDS_SQL = _ROSTER_STATUS + """,
sends AS (SELECT DISTINCT * FROM coupon_sends),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sent_at, coupon_code) AS rk,
         count(*) OVER (PARTITION BY customer_id) AS n_sends
  FROM sends
), codes AS (SELECT customer_id, count(DISTINCT coupon_code) AS n_codes FROM sends GROUP BY customer_id)
SELECT r.customer_id, r.coupon_code, r.coupon_type, r.coupon_value, r.sent_at AS first_sent_at,
       r.n_sends::BIGINT AS n_sends, c.n_codes::BIGINT AS n_codes, s.arm
FROM ranked r JOIN codes c USING (customer_id) LEFT JOIN status s ON s.customer_id = r.customer_id
WHERE r.rk = 1"""

BUILD_CUSTOMER_PANEL_SQL = PANEL_SQL + """
SELECT customer_id, arm, period, period_idx, n_orders, gmv FROM panel"""
