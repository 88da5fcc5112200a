"""Data-quality jobs: problems in the order log and the roster, and roster balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions.numeric import count_where
from promolab.functions.stats import chi2_one_dof_sf_udf
from promolab.operators import quality
from promolab.plans.context import COUNTED_AND_ASSIGNED_SQL, open_study
from promolab.sources import roster


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order log's problems per check."""
    study = open_study(spark, data_dir)
    return quality.order_quality_report(study.tables.purchases, study.tables.shoppers)


def duplicate_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that arrived in several distinct versions and what changed."""
    return quality.duplicate_order_versions(open_study(spark, data_dir).tables.purchases)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: orders first seen after the month closed."""
    study = open_study(spark, data_dir)
    return quality.late_arrival_report(study.tables.purchases, study.calendar)


def unassigned_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: order volume from customers outside the valid roster."""
    study = open_study(spark, data_dir)
    return quality.unassigned_buyers(study.counted(), study.roster, study.calendar)


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers left out of the roster, with the reason."""
    return roster.roster_conflicts(open_study(spark, data_dir).tables.assignments)


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of the valid roster's split against half-and-half."""
    assigned = open_study(spark, data_dir).roster
    counts = assigned.agg(count_where(F.col("arm") == "test").alias("n_test"),
                          count_where(F.col("arm") == "control").alias("n_control"))
    total = F.col("n_test") + F.col("n_control")
    expected = F.when(total > 0, total.cast("double") / 2.0)
    chi = ((F.col("n_test") - F.col("expected")) ** 2 + (F.col("n_control") - F.col("expected")) ** 2) \
        / F.col("expected")
    return (counts.withColumn("expected", expected)
            .withColumn("chi_square", F.when(F.col("expected").isNotNull(), chi))
            .withColumn("p_value", chi2_one_dof_sf_udf(F.col("chi_square"))))


# Equivalent DuckDB SQL for the jobs above; tests compare the jobs with it.
ROSTER_CONFLICTS_SQL = """
WITH labelled AS (
  SELECT customer_id, arm,
         CASE WHEN lower(trim(arm)) IN ('test', 'teste') THEN 'test'
              WHEN lower(trim(arm)) IN ('control', 'controle') THEN 'control' END AS mapped
  FROM assignments WHERE customer_id IS NOT NULL
), per_customer AS (
  SELECT customer_id, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE mapped = 'test') AS n_test,
         count(*) FILTER (WHERE mapped = 'control') AS n_control,
         count(*) FILTER (WHERE arm IS NULL) AS n_null,
         count(*) FILTER (WHERE arm IS NOT NULL AND mapped IS NULL) AS n_unknown,
         list_sort(list_distinct(list(arm) FILTER (WHERE arm IS NOT NULL))) AS labels
  FROM labelled GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN n_test > 0 AND n_control > 0 THEN 'both_arms'
            WHEN n_null > 0 THEN 'null_label' ELSE 'unknown_label' END AS reason,
       n_rows, coalesce(labels, []) AS labels
FROM per_customer
WHERE (n_test > 0 AND n_control > 0) OR n_null > 0 OR n_unknown > 0"""

UNASSIGNED_BUYERS_SQL = COUNTED_AND_ASSIGNED_SQL + """,
per_customer AS (
  SELECT o.customer_id, p.period, count(*) AS n, sum(o.amount) AS gmv
  FROM counted o JOIN study_periods p
    ON o.order_ts >= CAST(p.start_date AS TIMESTAMP) AND o.order_ts < CAST(p.end_date AS TIMESTAMP)
  GROUP BY o.customer_id, p.period
)
SELECT c.period, count(*)::BIGINT AS buyers,
       count(*) FILTER (WHERE a.customer_id IS NULL)::BIGINT AS unassigned_buyers,
       sum(n)::BIGINT AS orders,
       coalesce(sum(n) FILTER (WHERE a.customer_id IS NULL), 0)::BIGINT AS unassigned_orders,
       coalesce(sum(gmv) FILTER (WHERE a.customer_id IS NULL), 0)::DECIMAL(28,2) AS unassigned_gmv,
       coalesce(sum(n) FILTER (WHERE a.customer_id IS NULL), 0)::DOUBLE / sum(n)::DOUBLE AS unassigned_order_share
FROM per_customer c LEFT JOIN assigned a ON a.customer_id = c.customer_id
GROUP BY c.period"""

_ORDER_HISTORY = """
WITH versions AS (
  SELECT order_id, ingested_at, count(*) AS copies, max(order_ts) AS order_ts,
         max(status) AS status, max(amount) AS amount
  FROM purchases GROUP BY order_id, ingested_at
), history AS (
  SELECT order_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
         arg_min_null(order_ts, ingested_at) AS first_order_ts,
         arg_max_null(order_ts, ingested_at) AS current_order_ts
  FROM versions GROUP BY order_id
)"""

LATE_ARRIVAL_REPORT_SQL = _ORDER_HISTORY + """
SELECT p.period, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE h.first_ingested_at >= CAST(p.end_date AS TIMESTAMP))::BIGINT AS late_orders,
       (count(*) FILTER (WHERE h.first_ingested_at >= CAST(p.end_date AS TIMESTAMP)))::DOUBLE / count(*) AS late_share,
       max(date_diff('microsecond', h.current_order_ts, h.first_ingested_at)::DOUBLE / 86400000000.0) AS max_delay_days
FROM history h JOIN study_periods p
  ON h.current_order_ts >= CAST(p.start_date AS TIMESTAMP) AND h.current_order_ts < CAST(p.end_date AS TIMESTAMP)
GROUP BY p.period"""

DUPLICATE_ORDER_VERSIONS_SQL = """
WITH versions AS (
  SELECT order_id, ingested_at, count(*) AS copies, max(status) AS status, max(amount) AS amount
  FROM purchases GROUP BY order_id, ingested_at
), history AS (
  SELECT order_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
         arg_min_null(status, ingested_at) AS first_status, arg_max_null(status, ingested_at) AS last_status,
         arg_min_null(amount, ingested_at) AS first_amount, arg_max_null(amount, ingested_at) AS last_amount
  FROM versions GROUP BY order_id
)
SELECT order_id, n_rows, n_versions, first_ingested_at, last_ingested_at,
       lower(trim(first_status)) AS first_status, lower(trim(last_status)) AS last_status,
       first_amount IS DISTINCT FROM last_amount AS amount_changed
FROM history WHERE n_versions >= 2"""

ORDER_QUALITY_REPORT_SQL = _ORDER_HISTORY + """,
current_version AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rk FROM purchases)
  WHERE rk = 1
), found AS (
  SELECT 'all_rows' AS "check", (SELECT count(*) FROM purchases) AS rows
  UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
  UNION ALL SELECT 'superseded_version', (SELECT sum(n_versions) - count(*) FROM history)
  UNION ALL SELECT 'null_customer', (SELECT count(*) FROM current_version WHERE customer_id IS NULL)
  UNION ALL SELECT 'null_order_ts', (SELECT count(*) FROM current_version WHERE order_ts IS NULL)
  UNION ALL SELECT 'null_amount', (SELECT count(*) FROM current_version WHERE amount IS NULL)
  UNION ALL SELECT 'outside_calendar', (SELECT count(*) FROM current_version WHERE order_ts IS NOT NULL
      AND (order_ts < TIMESTAMP '2023-01-01' OR order_ts >= TIMESTAMP '2024-07-01'))
  UNION ALL SELECT 'unknown_customer', (SELECT count(*) FROM current_version WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM shoppers))
  UNION ALL SELECT 'unknown_status', (SELECT count(*) FROM current_version
      WHERE lower(trim(status)) NOT IN ('delivered', 'cancelled', 'refunded'))
  UNION ALL SELECT 'negative_amount', (SELECT count(*) FROM current_version WHERE amount < 0)
  UNION ALL SELECT 'late_arrival', (SELECT count(*) FROM history
      WHERE date_diff('microsecond', first_order_ts, first_ingested_at) > 86400000000)
)
SELECT "check", rows::BIGINT AS rows FROM found"""
