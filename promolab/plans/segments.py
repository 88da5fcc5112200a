"""Segment jobs: lifecycle labels, per-segment reports and baseline balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.operators import compare, lifecycle, metrics
from promolab.operators.panel import customer_windows
from promolab.plans.context import (
    COUNTED_AND_ASSIGNED_SQL,
    POST,
    PRE,
    PRE_POST_SUMMARY_SQL,
    PREVIOUS,
    Study,
    open_study,
)
from promolab.plans.headline import pre_post_summary, report_sql
from promolab.session import materialize, new_work_dir
from promolab.sources.customers import customer_cities, customer_tiers


def lifecycle_segments(spark: SparkSession, data_dir: str, previous: str = PREVIOUS,
                       current: str = PRE) -> DataFrame:
    """Label every assigned customer by their orders in current, previous and earlier months."""
    study = open_study(spark, data_dir)
    return lifecycle.lifecycle_segments(study.counted(), study.roster, study.calendar, previous, current)


def _lifecycle_summary(study: Study, previous: str, pre: str, post: str) -> DataFrame:
    return lifecycle.lifecycle_summary(study.counted(), study.roster, study.calendar, previous, pre, post)


def lifecycle_breakdown(spark: SparkSession, data_dir: str, previous: str = PREVIOUS,
                        pre: str = PRE, post: str = POST) -> DataFrame:
    """Campaign results per baseline lifecycle label and arm."""
    study = open_study(spark, data_dir)
    return lifecycle.lifecycle_breakdown(_lifecycle_summary(study, previous, pre, post))


def retention_by_lifecycle(spark: SparkSession, data_dir: str, previous: str = PREVIOUS,
                           pre: str = PRE, post: str = POST) -> DataFrame:
    """Retention from pre to post per baseline lifecycle of pre buyers and arm."""
    study = open_study(spark, data_dir)
    return lifecycle.retention_by_lifecycle(_lifecycle_summary(study, previous, pre, post))


def baseline_balance(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Arm means, variances and standardised differences of baseline orders and GMV."""
    summary = pre_post_summary(open_study(spark, data_dir), pre, post)
    covariates = summary.select("arm", F.col("n_pre").alias("n_orders"), F.col("gmv_pre").alias("gmv"))
    return compare.baseline_balance(covariates, ["n_orders", "gmv"])


def segment_and_balance_review(spark: SparkSession, data_dir: str, previous: str = PREVIOUS,
                               pre: str = PRE, post: str = POST,
                               output_dir: str | None = None) -> DataFrame:
    """Write baseline lifecycle labels and the balance table; return the
    breakdown of campaign results per lifecycle and arm."""
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "segment_and_balance_review")
    summary = materialize(_lifecycle_summary(study, previous, pre, post))
    (summary.select("customer_id", "arm", "lifecycle",
                    F.col("n_pre").alias("orders_current"), F.col("n_previous").alias("orders_previous"),
                    F.col("n_earlier").alias("orders_earlier"))
     .write.mode("overwrite").parquet(f"{out}/lifecycle"))
    labels = spark.read.parquet(f"{out}/lifecycle")
    covariates = (labels.join(summary.select("customer_id", "gmv_pre"), "customer_id")
                  .select("arm", F.col("orders_current").alias("n_orders"), F.col("gmv_pre").alias("gmv")))
    compare.baseline_balance(covariates, ["n_orders", "gmv"]).write.mode("overwrite") \
        .parquet(f"{out}/baseline_balance")
    return lifecycle.lifecycle_breakdown(summary)


def _tier_summary(study: Study, pre: str, post: str) -> DataFrame:
    tiers = customer_tiers(study.tables.shoppers)
    keyed = study.roster.join(tiers, "customer_id", "left") \
        .withColumn("tier", F.coalesce(F.col("tier"), F.lit("unknown")))
    return customer_windows(study.counted(), keyed, {"pre": study.period(pre), "post": study.period(post)})


def campaign_report_by_segment(spark: SparkSession, data_dir: str, pre: str = PRE,
                               post: str = POST) -> DataFrame:
    """The headline report for each customer tier."""
    study = open_study(spark, data_dir)
    return metrics.campaign_report(_tier_summary(study, pre, post), by=["tier"])


def campaign_report_by_city(spark: SparkSession, data_dir: str, pre: str = PRE,
                            post: str = POST) -> DataFrame:
    """The headline report per home city, spellings folded to one key."""
    study = open_study(spark, data_dir)
    cities = customer_cities(study.tables.shoppers)
    keyed = (study.roster.join(cities, "customer_id", "left")
             .withColumn("city", F.coalesce(F.col("city"), F.lit("unknown"))))
    summary = customer_windows(study.counted(), keyed, {"pre": study.period(pre), "post": study.period(post)})
    return metrics.campaign_report(summary, by=["city"])


# Equivalent DuckDB SQL for the jobs above; tests compare the jobs with it.
_LIFECYCLE = COUNTED_AND_ASSIGNED_SQL + """,
windows AS (
  SELECT a.customer_id, a.arm,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01')::BIGINT AS n_pre,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-11-01' AND o.order_ts < TIMESTAMP '2023-12-01')::BIGINT AS n_previous,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-01-01' AND o.order_ts < TIMESTAMP '2023-11-01')::BIGINT AS n_earlier,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01')::BIGINT AS n_post,
    coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01'), 0) AS gmv_pre,
    coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01'), 0) AS gmv_post
  FROM assigned a LEFT JOIN counted o ON o.customer_id = a.customer_id
  GROUP BY a.customer_id, a.arm
), with_label AS (
  SELECT *, CASE WHEN n_pre > 0 AND n_previous > 0 THEN 'active'
                 WHEN n_pre > 0 AND n_earlier > 0 THEN 'reactivated'
                 WHEN n_pre > 0 THEN 'new'
                 WHEN n_previous > 0 THEN 'churned'
                 WHEN n_earlier > 0 THEN 'dormant' ELSE 'never' END AS lifecycle
  FROM windows
)"""

LIFECYCLE_SEGMENTS_SQL = _LIFECYCLE + """
SELECT customer_id, arm, lifecycle, n_pre AS orders_current, n_previous AS orders_previous,
       n_earlier AS orders_earlier FROM with_label"""

LIFECYCLE_BREAKDOWN_SQL = _LIFECYCLE + """
SELECT lifecycle, arm, count(*)::BIGINT AS customers,
       (count(*) FILTER (WHERE n_post > n_pre))::DOUBLE / count(*) AS increase_share,
       (sum(n_post) - sum(n_pre))::DOUBLE / nullif(sum(n_pre), 0)::DOUBLE AS order_growth,
       (sum(gmv_post) - sum(gmv_pre))::DOUBLE / nullif(sum(gmv_pre)::DOUBLE, 0) AS gmv_growth
FROM with_label GROUP BY lifecycle, arm"""

SEGMENT_AND_BALANCE_REVIEW_SQL = LIFECYCLE_BREAKDOWN_SQL

RETENTION_BY_LIFECYCLE_SQL = _LIFECYCLE + """
SELECT lifecycle, arm, count(*)::BIGINT AS buyers_pre,
       (count(*) FILTER (WHERE n_post > 0))::BIGINT AS retained,
       (count(*) FILTER (WHERE n_post > 0))::DOUBLE / count(*) AS rate
FROM with_label WHERE n_pre > 0 GROUP BY lifecycle, arm"""

BASELINE_BALANCE_SQL = PRE_POST_SUMMARY_SQL + """,
stats AS (
  SELECT 'n_orders' AS covariate,
         count(*) FILTER (WHERE arm = 'test') AS nt, count(*) FILTER (WHERE arm = 'control') AS nc,
         avg(n_pre::DOUBLE) FILTER (WHERE arm = 'test') AS mean_test,
         avg(n_pre::DOUBLE) FILTER (WHERE arm = 'control') AS mean_control,
         var_samp(n_pre::DOUBLE) FILTER (WHERE arm = 'test') AS var_test,
         var_samp(n_pre::DOUBLE) FILTER (WHERE arm = 'control') AS var_control
  FROM summary
  UNION ALL
  SELECT 'gmv', count(*) FILTER (WHERE arm = 'test'), count(*) FILTER (WHERE arm = 'control'),
         avg(gmv_pre::DOUBLE) FILTER (WHERE arm = 'test'), avg(gmv_pre::DOUBLE) FILTER (WHERE arm = 'control'),
         var_samp(gmv_pre::DOUBLE) FILTER (WHERE arm = 'test'), var_samp(gmv_pre::DOUBLE) FILTER (WHERE arm = 'control')
  FROM summary
), scored AS (
  SELECT *, CASE WHEN nt >= 2 AND nc >= 2 AND sqrt((var_test + var_control) / 2) > 0
                 THEN (mean_test - mean_control) / sqrt((var_test + var_control) / 2) END AS smd
  FROM stats
)
SELECT covariate, mean_test, mean_control, var_test, var_control, smd, abs(smd) > 0.1 AS imbalanced FROM scored"""

_TIER_SUMMARY = COUNTED_AND_ASSIGNED_SQL + """,
keyed AS (
  SELECT a.customer_id, a.arm, coalesce(lower(trim(s.tier)), 'unknown') AS tier
  FROM assigned a LEFT JOIN shoppers s ON s.customer_id = a.customer_id
), summary AS (
  SELECT k.customer_id, k.arm, k.tier,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01')::BIGINT AS n_pre,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01')::BIGINT AS n_post,
    coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01'), 0)::DECIMAL(28,2) AS gmv_pre,
    coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01'), 0)::DECIMAL(28,2) AS gmv_post
  FROM keyed k LEFT JOIN counted o ON o.customer_id = k.customer_id
  GROUP BY k.customer_id, k.arm, k.tier
)"""

CAMPAIGN_REPORT_BY_SEGMENT_SQL = report_sql(_TIER_SUMMARY, "tier")

CAMPAIGN_REPORT_BY_CITY_SQL = report_sql(
    _TIER_SUMMARY.replace(
        "coalesce(lower(trim(s.tier)), 'unknown') AS tier",
        "coalesce(nullif(strip_accents(lower(regexp_replace(trim(s.home_city), '\\s+', ' ', 'g'))), ''), 'unknown') AS city")
    .replace("k.tier", "k.city"), "city")
