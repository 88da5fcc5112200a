"""Inference jobs: tests of the arm gap, resampling intervals and decompositions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.operators import inference, metrics
from promolab.plans.context import POST, PRE, open_study
from promolab.plans.headline import PRE_POST_SUMMARY_SQL, pre_post_summary


def _summary(spark: SparkSession, data_dir: str, pre: str, post: str) -> DataFrame:
    return pre_post_summary(open_study(spark, data_dir), pre, post)


def increase_share_ztest(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Two-proportion z-test of the increase shares."""
    return inference.increase_share_ztest(metrics.arm_totals(_summary(spark, data_dir, pre, post)))


def gmv_change_welch_test(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Welch t-test of the per-customer GMV change between arms."""
    summary = _summary(spark, data_dir, pre, post)
    changes = summary.select("arm", (F.col("gmv_post") - F.col("gmv_pre")).alias("change"))
    return inference.welch_test(changes, "change")


def difference_in_differences(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Difference-in-differences of orders and GMV per customer."""
    return inference.difference_in_differences(metrics.arm_totals(_summary(spark, data_dir, pre, post)))


def gmv_growth_decomposition(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """GMV change split into buyers, orders per buyer and ticket."""
    return inference.gmv_growth_decomposition(_summary(spark, data_dir, pre, post))


def frequency_transition_matrix(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Movement between pre and post order-count buckets per arm."""
    return inference.frequency_transition_matrix(_summary(spark, data_dir, pre, post))


def permutation_test_gap(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Permutation p-value for the increase-share gap."""
    return inference.permutation_test(metrics.arm_totals(_summary(spark, data_dir, pre, post)))


def bootstrap_gap_interval(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST,
                           level: float = 0.95) -> DataFrame:
    """Bootstrap confidence interval for the increase-share gap in pp."""
    return inference.bootstrap_gap_interval(metrics.arm_totals(_summary(spark, data_dir, pre, post)), level)


# Equivalent DuckDB SQL for the jobs without distribution tails or resampling; tests compare the jobs with it.
_TOTALS = PRE_POST_SUMMARY_SQL + """,
totals AS (
  SELECT count(*) FILTER (WHERE arm = 'test') AS ct, count(*) FILTER (WHERE arm = 'control') AS cc,
         coalesce(sum(n_pre) FILTER (WHERE arm = 'test'), 0) AS opt, coalesce(sum(n_post) FILTER (WHERE arm = 'test'), 0) AS oqt,
         coalesce(sum(n_pre) FILTER (WHERE arm = 'control'), 0) AS opc, coalesce(sum(n_post) FILTER (WHERE arm = 'control'), 0) AS oqc,
         coalesce(sum(gmv_pre) FILTER (WHERE arm = 'test'), 0) AS gpt, coalesce(sum(gmv_post) FILTER (WHERE arm = 'test'), 0) AS gqt,
         coalesce(sum(gmv_pre) FILTER (WHERE arm = 'control'), 0) AS gpc, coalesce(sum(gmv_post) FILTER (WHERE arm = 'control'), 0) AS gqc
  FROM summary
)"""

DIFFERENCE_IN_DIFFERENCES_SQL = _TOTALS + """,
means AS (
  SELECT 'orders' AS metric, opt::DOUBLE / nullif(ct, 0) AS test_pre, oqt::DOUBLE / nullif(ct, 0) AS test_post,
         opc::DOUBLE / nullif(cc, 0) AS control_pre, oqc::DOUBLE / nullif(cc, 0) AS control_post FROM totals
  UNION ALL
  SELECT 'gmv', gpt::DOUBLE / nullif(ct, 0), gqt::DOUBLE / nullif(ct, 0), gpc::DOUBLE / nullif(cc, 0),
         gqc::DOUBLE / nullif(cc, 0) FROM totals
)
SELECT *, (test_post - test_pre) - (control_post - control_pre) AS did FROM means"""

GMV_GROWTH_DECOMPOSITION_SQL = PRE_POST_SUMMARY_SQL + """,
per_arm AS (
  SELECT arm, count(*) FILTER (WHERE n_pre > 0) AS bp, count(*) FILTER (WHERE n_post > 0) AS bq,
         sum(n_pre) AS op, sum(n_post) AS oq, sum(gmv_pre) AS gp, sum(gmv_post) AS gq
  FROM summary GROUP BY arm
)
SELECT arm, bq::DOUBLE / nullif(bp, 0) AS buyers_ratio,
       (oq::DOUBLE / nullif(bq, 0)) / nullif(op::DOUBLE / nullif(bp, 0), 0) AS frequency_ratio,
       (gq::DOUBLE / nullif(oq, 0)::DOUBLE) / nullif(gp::DOUBLE / nullif(op, 0)::DOUBLE, 0) AS ticket_ratio,
       gq::DOUBLE / nullif(gp::DOUBLE, 0) AS gmv_ratio
FROM per_arm"""

FREQUENCY_TRANSITION_MATRIX_SQL = PRE_POST_SUMMARY_SQL + """,
cells AS (
  SELECT arm, CASE WHEN n_pre >= 3 THEN '3+' ELSE n_pre::VARCHAR END AS pre_bucket,
         CASE WHEN n_post >= 3 THEN '3+' ELSE n_post::VARCHAR END AS post_bucket, count(*)::BIGINT AS customers
  FROM summary GROUP BY ALL
)
SELECT *, customers::DOUBLE / sum(customers) OVER (PARTITION BY arm) AS share FROM cells"""
