"""Longitudinal jobs: whether effects last, cohorts, LTV, seasonality and timing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promolab.operators import longitudinal, panel
from promolab.plans.context import COUNTED_AND_ASSIGNED_SQL, PANEL_SQL, POST, open_study

LTV_HORIZON = 3
BASELINE_CUTOFF = dt.date(2024, 1, 1)


def effect_over_horizon(spark: SparkSession, data_dir: str, post: str = POST) -> DataFrame:
    """Cumulative orders and GMV per customer by arm for each month from post on."""
    study = open_study(spark, data_dir)
    sparse = panel.customer_period_totals(study.counted(), study.roster, study.calendar)
    return longitudinal.effect_over_horizon(sparse, study.roster, study.calendar, post)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each arm's first-order cohort buying again k months later."""
    study = open_study(spark, data_dir)
    sparse = panel.customer_period_totals(study.counted(), study.roster, study.calendar)
    return longitudinal.cohort_retention(sparse, study.calendar)


def customer_ltv(spark: SparkSession, data_dir: str, post: str = POST, horizon: int = LTV_HORIZON) -> DataFrame:
    """Realised GMV and orders per assigned customer over the horizon from post."""
    study = open_study(spark, data_dir)
    return longitudinal.customer_ltv(study.counted(), study.roster, study.calendar.following(post, horizon))


def ltv_gap_by_arm(spark: SparkSession, data_dir: str, post: str = POST, horizon: int = LTV_HORIZON) -> DataFrame:
    """Mean realised LTV per customer in each arm and the gap."""
    return longitudinal.ltv_gap_by_arm(customer_ltv(spark, data_dir, post, horizon))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: order rate per day against the overall rate."""
    study = open_study(spark, data_dir)
    return longitudinal.seasonality_index(study.counted(), study.calendar.start, study.calendar.end)


def pre_trend_check(spark: SparkSession, data_dir: str, post: str = POST) -> DataFrame:
    """Orders per customer by arm in every month before the campaign."""
    study = open_study(spark, data_dir)
    totals = panel.period_arm_totals(study.counted(), study.roster, study.calendar)
    return longitudinal.pre_trend_check(totals, study.calendar, post)


def daily_order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, GMV and discount per day and arm."""
    study = open_study(spark, data_dir)
    return longitudinal.daily_order_series(study.counted(("discount_amount",)), study.roster,
                                           study.calendar.start, study.calendar.end)


def inter_order_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive orders per arm and month."""
    study = open_study(spark, data_dir)
    return longitudinal.inter_order_gap_stats(study.counted(), study.roster, study.calendar)


def time_to_first_order(spark: SparkSession, data_dir: str, post: str = POST) -> DataFrame:
    """Per arm: how soon customers placed their first campaign-month order."""
    study = open_study(spark, data_dir)
    return longitudinal.time_to_first_order(study.counted(), study.roster, study.period(post))


def customer_baseline_features(spark: SparkSession, data_dir: str,
                               cutoff: dt.date = BASELINE_CUTOFF) -> DataFrame:
    """Pre-campaign history per assigned customer, for stratifying and matching."""
    study = open_study(spark, data_dir)
    return longitudinal.customer_baseline_features(study.counted(), study.roster, study.tables.shoppers,
                                                   study.calendar.start, cutoff)


# Equivalent DuckDB SQL for the jobs above; tests compare the jobs with it.
_SPARSE = PANEL_SQL + """,
sparse AS (SELECT * FROM panel WHERE n_orders > 0),
sizes AS (SELECT arm, count(*) AS customers FROM assigned GROUP BY arm)"""

EFFECT_OVER_HORIZON_SQL = _SPARSE + """,
monthly AS (
  SELECT p.period, p.period_idx, s.arm, s.customers,
         coalesce(sum(x.n_orders), 0) AS orders, coalesce(sum(x.gmv), 0) AS gmv
  FROM sizes s CROSS JOIN study_periods p
  LEFT JOIN sparse x ON x.arm = s.arm AND x.period = p.period
  WHERE p.period_idx >= (SELECT period_idx FROM study_periods WHERE period = '2024-01')
  GROUP BY p.period, p.period_idx, s.arm, s.customers
), cumulative AS (
  SELECT period, period_idx, arm,
         (sum(orders) OVER (PARTITION BY arm ORDER BY period_idx))::DOUBLE / customers AS opc,
         (sum(gmv) OVER (PARTITION BY arm ORDER BY period_idx))::DOUBLE / customers AS gpc
  FROM monthly
), sides AS (
  SELECT period, max(opc) FILTER (WHERE arm = 'test') AS ot, max(opc) FILTER (WHERE arm = 'control') AS oc,
         max(gpc) FILTER (WHERE arm = 'test') AS gt, max(gpc) FILTER (WHERE arm = 'control') AS gc
  FROM cumulative GROUP BY period
)
SELECT period, ot AS orders_per_customer_test, oc AS orders_per_customer_control, ot - oc AS gap_orders,
       gt AS gmv_per_customer_test, gc AS gmv_per_customer_control, gt - gc AS gap_gmv FROM sides"""

COHORT_RETENTION_SQL = _SPARSE + """,
firsts AS (SELECT customer_id, arm, min(period_idx) AS cohort_idx FROM sparse GROUP BY customer_id, arm),
sizes_c AS (SELECT arm, cohort_idx, count(*) AS cohort_size FROM firsts GROUP BY arm, cohort_idx),
active AS (
  SELECT f.arm, f.cohort_idx, x.period_idx - f.cohort_idx AS k, count(*) AS active
  FROM firsts f JOIN sparse x ON x.customer_id = f.customer_id
  GROUP BY f.arm, f.cohort_idx, x.period_idx - f.cohort_idx
)
SELECT s.arm, c.period AS cohort, (p.period_idx - s.cohort_idx)::INTEGER AS k, s.cohort_size::BIGINT AS cohort_size,
       coalesce(a.active, 0)::BIGINT AS active, coalesce(a.active, 0)::DOUBLE / s.cohort_size AS share
FROM sizes_c s JOIN study_periods c ON c.period_idx = s.cohort_idx
JOIN study_periods p ON p.period_idx >= s.cohort_idx
LEFT JOIN active a ON a.arm = s.arm AND a.cohort_idx = s.cohort_idx AND a.k = p.period_idx - s.cohort_idx"""

CUSTOMER_LTV_SQL = COUNTED_AND_ASSIGNED_SQL + """
SELECT a.customer_id, a.arm,
       count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-04-01')::BIGINT AS orders,
       coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-04-01'), 0)::DECIMAL(28,2) AS ltv
FROM assigned a LEFT JOIN counted o ON o.customer_id = a.customer_id
GROUP BY a.customer_id, a.arm"""

LTV_GAP_BY_ARM_SQL = "WITH ltv AS (" + CUSTOMER_LTV_SQL.replace("\n", "\n  ") + """
), agg AS (
  SELECT count(*) FILTER (WHERE arm = 'test')::BIGINT AS customers_test,
         count(*) FILTER (WHERE arm = 'control')::BIGINT AS customers_control,
         sum(ltv) FILTER (WHERE arm = 'test') AS st, sum(ltv) FILTER (WHERE arm = 'control') AS sc
  FROM ltv
)
SELECT customers_test, customers_control,
       st::DOUBLE / nullif(customers_test, 0) AS ltv_test, sc::DOUBLE / nullif(customers_control, 0) AS ltv_control,
       st::DOUBLE / nullif(customers_test, 0) - sc::DOUBLE / nullif(customers_control, 0) AS gap
FROM agg"""

SEASONALITY_INDEX_SQL = COUNTED_AND_ASSIGNED_SQL + """,
months AS (
  SELECT month(m)::INTEGER AS month, sum(date_diff('day', m, m + INTERVAL 1 MONTH))::BIGINT AS days
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS m)
  GROUP BY month(m)
), orders AS (
  SELECT month(order_ts)::INTEGER AS month, count(*) AS orders FROM counted
  WHERE order_ts >= TIMESTAMP '2023-01-01' AND order_ts < TIMESTAMP '2024-07-01' GROUP BY month(order_ts)
), rates AS (
  SELECT m.month, m.days, coalesce(o.orders, 0)::BIGINT AS orders,
         coalesce(o.orders, 0)::DOUBLE / m.days AS orders_per_day
  FROM months m LEFT JOIN orders o USING (month)
), indexed AS (
  SELECT *, orders_per_day / ((sum(orders) OVER ())::DOUBLE / (sum(days) OVER ())::DOUBLE) AS seasonal_index
  FROM rates
)
SELECT month, days, orders, orders_per_day, seasonal_index,
       (rank() OVER (ORDER BY abs(seasonal_index - 1) DESC))::INTEGER AS distance_rank
FROM indexed"""

PRE_TREND_CHECK_SQL = _SPARSE + """,
monthly AS (
  SELECT p.period, p.period_idx, s.arm, coalesce(sum(x.n_orders), 0)::DOUBLE / s.customers AS opc
  FROM sizes s CROSS JOIN study_periods p
  LEFT JOIN sparse x ON x.arm = s.arm AND x.period = p.period
  WHERE p.end_date <= DATE '2024-01-01'
  GROUP BY p.period, p.period_idx, s.arm, s.customers
), sides AS (
  SELECT period, period_idx, max(opc) FILTER (WHERE arm = 'test') AS t, max(opc) FILTER (WHERE arm = 'control') AS c
  FROM monthly GROUP BY period, period_idx
)
SELECT period, t AS orders_per_customer_test, c AS orders_per_customer_control, t - c AS diff,
       (t - c) - lag(t - c) OVER (ORDER BY period_idx) AS diff_change
FROM sides"""

DAILY_ORDER_SERIES_SQL = COUNTED_AND_ASSIGNED_SQL + """
SELECT CAST(o.order_ts AS DATE) AS day, a.arm, count(*)::BIGINT AS orders,
       count(DISTINCT o.customer_id)::BIGINT AS buyers, sum(o.amount)::DECIMAL(28,2) AS gmv,
       sum(coalesce(o.discount_amount, 0))::DECIMAL(28,2) AS discount
FROM counted o JOIN assigned a ON a.customer_id = o.customer_id
WHERE o.order_ts >= TIMESTAMP '2023-01-01' AND o.order_ts < TIMESTAMP '2024-07-01'
GROUP BY CAST(o.order_ts AS DATE), a.arm"""

INTER_ORDER_GAP_STATS_SQL = COUNTED_AND_ASSIGNED_SQL + """,
inside AS (
  SELECT customer_id, order_ts,
         lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS prev_ts
  FROM counted WHERE order_ts >= TIMESTAMP '2023-01-01' AND order_ts < TIMESTAMP '2024-07-01'
), gaps AS (
  SELECT i.customer_id, strftime(i.order_ts, '%Y-%m') AS period,
         date_diff('microsecond', i.prev_ts, i.order_ts)::DOUBLE / 86400000000.0 AS gap_days
  FROM inside i WHERE i.prev_ts IS NOT NULL
)
SELECT a.arm, g.period, count(*)::BIGINT AS n_gaps, avg(g.gap_days) AS mean_gap_days,
       quantile_cont(g.gap_days, 0.5) AS median_gap_days
FROM gaps g JOIN assigned a ON a.customer_id = g.customer_id
GROUP BY a.arm, g.period"""

TIME_TO_FIRST_ORDER_SQL = COUNTED_AND_ASSIGNED_SQL + """,
firsts AS (
  SELECT customer_id, min(order_ts) AS first_ts FROM counted
  WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-02-01' GROUP BY customer_id
), joined AS (
  SELECT a.arm, f.first_ts,
         date_diff('microsecond', TIMESTAMP '2024-01-01', f.first_ts)::DOUBLE / 86400000000.0 AS days
  FROM assigned a LEFT JOIN firsts f ON f.customer_id = a.customer_id
)
SELECT arm, count(*)::BIGINT AS customers, count(first_ts)::BIGINT AS converted,
       count(first_ts)::DOUBLE / count(*) AS conversion, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days
FROM joined GROUP BY arm"""

CUSTOMER_BASELINE_FEATURES_SQL = COUNTED_AND_ASSIGNED_SQL + """,
history AS (
  SELECT customer_id, count(*) AS orders_before, sum(amount) AS gmv_before, max(order_ts) AS last_order_ts
  FROM counted WHERE order_ts >= TIMESTAMP '2023-01-01' AND order_ts < TIMESTAMP '2024-01-01'
  GROUP BY customer_id
)
SELECT a.customer_id, a.arm, coalesce(h.orders_before, 0)::BIGINT AS orders_before,
       coalesce(h.gmv_before, 0)::DECIMAL(28,2) AS gmv_before, h.last_order_ts,
       floor(date_diff('microsecond', h.last_order_ts, TIMESTAMP '2024-01-01')::DOUBLE / 86400000000.0)::INTEGER AS recency_days,
       lower(trim(s.tier)) AS tier,
       floor(date_diff('microsecond', s.signup_ts, TIMESTAMP '2024-01-01')::DOUBLE / 86400000000.0)::INTEGER AS tenure_days
FROM assigned a LEFT JOIN history h ON h.customer_id = a.customer_id
LEFT JOIN shoppers s ON s.customer_id = a.customer_id"""
