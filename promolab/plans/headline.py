"""The study's headline jobs: the campaign report and its component metrics.

Every job counts orders by the same rule (each order's current version,
complete and delivered) and compares every validly assigned customer, with
or without orders, between the baseline month ``pre`` and the campaign
month ``post``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolab.operators import metrics, panel
from promolab.plans.context import (
    COUNTED_AND_ASSIGNED_SQL,
    PANEL_SQL,
    POST,
    PRE,
    PRE_POST_SUMMARY_SQL,
    Study,
    open_study,
)
from promolab.session import new_work_dir
from promolab.sources.calendar import week_windows
from promolab.sources.roster import validate_roster


def pre_post_summary(study: Study, pre: str = PRE, post: str = POST) -> DataFrame:
    """One row per assigned customer with n/gmv in pre and post."""
    return panel.customer_windows(study.counted(), study.roster,
                                  {"pre": study.period(pre), "post": study.period(post)})


def campaign_report(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST,
                    output_dir: str | None = None) -> DataFrame:
    """Headline test-versus-control metrics with gaps: one row per metric.

    The roster is validated first; the report is written to ``output_dir``
    (a fresh folder under the shared folder by default) and read back.
    """
    study = open_study(spark, data_dir)
    validate_roster(study.tables.assignments)
    report = metrics.campaign_report(pre_post_summary(study, pre, post))
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "campaign_report")
    report.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("metric", "test", "control", "gap", "unit")


def frequency_change(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Per customer: orders in pre and post, the difference and its direction."""
    return metrics.frequency_change(pre_post_summary(open_study(spark, data_dir), pre, post))


def frequency_increase_share(spark: SparkSession, data_dir: str, pre: str = PRE,
                             post: str = POST) -> DataFrame:
    """Per arm: share of customers with more orders in post than in pre."""
    return metrics.frequency_increase_share(pre_post_summary(open_study(spark, data_dir), pre, post))


def increase_share_gap(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """One row: the two arms' increase shares and their gap in pp."""
    return metrics.increase_share_gap(pre_post_summary(open_study(spark, data_dir), pre, post))


def order_volume_growth(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Per arm: total orders in pre and post and their relative growth."""
    return metrics.order_volume_growth(pre_post_summary(open_study(spark, data_dir), pre, post))


def gmv_growth(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Per arm: total GMV in pre and post and its relative growth."""
    return metrics.gmv_growth(pre_post_summary(open_study(spark, data_dir), pre, post))


def retention_rate(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Per arm: share of pre buyers who bought again in post."""
    return metrics.retention_rate(pre_post_summary(open_study(spark, data_dir), pre, post))


def period_totals(study: Study) -> DataFrame:
    return panel.period_arm_totals(study.counted(), study.roster, study.calendar)


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and arm: customers, buyers, orders and orders per customer/buyer."""
    return metrics.purchase_frequency(period_totals(open_study(spark, data_dir)))


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and arm: pooled GMV per order."""
    return metrics.average_ticket(period_totals(open_study(spark, data_dir)))


def consumption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and arm: spend per customer and buyer, and the repeat-buyer share."""
    return metrics.consumption_profile(period_totals(open_study(spark, data_dir)))


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (period, arm, metric, value) table for comparative charts."""
    return metrics.comparison_series(period_totals(open_study(spark, data_dir)))


def customer_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assigned customer's ticket in each month (null without orders)."""
    study = open_study(spark, data_dir)
    return metrics.customer_ticket(panel.customer_panel(study.counted(), study.roster, study.calendar))


def channel_mix_shift(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Per arm and channel: share of the arm's orders in pre and post, and the change."""
    study = open_study(spark, data_dir)
    return metrics.channel_mix_shift(study.counted(("channel",)), study.roster, study.period(pre), study.period(post))


def merchant_concentration_by_arm(spark: SparkSession, data_dir: str, post: str = POST, top: int = 10) -> DataFrame:
    """Per arm: the top merchants by campaign-month GMV and their shares of the arm's GMV."""
    study = open_study(spark, data_dir)
    return metrics.merchant_concentration(study.counted(("merchant_id",)), study.roster, study.period(post), top)


def holdout_decay(spark: SparkSession, data_dir: str, post: str = POST) -> DataFrame:
    """Per week of the campaign month (days 1-7, 8-14, 15-21, 22-28, 29-end):
    each arm's share of customers ordering that week and the gap, to see how
    fast the effect fades after the send."""
    study = open_study(spark, data_dir)
    weeks = week_windows(study.period(post))
    summary = panel.customer_windows(study.counted(), study.roster, {key: p for key, _, p in weeks})
    return metrics.weekly_buyer_shares(summary, [(key, label) for key, label, _ in weeks])


def label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted orders inside the calendar, tagged with their month."""
    study = open_study(spark, data_dir)
    return (panel.label_periods(study.counted(), study.calendar)
            .select("order_id", "customer_id", "order_ts", "amount", "period", "period_idx"))


def attach_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted orders of validly assigned customers, with their arm."""
    study = open_study(spark, data_dir)
    return (panel.attach_arm(study.counted(), study.roster)
            .select("order_id", "customer_id", "order_ts", "amount", "arm"))


# Equivalent DuckDB SQL for the jobs above, built on the shared rules; tests compare the jobs with it.
_ARM_TOTALS = """,
totals AS (
  SELECT arm, count(*)::BIGINT AS customers,
         count(*) FILTER (WHERE n_post > n_pre)::BIGINT AS increased,
         sum(n_pre)::BIGINT AS orders_pre, sum(n_post)::BIGINT AS orders_post,
         sum(gmv_pre) AS gmv_pre, sum(gmv_post) AS gmv_post,
         count(*) FILTER (WHERE n_pre > 0)::BIGINT AS buyers_pre,
         count(*) FILTER (WHERE n_pre > 0 AND n_post > 0)::BIGINT AS retained
  FROM summary GROUP BY arm
)"""

def report_sql(summary_sql: str, by: str | None = None) -> str:
    """Equivalent DuckDB SQL of the headline report over a ``summary`` CTE, optionally per ``by``."""
    key = f"{by}, " if by else ""
    group = f"GROUP BY arm, {by}" if by else "GROUP BY arm"
    keys_cte = (f"keys AS (SELECT DISTINCT {by} FROM summary)" if by
                else "keys AS (SELECT 1 AS one)")
    join_keys = f"v.{by} = k.{by} AND " if by else ""
    return summary_sql + f""",
totals AS (
  SELECT {key}arm, count(*)::BIGINT AS customers,
         count(*) FILTER (WHERE n_post > n_pre)::BIGINT AS increased,
         sum(n_pre)::BIGINT AS orders_pre, sum(n_post)::BIGINT AS orders_post,
         sum(gmv_pre) AS gmv_pre, sum(gmv_post) AS gmv_post,
         count(*) FILTER (WHERE n_pre > 0)::BIGINT AS buyers_pre,
         count(*) FILTER (WHERE n_pre > 0 AND n_post > 0)::BIGINT AS retained
  FROM summary {group}
), metric_values AS (
  SELECT {key}arm, 'frequency_increase_share' AS metric, increased::DOUBLE / nullif(customers, 0) AS v FROM totals
  UNION ALL SELECT {key}arm, 'order_volume_growth', (orders_post - orders_pre)::DOUBLE / nullif(orders_pre, 0)::DOUBLE FROM totals
  UNION ALL SELECT {key}arm, 'gmv_growth', (gmv_post - gmv_pre)::DOUBLE / nullif(gmv_pre::DOUBLE, 0) FROM totals
  UNION ALL SELECT {key}arm, 'average_ticket', gmv_post::DOUBLE / nullif(orders_post, 0)::DOUBLE FROM totals
  UNION ALL SELECT {key}arm, 'retention_rate', retained::DOUBLE / nullif(buyers_pre, 0) FROM totals
), metrics AS (
  SELECT * FROM (VALUES ('frequency_increase_share', 'pp'), ('order_volume_growth', 'pp'),
                        ('gmv_growth', 'pp'), ('average_ticket', 'absolute'), ('retention_rate', 'pp')) AS m(metric, unit)
), {keys_cte}, sides AS (
  SELECT {"k." + by + ", " if by else ""}m.metric, m.unit,
         max(v.v) FILTER (WHERE v.arm = 'test') AS test,
         max(v.v) FILTER (WHERE v.arm = 'control') AS control
  FROM keys k CROSS JOIN metrics m LEFT JOIN metric_values v ON {join_keys}v.metric = m.metric
  GROUP BY {"k." + by + ", " if by else ""}m.metric, m.unit
)
SELECT {key}metric, test, control,
       CASE WHEN unit = 'pp' THEN (test - control) * 100.0 ELSE test - control END AS gap, unit
FROM sides"""


CAMPAIGN_REPORT_SQL = report_sql(PRE_POST_SUMMARY_SQL)

FREQUENCY_CHANGE_SQL = PRE_POST_SUMMARY_SQL + """
SELECT customer_id, arm, n_pre AS orders_pre, n_post AS orders_post, n_post - n_pre AS diff,
       CASE WHEN n_post > n_pre THEN 'increased' WHEN n_post = n_pre THEN 'unchanged' ELSE 'decreased' END AS change
FROM summary"""

FREQUENCY_INCREASE_SHARE_SQL = PRE_POST_SUMMARY_SQL + _ARM_TOTALS + """
SELECT arm, customers, increased, increased::DOUBLE / nullif(customers, 0) AS share FROM totals"""

INCREASE_SHARE_GAP_SQL = PRE_POST_SUMMARY_SQL + _ARM_TOTALS + """,
shares AS (
  SELECT max(increased::DOUBLE / nullif(customers, 0)) FILTER (WHERE arm = 'test') AS test,
         max(increased::DOUBLE / nullif(customers, 0)) FILTER (WHERE arm = 'control') AS control
  FROM totals)
SELECT test, control, (test - control) * 100.0 AS gap_pp FROM shares"""

ORDER_VOLUME_GROWTH_SQL = PRE_POST_SUMMARY_SQL + _ARM_TOTALS + """
SELECT arm, orders_pre, orders_post,
       (orders_post - orders_pre)::DOUBLE / nullif(orders_pre, 0)::DOUBLE AS growth FROM totals"""

GMV_GROWTH_SQL = PRE_POST_SUMMARY_SQL + _ARM_TOTALS + """
SELECT arm, gmv_pre::DECIMAL(28,2) AS gmv_pre, gmv_post::DECIMAL(28,2) AS gmv_post,
       (gmv_post - gmv_pre)::DOUBLE / nullif(gmv_pre::DOUBLE, 0) AS growth FROM totals"""

RETENTION_RATE_SQL = PRE_POST_SUMMARY_SQL + _ARM_TOTALS + """
SELECT arm, buyers_pre, retained, retained::DOUBLE / nullif(buyers_pre, 0) AS rate FROM totals"""

_PERIOD_TOTALS = """,
arm_sizes AS (SELECT arm, count(*)::BIGINT AS customers FROM assigned GROUP BY arm),
period_totals AS (
  SELECT p.period, s.arm, s.customers,
         count(*) FILTER (WHERE x.n_orders > 0)::BIGINT AS buyers,
         coalesce(sum(x.n_orders), 0)::BIGINT AS orders,
         coalesce(sum(x.gmv), 0)::DECIMAL(28,2) AS gmv,
         count(*) FILTER (WHERE x.n_orders >= 2)::BIGINT AS repeat_buyers
  FROM arm_sizes s CROSS JOIN study_periods p
  LEFT JOIN panel x ON x.arm = s.arm AND x.period = p.period
  GROUP BY p.period, s.arm, s.customers
)"""

PURCHASE_FREQUENCY_SQL = PANEL_SQL + _PERIOD_TOTALS + """
SELECT period, arm, customers, buyers, orders,
       orders::DOUBLE / nullif(customers, 0) AS orders_per_customer,
       orders::DOUBLE / nullif(buyers, 0) AS orders_per_buyer
FROM period_totals"""

AVERAGE_TICKET_SQL = PANEL_SQL + _PERIOD_TOTALS + """
SELECT period, arm, orders, gmv, gmv::DOUBLE / nullif(orders, 0)::DOUBLE AS ticket FROM period_totals"""

CONSUMPTION_PROFILE_SQL = PANEL_SQL + _PERIOD_TOTALS + """
SELECT period, arm, customers, buyers, gmv,
       gmv::DOUBLE / nullif(customers, 0)::DOUBLE AS gmv_per_customer,
       gmv::DOUBLE / nullif(buyers, 0)::DOUBLE AS gmv_per_buyer,
       repeat_buyers::DOUBLE / nullif(buyers, 0) AS repeat_share
FROM period_totals"""

COMPARISON_SERIES_SQL = PANEL_SQL + _PERIOD_TOTALS + """
SELECT period, arm, 'customers' AS metric, customers::DOUBLE AS value FROM period_totals
UNION ALL SELECT period, arm, 'buyers', buyers::DOUBLE FROM period_totals
UNION ALL SELECT period, arm, 'orders', orders::DOUBLE FROM period_totals
UNION ALL SELECT period, arm, 'gmv', gmv::DOUBLE FROM period_totals
UNION ALL SELECT period, arm, 'orders_per_customer', orders::DOUBLE / nullif(customers, 0) FROM period_totals
UNION ALL SELECT period, arm, 'average_ticket', gmv::DOUBLE / nullif(orders, 0)::DOUBLE FROM period_totals"""

CUSTOMER_TICKET_SQL = PANEL_SQL + """
SELECT customer_id, arm, period, n_orders, gmv, gmv::DOUBLE / nullif(n_orders, 0)::DOUBLE AS ticket FROM panel"""

LABEL_PERIODS_SQL = COUNTED_AND_ASSIGNED_SQL + """
SELECT o.order_id, o.customer_id, o.order_ts, o.amount, p.period, p.period_idx
FROM counted o JOIN study_periods p
  ON o.order_ts >= CAST(p.start_date AS TIMESTAMP) AND o.order_ts < CAST(p.end_date AS TIMESTAMP)"""

ATTACH_ARM_SQL = COUNTED_AND_ASSIGNED_SQL + """
SELECT o.order_id, o.customer_id, o.order_ts, o.amount, a.arm
FROM counted o JOIN assigned a ON a.customer_id = o.customer_id"""

CHANNEL_MIX_SHIFT_SQL = COUNTED_AND_ASSIGNED_SQL.replace(
    "SELECT order_id, customer_id, order_ts, amount, discount_amount, coupon_code",
    "SELECT order_id, customer_id, order_ts, amount, discount_amount, coupon_code, channel") + """,
per_arm AS (
  SELECT a.arm, coalesce(nullif(lower(trim(o.channel)), ''), 'unknown') AS channel,
         count(*) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01')::BIGINT AS orders_pre,
         count(*) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01')::BIGINT AS orders_post
  FROM counted o JOIN assigned a ON a.customer_id = o.customer_id
  WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-02-01'
  GROUP BY 1, 2
), shares AS (
  SELECT *, orders_pre::DOUBLE / nullif(sum(orders_pre) OVER (PARTITION BY arm), 0)::DOUBLE AS share_pre,
         orders_post::DOUBLE / nullif(sum(orders_post) OVER (PARTITION BY arm), 0)::DOUBLE AS share_post
  FROM per_arm
)
SELECT arm, channel, orders_pre, orders_post, share_pre, share_post, (share_post - share_pre) * 100.0 AS change_pp
FROM shares"""

MERCHANT_CONCENTRATION_BY_ARM_SQL = COUNTED_AND_ASSIGNED_SQL.replace(
    "SELECT order_id, customer_id, order_ts, amount, discount_amount, coupon_code",
    "SELECT order_id, customer_id, order_ts, amount, discount_amount, coupon_code, merchant_id") + """,
per_merchant AS (
  SELECT a.arm, o.merchant_id, sum(o.amount) AS gmv
  FROM counted o JOIN assigned a ON a.customer_id = o.customer_id
  WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01'
  GROUP BY a.arm, o.merchant_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY arm ORDER BY gmv DESC, merchant_id) AS rank,
         sum(gmv) OVER (PARTITION BY arm) AS arm_gmv
  FROM per_merchant
)
SELECT arm, rank::INTEGER AS rank, merchant_id, gmv::DECIMAL(28,2) AS gmv, gmv::DOUBLE / arm_gmv::DOUBLE AS share,
       (sum(gmv) OVER (PARTITION BY arm ORDER BY rank))::DOUBLE / arm_gmv::DOUBLE AS cum_share
FROM ranked WHERE rank <= 10"""

HOLDOUT_DECAY_SQL = COUNTED_AND_ASSIGNED_SQL + """,
weeks AS (
  SELECT * FROM (VALUES (1, '1-7', TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08'),
                        (2, '8-14', TIMESTAMP '2024-01-08', TIMESTAMP '2024-01-15'),
                        (3, '15-21', TIMESTAMP '2024-01-15', TIMESTAMP '2024-01-22'),
                        (4, '22-28', TIMESTAMP '2024-01-22', TIMESTAMP '2024-01-29'),
                        (5, '29-31', TIMESTAMP '2024-01-29', TIMESTAMP '2024-02-01')) w(week, days, s, e)
), sizes AS (SELECT count(*) FILTER (WHERE arm = 'test') AS ct, count(*) FILTER (WHERE arm = 'control') AS cc FROM assigned),
buyers AS (
  SELECT w.week, w.days,
         count(DISTINCT o.customer_id) FILTER (WHERE a.arm = 'test') AS bt,
         count(DISTINCT o.customer_id) FILTER (WHERE a.arm = 'control') AS bc
  FROM weeks w LEFT JOIN counted o ON o.order_ts >= w.s AND o.order_ts < w.e
  LEFT JOIN assigned a ON a.customer_id = o.customer_id
  GROUP BY w.week, w.days
)
SELECT b.week::INTEGER AS week, b.days, b.bt::DOUBLE / nullif(s.ct, 0) AS buyer_share_test,
       b.bc::DOUBLE / nullif(s.cc, 0) AS buyer_share_control,
       (b.bt::DOUBLE / nullif(s.ct, 0) - b.bc::DOUBLE / nullif(s.cc, 0)) * 100.0 AS gap_pp
FROM buyers b, sizes s"""
