"""Coupon jobs: who redeemed, who used codes not sent to them, and what it cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions.numeric import MONEY_SUM
from promolab.operators import coupons as coupon_ops
from promolab.operators import metrics
from promolab.operators.panel import customer_windows
from promolab.plans.context import COUNTED_AND_ASSIGNED_SQL, POST, PRE, open_study
from promolab.plans.headline import PRE_POST_SUMMARY_SQL
from promolab.session import materialize
from promolab.sources import coupons, roster
from promolab.sources.customers import customer_tiers

NEXT = "2024-02"


def _coded(study, period=None) -> DataFrame:
    return coupon_ops.coded_orders(study.counted(("coupon_code", "discount_amount")), period)


def coupon_redemption_rate(spark: SparkSession, data_dir: str, post: str = POST) -> DataFrame:
    """Per arm: coupon recipients and how many used their own code in post."""
    study = open_study(spark, data_dir)
    sends = study.tables.coupon_sends
    own = coupon_ops.own_code_orders(_coded(study, study.period(post)), coupons.sent_codes(sends))
    recipients = sends.select("customer_id").distinct()
    return coupon_ops.redemption_rate(study.roster, recipients, own)


def control_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign codes used by customers they were not sent to, per user group."""
    study = open_study(spark, data_dir)
    sends = study.tables.coupon_sends
    return coupon_ops.control_contamination(_coded(study), coupons.campaign_codes(sends),
                                            coupons.sent_codes(sends),
                                            roster.customer_arms(study.tables.assignments))


def coupon_cost_return(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Campaign-code discounts in post against the test arm's GMV above the control trend."""
    study = open_study(spark, data_dir)
    totals = materialize(coupon_ops.customer_code_totals(
        study.counted(("coupon_code", "discount_amount")), {"pre": study.period(pre), "post": study.period(post)}))
    summary = coupon_ops.summary_from_code_totals(totals, study.roster, ["pre", "post"])
    coded = coupon_ops.coded_from_code_totals(totals, "post").join(
        coupons.campaign_codes(study.tables.coupon_sends), "code", "left_semi")
    discount = coded.agg(F.sum("discount").cast(MONEY_SUM).alias("discount_cost"))
    return coupon_ops.coupon_cost_return(metrics.arm_totals(summary), discount)


def post_redemption_retention(spark: SparkSession, data_dir: str, post: str = POST,
                              next_period: str = NEXT) -> DataFrame:
    """Whether redeemers kept ordering the next month, against other post buyers."""
    study = open_study(spark, data_dir)
    totals = materialize(coupon_ops.customer_code_totals(
        study.counted(("coupon_code", "discount_amount")),
        {"post": study.period(post), "next": study.period(next_period)}))
    own = coupon_ops.own_code_orders(coupon_ops.coded_from_code_totals(totals, "post"),
                                     coupons.sent_codes(study.tables.coupon_sends))
    summary = (coupon_ops.summary_from_code_totals(totals, study.roster, ["post", "next"])
               .join(own, "customer_id", "left"))
    return coupon_ops.post_redemption_retention(summary)


def coupon_variant_breakdown(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """Increase share and GMV growth per tier and coupon variant against the tier's control."""
    study = open_study(spark, data_dir)
    keyed = (study.roster.join(customer_tiers(study.tables.shoppers), "customer_id", "left")
             .withColumn("tier", F.coalesce(F.col("tier"), F.lit("unknown"))))
    summary = materialize(customer_windows(study.counted(), keyed,
                                           {"pre": study.period(pre), "post": study.period(post)}))
    variants = coupons.first_coupons(study.tables.coupon_sends).select("customer_id", "coupon_type", "coupon_value")
    return coupon_ops.variant_breakdown(summary, variants)


def discount_depth_by_variant(spark: SparkSession, data_dir: str, post: str = POST) -> DataFrame:
    """Per coupon type and value: redeemers, redeemed orders in post, their GMV
    and discount, discount per order and discount as a share of basket value."""
    study = open_study(spark, data_dir)
    totals = coupon_ops.customer_code_totals(study.counted(("coupon_code", "discount_amount")),
                                             {"post": study.period(post)})
    variants = coupons.first_coupons(study.tables.coupon_sends).select("customer_id", "coupon_type", "coupon_value")
    return coupon_ops.discount_depth(totals, coupons.sent_codes(study.tables.coupon_sends), variants, "post")


# Equivalent DuckDB SQL for the jobs above; tests compare the jobs with it.
_CODES = COUNTED_AND_ASSIGNED_SQL + """,
sent AS (SELECT DISTINCT customer_id, upper(trim(coupon_code)) AS code FROM coupon_sends),
campaign AS (SELECT DISTINCT code FROM sent),
coded AS (
  SELECT customer_id, order_ts, nullif(upper(trim(coupon_code)), '') AS code, discount_amount
  FROM counted WHERE nullif(upper(trim(coupon_code)), '') IS NOT NULL
), own AS (
  SELECT c.customer_id, count(*) AS own_code_orders FROM coded c
  JOIN sent s ON s.customer_id = c.customer_id AND s.code = c.code
  WHERE c.order_ts >= TIMESTAMP '2024-01-01' AND c.order_ts < TIMESTAMP '2024-02-01'
  GROUP BY c.customer_id
)"""

COUPON_REDEMPTION_RATE_SQL = _CODES + """,
recipients AS (SELECT DISTINCT customer_id FROM coupon_sends),
joined AS (
  SELECT a.arm, r.customer_id IS NOT NULL AS recipient, o.own_code_orders
  FROM assigned a LEFT JOIN recipients r ON r.customer_id = a.customer_id
  LEFT JOIN own o ON o.customer_id = a.customer_id
)
SELECT arm, count(*)::BIGINT AS customers, count(*) FILTER (WHERE recipient)::BIGINT AS recipients,
       count(*) FILTER (WHERE recipient AND own_code_orders > 0)::BIGINT AS redeemers,
       coalesce(sum(own_code_orders) FILTER (WHERE recipient), 0)::BIGINT AS own_code_orders,
       (count(*) FILTER (WHERE recipient AND own_code_orders > 0))::DOUBLE
         / nullif(count(*) FILTER (WHERE recipient), 0) AS redemption_rate
FROM joined GROUP BY arm"""

CONTROL_CONTAMINATION_SQL = _CODES + """,
roster_arm AS (
  SELECT customer_id,
         CASE WHEN count(*) = count(m) AND count(DISTINCT m) = 1 THEN min(m) END AS arm
  FROM (SELECT customer_id, CASE WHEN lower(trim(arm)) IN ('test', 'teste') THEN 'test'
                                 WHEN lower(trim(arm)) IN ('control', 'controle') THEN 'control' END AS m
        FROM assignments WHERE customer_id IS NOT NULL)
  GROUP BY customer_id
), foreign_use AS (
  SELECT c.* FROM coded c
  WHERE c.code IN (SELECT code FROM campaign)
    AND NOT EXISTS (SELECT 1 FROM sent s WHERE s.customer_id = c.customer_id AND s.code = c.code)
)
SELECT coalesce(r.arm, 'unassigned') AS user_group, count(*)::BIGINT AS orders,
       count(DISTINCT f.customer_id)::BIGINT AS customers,
       sum(coalesce(f.discount_amount, 0))::DECIMAL(28,2) AS discount,
       count(DISTINCT f.code)::BIGINT AS codes
FROM foreign_use f LEFT JOIN roster_arm r ON r.customer_id = f.customer_id
GROUP BY coalesce(r.arm, 'unassigned')"""

COUPON_COST_RETURN_SQL = PRE_POST_SUMMARY_SQL + """,
sent AS (SELECT DISTINCT upper(trim(coupon_code)) AS code FROM coupon_sends),
cost AS (
  SELECT coalesce(sum(coalesce(discount_amount, 0)), 0)::DECIMAL(28,2) AS discount_cost FROM counted
  WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-02-01'
    AND nullif(upper(trim(coupon_code)), '') IN (SELECT code FROM sent)
), arms AS (
  SELECT sum(gmv_pre) FILTER (WHERE arm = 'test') AS pt, sum(gmv_post) FILTER (WHERE arm = 'test') AS qt,
         sum(gmv_pre) FILTER (WHERE arm = 'control') AS pc, sum(gmv_post) FILTER (WHERE arm = 'control') AS qc
  FROM summary
), calc AS (
  SELECT c.discount_cost, coalesce(a.pt, 0)::DOUBLE * (coalesce(a.qc, 0)::DOUBLE / nullif(coalesce(a.pc, 0)::DOUBLE, 0)) AS expected_gmv,
         coalesce(a.qt, 0)::DOUBLE AS qt
  FROM cost c, arms a
)
SELECT discount_cost, expected_gmv, qt - expected_gmv AS incremental_gmv,
       (qt - expected_gmv) / nullif(discount_cost::DOUBLE, 0) AS return_ratio
FROM calc"""

POST_REDEMPTION_RETENTION_SQL = _CODES + """,
windows AS (
  SELECT a.customer_id, a.arm,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01') AS n_post,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-02-01' AND o.order_ts < TIMESTAMP '2024-03-01') AS n_next
  FROM assigned a LEFT JOIN counted o ON o.customer_id = a.customer_id
  GROUP BY a.customer_id, a.arm
), grouped AS (
  SELECT w.*, CASE WHEN w.arm = 'test' AND w.n_post > 0 AND coalesce(o.own_code_orders, 0) > 0 THEN 'test_redeemers'
                   WHEN w.arm = 'test' AND w.n_post > 0 THEN 'test_other_buyers'
                   WHEN w.arm = 'control' AND w.n_post > 0 THEN 'control_buyers' END AS customer_group
  FROM windows w LEFT JOIN own o ON o.customer_id = w.customer_id
), groups AS (SELECT * FROM (VALUES ('test_redeemers'), ('test_other_buyers'), ('control_buyers')) g(customer_group))
SELECT g.customer_group, count(x.customer_id)::BIGINT AS customers,
       count(x.customer_id) FILTER (WHERE x.n_next > 0)::BIGINT AS ordered_next,
       (count(x.customer_id) FILTER (WHERE x.n_next > 0))::DOUBLE / nullif(count(x.customer_id), 0) AS share
FROM groups g LEFT JOIN grouped x ON x.customer_group = g.customer_group
GROUP BY g.customer_group"""

COUPON_VARIANT_BREAKDOWN_SQL = COUNTED_AND_ASSIGNED_SQL + """,
keyed AS (
  SELECT a.customer_id, a.arm, coalesce(lower(trim(s.tier)), 'unknown') AS tier
  FROM assigned a LEFT JOIN shoppers s ON s.customer_id = a.customer_id
), summary AS (
  SELECT k.customer_id, k.arm, k.tier,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01') AS n_pre,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01') AS n_post,
    coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01'), 0) AS gmv_pre,
    coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01'), 0) AS gmv_post
  FROM keyed k LEFT JOIN counted o ON o.customer_id = k.customer_id
  GROUP BY k.customer_id, k.arm, k.tier
), firsts AS (
  SELECT customer_id, coupon_type, coupon_value FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sent_at, coupon_code) AS rk FROM coupon_sends)
  WHERE rk = 1
), t AS (
  SELECT s.tier, f.coupon_type, f.coupon_value, count(*)::BIGINT AS test_customers,
         (count(*) FILTER (WHERE n_post > n_pre))::DOUBLE / count(*) AS test_increase_share,
         (sum(gmv_post) - sum(gmv_pre))::DOUBLE / nullif(sum(gmv_pre)::DOUBLE, 0) AS test_gmv_growth
  FROM summary s JOIN firsts f ON f.customer_id = s.customer_id
  WHERE s.arm = 'test' GROUP BY s.tier, f.coupon_type, f.coupon_value
), c AS (
  SELECT tier, (count(*) FILTER (WHERE n_post > n_pre))::DOUBLE / count(*) AS control_increase_share,
         (sum(gmv_post) - sum(gmv_pre))::DOUBLE / nullif(sum(gmv_pre)::DOUBLE, 0) AS control_gmv_growth
  FROM summary WHERE arm = 'control' GROUP BY tier
)
SELECT t.*, c.control_increase_share, c.control_gmv_growth,
       (t.test_increase_share - c.control_increase_share) * 100.0 AS increase_gap_pp,
       (t.test_gmv_growth - c.control_gmv_growth) * 100.0 AS gmv_growth_gap_pp
FROM t LEFT JOIN c ON c.tier = t.tier"""

DISCOUNT_DEPTH_BY_VARIANT_SQL = _CODES + """,
own_orders AS (
  SELECT c.customer_id, count(*) AS orders, sum(o.amount) AS gmv, sum(coalesce(o.discount_amount, 0)) AS discount
  FROM counted o
  JOIN (SELECT DISTINCT customer_id, code FROM sent) c
    ON c.customer_id = o.customer_id AND c.code = nullif(upper(trim(o.coupon_code)), '')
  WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01'
  GROUP BY c.customer_id
), firsts AS (
  SELECT customer_id, coupon_type, coupon_value FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sent_at, coupon_code) AS rk
    FROM (SELECT DISTINCT * FROM coupon_sends))
  WHERE rk = 1
), per_variant AS (
  SELECT f.coupon_type, f.coupon_value, count(*)::BIGINT AS redeemers, sum(o.orders)::BIGINT AS redeemed_orders,
         sum(o.gmv)::DECIMAL(28,2) AS gmv, sum(o.discount)::DECIMAL(28,2) AS discount
  FROM own_orders o JOIN firsts f ON f.customer_id = o.customer_id
  GROUP BY f.coupon_type, f.coupon_value
)
SELECT *, discount::DOUBLE / nullif(redeemed_orders, 0)::DOUBLE AS discount_per_order,
       discount::DOUBLE / nullif(gmv::DOUBLE, 0) AS discount_share
FROM per_variant"""
