"""Redemption jobs: how soon coupons are used, whether the log can be trusted, who shares codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolab.functions.numeric import count_where
from promolab.operators import coupons as coupon_ops
from promolab.operators import redemptions as ops
from promolab.operators.linking import linked_groups
from promolab.plans.context import COUNTED_AND_ASSIGNED_SQL, open_study
from promolab.session import materialize, new_work_dir
from promolab.sources import order_log, roster
from promolab.sources.tables import read_table


def redemption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sent coupons redeemed within 0 to 30 days, per send channel."""
    return ops.redemption_curve(read_table(spark, data_dir, "coupon_sends"),
                                read_table(spark, data_dir, "coupon_redemptions"))


def reconcile_coupon_redemptions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every redemption with its finding, and delivered orders whose campaign code was never redeemed."""
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "coupon_redemptions")
    redemptions, sends, purchases = (read_table(spark, data_dir, name)
                                     for name in ("coupon_redemptions", "coupon_sends", "purchases"))
    orders = order_log.current_versions(purchases, ["customer_id", "coupon_code", "status", "discount_amount"])
    beside_orders = materialize(ops.redemptions_with_orders(redemptions, orders))
    (ops.reconcile(redemptions, beside_orders, sends)
     .write.mode("overwrite").parquet(f"{out}/reconciled_redemptions"))
    (ops.orders_without_redemption(beside_orders, sends)
     .write.mode("overwrite").parquet(f"{out}/orders_without_redemption"))
    return spark.read.parquet(f"{out}/reconciled_redemptions")


def coupon_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked by using each other's campaign codes, with the group's size and arms."""
    study = open_study(spark, data_dir)
    used = coupon_ops.coded_orders(study.counted(("coupon_code", "discount_amount")))
    groups = linked_groups(ops.sharing_links(materialize(used), study.tables.coupon_sends))
    members = (groups.join(roster.customer_arms(study.tables.assignments), "customer_id", "left")
               .withColumn("arm", F.coalesce("arm", F.lit("unassigned"))))
    sizes = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"),
        ((count_where(F.col("arm") == "test") > 0) & (count_where(F.col("arm") == "control") > 0)).alias("mixed"))
    return members.join(sizes, "group_id").select("customer_id", "group_id", "group_size", "arm", "mixed")


# Equivalent DuckDB SQL for the jobs above; tests compare the jobs with it.
REDEMPTION_CURVE_SQL = """
WITH firsts AS (
  SELECT customer_id, upper(trim(coupon_code)) AS code, min((sent_at, channel)) AS f FROM coupon_sends GROUP BY ALL
), sent AS (SELECT customer_id, code, f[1] AS sent_at, f[2] AS channel FROM firsts),
redeemed AS (
  SELECT s.channel, s.customer_id, s.code, date_sub('day', s.sent_at, min(r.redeemed_at)) AS day
  FROM sent s JOIN coupon_redemptions r ON r.customer_id = s.customer_id AND upper(trim(r.coupon_code)) = s.code
  WHERE r.order_id IS NOT NULL AND r.redeemed_at >= s.sent_at GROUP BY s.channel, s.customer_id, s.code, s.sent_at
), channels AS (SELECT channel, count(*) AS sent FROM sent GROUP BY channel)
SELECT c.channel, d.day::INT AS day, c.sent::BIGINT AS sent,
       (SELECT count(*) FROM redeemed r WHERE r.channel = c.channel AND r.day = d.day)::BIGINT AS redeemed,
       (SELECT count(*) FROM redeemed r WHERE r.channel = c.channel AND r.day <= d.day)::DOUBLE / c.sent AS redeemed_share
FROM channels c, range(31) d(day)"""

RECONCILE_COUPON_REDEMPTIONS_SQL = """
WITH sent AS (SELECT DISTINCT customer_id, upper(trim(coupon_code)) AS code FROM coupon_sends),
orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS v FROM purchases)
  WHERE v = 1
), used AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY redeemed_at, redemption_id) AS use
  FROM (SELECT DISTINCT * REPLACE (upper(trim(coupon_code)) AS coupon_code) FROM coupon_redemptions)
)
SELECT u.redemption_id, u.coupon_code, u.customer_id, u.order_id, u.redeemed_at, u.discount_amount,
       u.coupon_code IN (SELECT code FROM sent) AS campaign,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN u.use > 1 THEN 'repeated'
            WHEN o.customer_id IS DISTINCT FROM u.customer_id
              OR upper(trim(o.coupon_code)) IS DISTINCT FROM u.coupon_code THEN 'order_differs'
            WHEN lower(trim(o.status)) <> 'delivered' THEN 'not_delivered'
            WHEN u.coupon_code IN (SELECT code FROM sent) AND NOT EXISTS (
              SELECT 1 FROM sent s WHERE s.customer_id = u.customer_id AND s.code = u.coupon_code) THEN 'not_recipient'
            WHEN u.redeemed_at >= u.expires_at THEN 'expired'
            WHEN o.discount_amount IS DISTINCT FROM u.discount_amount THEN 'discount_differs'
            ELSE 'ok' END AS finding
FROM used u LEFT JOIN orders o ON o.order_id = u.order_id"""

COUPON_SHARING_GROUPS_SQL = COUNTED_AND_ASSIGNED_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """,
sent AS (SELECT DISTINCT customer_id, upper(trim(coupon_code)) AS code FROM coupon_sends),
links AS (
  SELECT DISTINCT c.customer_id AS a, s.customer_id AS b
  FROM counted c JOIN sent s ON s.code = upper(trim(c.coupon_code))
  WHERE NOT EXISTS (SELECT 1 FROM sent o WHERE o.customer_id = c.customer_id AND o.code = s.code)
), both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT a AS customer_id, a AS other FROM both_ways
  UNION
  SELECT r.customer_id, l.b FROM reached r JOIN both_ways l ON l.a = r.other
), grouped AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id),
members AS (
  SELECT g.*, coalesce(a.arm, 'unassigned') AS arm FROM grouped g LEFT JOIN assigned a ON a.customer_id = g.customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size,
       bool_or(arm = 'test') OVER (PARTITION BY group_id) AND bool_or(arm = 'control') OVER (PARTITION BY group_id) AS mixed
FROM members"""
