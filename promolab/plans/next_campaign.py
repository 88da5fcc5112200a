"""Jobs that use a finished campaign to plan the next one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import text
from promolab.functions.numeric import MONEY_SUM
from promolab.operators import allocation, planning, prediction
from promolab.operators.coupons import coded_orders
from promolab.operators.linking import linked_groups
from promolab.operators.panel import arm_sizes, customer_period_totals, customer_windows
from promolab.operators.redemptions import sharing_links
from promolab.plans.context import COUNTED_AND_ASSIGNED_SQL, PANEL_SQL, POST, open_study
from promolab.session import materialize, new_work_dir
from promolab.sources.calendar import Period, ts_literal
from promolab.sources.coupons import campaign_codes, first_coupons
from promolab.sources.customers import customer_tiers

NEXT_START = dt.date(2024, 7, 1)
FORECAST_FROM = dt.date(2024, 4, 1)
#: Orders of one customer in a month beyond these teach the uplift model nothing, so that
#: an account with thousands of orders does not pass for an effect of its arm.
TYPICAL_ORDERS = 20


def months_from(day: dt.date, months: int) -> dt.date:
    """The first of a month, ``months`` later (or earlier)."""
    count = day.year * 12 + day.month - 1 + months
    return dt.date(count // 12, count % 12 + 1, 1)


def placebo_month_test(spark: SparkSession, data_dir: str, post: str = POST) -> DataFrame:
    """The campaign month's headline gaps against the gaps of months without coupons."""
    study = open_study(spark, data_dir)
    sparse = materialize(customer_period_totals(study.counted(), study.roster, study.calendar))
    return planning.placebo_test(planning.monthly_gaps(sparse, arm_sizes(study.roster), study.calendar, post), post)


def plan_test_size(spark: SparkSession, data_dir: str, post: str = POST) -> DataFrame:
    """Detectable effects of tests over one to three months, from the months before ``post``."""
    study = open_study(spark, data_dir)
    known = study.calendar.before(post)
    summary = customer_windows(study.counted(), study.roster, {str(k): known[-k:] for k in (1, 2, 3)})
    return planning.detectable_effects(summary, (1, 2, 3))


def assign_next_campaign(spark: SparkSession, data_dir: str, start: dt.date = NEXT_START, seed: int = 1,
                         output_dir: str | None = None) -> DataFrame:
    """Write the next test's roster: pairs of like history split by chance, coupons spread over tiers."""
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "next_campaign")
    signed_up = (study.tables.shoppers.where(F.col("signup_ts") < ts_literal(start))
                 .select("customer_id", F.coalesce(text.folded("tier"), F.lit("unknown")).alias("tier")))
    history = customer_windows(study.counted(), signed_up, {"before": Period("before", -1, months_from(start, -3), start)})
    customers = history.withColumnsRenamed({"n_before": "orders_before"})
    planning.paired_roster(customers, seed).write.mode("overwrite").parquet(f"{out}/roster")
    return spark.read.parquet(f"{out}/roster")


def assign_linked_groups(spark: SparkSession, data_dir: str, start: dt.date = NEXT_START, seed: int = 1,
                         output_dir: str | None = None) -> DataFrame:
    """Write a roster that puts customers who pass coupons around into the same arm.

    Arms are drawn by group and start alike in customers, orders and GMV of the three
    months before ``start``. The group that spent most, often a company account, is
    drawn by itself, as nothing could balance it.
    """
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "linked_groups")
    orders = materialize(study.counted(("coupon_code", "discount_amount")))
    groups = linked_groups(sharing_links(coded_orders(orders), study.tables.coupon_sends))
    signed_up = (study.tables.shoppers.where(F.col("signup_ts") < ts_literal(start)).select("customer_id")
                 .join(groups, "customer_id", "left").withColumn("group_id", F.coalesce("group_id", "customer_id")))
    history = customer_windows(orders, signed_up, {"before": Period("before", -1, months_from(start, -3), start)})
    customers = materialize(history.withColumnsRenamed({"n_before": "orders_before"}))
    totals = materialize(customers.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders_before").alias("orders_before"), F.sum("gmv_before").alias("gmv_before")))
    largest = totals.orderBy(F.desc("gmv_before"), "group_id").limit(1).select("group_id")
    # One row.
    others = totals.join(F.broadcast(largest), "group_id", "left_anti")
    by_coin = F.when(F.xxhash64(F.lit(seed), "group_id") % 2 == 0, "test").otherwise("control")
    arms = (planning.split_groups(others, ("customers", "orders_before", "gmv_before"), seed)
            .unionByName(largest.withColumn("arm", by_coin)))
    (customers.join(arms, "group_id").select("customer_id", "group_id", "orders_before", "gmv_before", "arm")
     .write.mode("overwrite").parquet(f"{out}/roster"))
    return spark.read.parquet(f"{out}/roster")


def score_coupon_uplift(spark: SparkSession, data_dir: str, post: str = POST, output_dir: str | None = None) -> DataFrame:
    """Score every assigned customer's extra orders from a coupon.

    Also writes, per decile and arm, the customers and their mean orders in ``post``.
    """
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "coupon_uplift")
    known = study.calendar.before(post)
    windows = {"last": known[-1:], "quarter": known[-4:-1], "older": known[:-4], "post": study.period(post)}
    shoppers = study.tables.shoppers.select("customer_id", "signup_ts", "platform", "marketing_opt_in",
                                            text.folded("tier").alias("tier"))
    customers = customer_windows(study.counted(), study.roster, windows).join(shoppers, "customer_id", "left")
    flags = {"plus": F.col("tier") == "plus", "corporate": F.col("tier") == "corporate",
             "opted_in": F.col("marketing_opt_in"), "web": F.col("platform") == "web",
             "idle": F.col("n_last") + F.col("n_quarter") == 0,
             "new": F.col("signup_ts") >= ts_literal(months_from(study.period(post).start, -6))}
    features = {"always": F.lit(1)} | {name: F.coalesce(flag, F.lit(False)).cast("int") for name, flag in flags.items()}
    features |= {f"{w}_orders": prediction.magnitude(F.col(f"n_{w}")) for w in ("last", "quarter", "older")}
    table = materialize(customers.select("customer_id", "arm", "n_post",
                                         F.least("n_post", F.lit(TYPICAL_ORDERS)).alias("outcome"), *[v.alias(k) for k, v in features.items()]))
    scored = prediction.deciles(prediction.coupon_uplift(table, list(features), "outcome"), "uplift")
    (scored.select("customer_id", "arm", "uplift", "decile", "n_post").write.mode("overwrite").parquet(f"{out}/scores"))
    written = spark.read.parquet(f"{out}/scores")
    (written.groupBy("decile", "arm").agg(F.count(F.lit(1)).alias("customers"), F.avg("n_post").alias("mean_orders"))
     .write.mode("overwrite").parquet(f"{out}/deciles"))
    return written.drop("n_post")


def allocate_coupon_budget(spark: SparkSession, data_dir: str, post: str = POST, output_dir: str | None = None) -> DataFrame:
    """Choose who gets which offer next, for what the coupons of ``post`` cost.

    Also writes the chosen offers as the next send list.
    """
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "coupon_budget")
    known = study.calendar.before(post)
    orders = materialize(study.counted(("coupon_code", "discount_amount")))
    coded = materialize(coded_orders(orders, study.period(post)).join(campaign_codes(study.tables.coupon_sends), "code", "left_semi"))
    # One row.
    budget = float(coded.agg(F.sum("discount")).first()[0] or 0)
    discounts = coded.groupBy("customer_id").agg(F.sum("discount").alias("discount"))
    sent = first_coupons(study.tables.coupon_sends).select(
        "customer_id", F.concat_ws(" ", text.folded("coupon_type"), F.col("coupon_value").cast("int")).alias("_offer"))
    windows = {"last": known[-1:], "earlier": known[-4:-1], "post": study.period(post)}
    received = (F.when((F.col("arm") == "test") & F.col("_offer").isNotNull(), F.col("_offer"))
                .when((F.col("arm") == "control") & F.col("_offer").isNull(), allocation.CONTROL))
    customers = materialize(customer_windows(orders, study.roster, windows).join(sent, "customer_id", "left")
                            .join(discounts, "customer_id", "left")
                            .select("customer_id", "n_last", "n_earlier", received.alias("received"), F.col("gmv_post").alias("gmv"),
                                    F.coalesce("discount", F.lit(0)).alias("discount")))
    offers = [allocation.Offer(*v) for v in planning.VARIANTS]
    allocation.allocate(customers, offers, budget).write.mode("overwrite").parquet(f"{out}/offers")
    written = spark.read.parquet(f"{out}/offers")
    (written.where("chosen").select("customer_id", "coupon_type", "coupon_value").write.mode("overwrite").parquet(f"{out}/send_list"))
    return written


def forecast_customer_value(spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_FROM,
                            output_dir: str | None = None) -> DataFrame:
    """Forecast each assigned customer's spending in the three months from ``cutoff``, beside what they spent.

    Also writes both totals per arm.
    """
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "customer_value")
    quarters = {name: Period(name, -1, months_from(cutoff, first), months_from(cutoff, first + 3))
                for name, first in (("q1", -9), ("q2", -6), ("q3", -3), ("q4", 0))}
    keyed = (study.roster.join(customer_tiers(study.tables.shoppers), "customer_id", "left")
             .withColumn("tier", F.coalesce("tier", F.lit("unknown"))))
    customers = materialize(customer_windows(study.counted(), keyed, quarters))
    (prediction.spending_forecast(customers)
     .select("customer_id", "arm", "forecast_gmv", F.col("gmv_q4").alias("actual_gmv"))
     .write.mode("overwrite").parquet(f"{out}/customers"))
    written = spark.read.parquet(f"{out}/customers")
    (written.groupBy("arm").agg(F.sum("forecast_gmv").alias("forecast_gmv"),
                                F.sum("actual_gmv").cast(MONEY_SUM).alias("actual_gmv"))
     .write.mode("overwrite").parquet(f"{out}/arms"))
    return written


# Equivalent DuckDB SQL for the jobs above that it can state; tests compare the jobs with it.
PLACEBO_MONTH_TEST_SQL = PANEL_SQL + """,
pairs AS (
  SELECT l.period, l.arm, (count(*) FILTER (WHERE l.n_orders > e.n_orders))::DOUBLE / count(*) AS more,
         (sum(l.n_orders) - sum(e.n_orders))::DOUBLE / nullif(sum(e.n_orders), 0) AS orders,
         (sum(l.gmv) - sum(e.gmv))::DOUBLE / nullif(sum(e.gmv)::DOUBLE, 0) AS gmv
  FROM panel l JOIN panel e ON e.customer_id = l.customer_id AND e.period_idx = l.period_idx - 1
  WHERE l.period <= '2024-01' GROUP BY l.period, l.arm
), gaps AS (
  SELECT t.period, unnest(['frequency_increase_share', 'order_volume_growth', 'gmv_growth']) AS metric,
         unnest([t.more - c.more, t.orders - c.orders, t.gmv - c.gmv]) * 100 AS gap
  FROM pairs t JOIN pairs c ON c.period = t.period AND c.arm = 'control' WHERE t.arm = 'test'
), campaign AS (SELECT metric, gap FROM gaps WHERE period = '2024-01'),
tested AS (
  SELECT c.metric, c.gap AS campaign_gap_pp, count(g.gap)::BIGINT AS placebo_pairs, avg(g.gap) AS placebo_mean_pp,
         min(g.gap) AS placebo_min_pp, max(g.gap) AS placebo_max_pp,
         CASE WHEN c.gap IS NOT NULL THEN count(*) FILTER (WHERE abs(g.gap) >= abs(c.gap)) END::BIGINT AS as_large
  FROM campaign c LEFT JOIN gaps g ON g.metric = c.metric AND g.period < '2024-01' GROUP BY c.metric, c.gap
)
SELECT *, (as_large + 1)::DOUBLE / (placebo_pairs + 1) AS p_value FROM tested"""

PLAN_TEST_SIZE_SQL = COUNTED_AND_ASSIGNED_SQL + """,
totals AS (
  SELECT a.customer_id, a.arm, m.months, count(o.order_id)::DOUBLE AS orders, coalesce(sum(o.amount), 0)::DOUBLE AS gmv
  FROM assigned a CROSS JOIN (VALUES (1), (2), (3)) m(months)
  LEFT JOIN counted o ON o.customer_id = a.customer_id AND o.order_ts < TIMESTAMP '2024-01-01'
    AND o.order_ts >= TIMESTAMP '2024-01-01' - to_months(m.months)
  GROUP BY ALL
), long AS (
  SELECT arm, months, unnest(['orders', 'gmv', 'buyer']) AS metric,
         unnest([orders, gmv, (orders > 0)::INT::DOUBLE]) AS value FROM totals
), stats AS (
  SELECT metric, months::INT AS months, count(*)::BIGINT AS customers, avg(value) AS mean, stddev_samp(value) AS sd,
         1 / nullif(count(*) FILTER (WHERE arm = 'test'), 0)::DOUBLE
           + 1 / nullif(count(*) FILTER (WHERE arm = 'control'), 0)::DOUBLE AS sizes
  FROM long GROUP BY metric, months
)
SELECT metric, months, customers, mean, sd, CASE WHEN mean > 0 THEN 2.801585 * sd * sqrt(sizes) / mean END AS detectable_lift,
       CASE WHEN mean > 0 THEN 2 * power(2.801585 * sd / (0.01 * mean), 2) END AS needed_per_arm
FROM stats"""
