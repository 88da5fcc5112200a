"""Coupon use: redemption, leakage to other customers, cost and return.

An order *uses* a code when its coupon code, trimmed and upper-cased,
equals a campaign code. Orders are first folded per (customer, code), so
joins against the send log see one row per customer and code rather than
one per order, and the busiest account cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions import text
from promolab.functions.numeric import MONEY_SUM, count_where, growth, pp, ratio, zero_money
from promolab.sources.calendar import Period, in_period


def coded_orders(counted: DataFrame, period: Period | None = None) -> DataFrame:
    """Per (customer_id, code): orders and discount of counted orders with a code."""
    orders = counted.withColumn("code", text.upper_code("coupon_code")).where(F.col("code").isNotNull())
    if period is not None:
        orders = orders.where(in_period(F.col("order_ts"), period))
    return (orders.groupBy("customer_id", "code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.coalesce("discount_amount", F.lit(0))).cast(MONEY_SUM).alias("discount")))


def own_code_orders(coded: DataFrame, sent: DataFrame) -> DataFrame:
    """Per customer: orders that used a code sent to that customer."""
    return (coded.join(sent, ["customer_id", "code"], "inner")
            .groupBy("customer_id").agg(F.sum("orders").alias("own_code_orders")))


def redemption_rate(roster: DataFrame, recipients: DataFrame, own: DataFrame) -> DataFrame:
    """Per arm: customers, recipients, redeemers, own-code orders and redemption rate."""
    joined = (roster.select("customer_id", "arm")
              .join(recipients.select("customer_id", F.lit(True).alias("_recipient")), "customer_id", "left")
              .join(own, "customer_id", "left"))
    recipient = F.col("_recipient").isNotNull()
    redeemed = recipient & (F.col("own_code_orders") > 0)
    return (joined.groupBy("arm")
            .agg(F.count(F.lit(1)).alias("customers"),
                 count_where(recipient).alias("recipients"),
                 count_where(redeemed).alias("redeemers"),
                 F.coalesce(F.sum(F.when(redeemed, F.col("own_code_orders"))), F.lit(0)).cast("bigint")
                 .alias("own_code_orders"))
            .withColumn("redemption_rate", ratio(F.col("redeemers"), F.col("recipients"))))


def control_contamination(coded: DataFrame, campaign: DataFrame, sent: DataFrame,
                          arms: DataFrame) -> DataFrame:
    """Per user group: counted orders using a campaign code never sent to the user."""
    foreign = (coded.join(campaign, "code", "left_semi")
               .join(sent, ["customer_id", "code"], "left_anti"))
    grouped = (foreign.join(arms, "customer_id", "left")
               .withColumn("user_group", F.coalesce(F.col("arm"), F.lit("unassigned"))))
    return (grouped.groupBy("user_group")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("discount").cast(MONEY_SUM).alias("discount"),
                 F.count_distinct("code").alias("codes")))


def coupon_cost_return(totals: DataFrame, campaign_discount: DataFrame) -> DataFrame:
    """Discounts of campaign-code orders against test GMV above the control trend.

    ``totals`` is one row of ``metrics.arm_totals``; ``campaign_discount``
    one row with ``discount_cost``. The two single rows are combined by a
    union and one aggregation.
    """
    wanted = ["gmv_pre_test", "gmv_post_test", "gmv_pre_control", "gmv_post_control"]
    merged = (totals.select(*wanted)
              .unionByName(campaign_discount.select("discount_cost"), allowMissingColumns=True)
              .agg(*[F.max(c).alias(c) for c in wanted + ["discount_cost"]]))
    expected = F.col("gmv_pre_test").cast("double") * ratio(F.col("gmv_post_control"), F.col("gmv_pre_control"))
    incremental = F.col("gmv_post_test").cast("double") - F.col("expected_gmv")
    return (merged.withColumn("discount_cost", F.coalesce("discount_cost", zero_money()).cast(MONEY_SUM))
            .withColumn("expected_gmv", expected)
            .withColumn("incremental_gmv", incremental)
            .select("discount_cost", "expected_gmv", "incremental_gmv",
                    F.try_divide(F.col("incremental_gmv"), F.col("discount_cost").cast("double"))
                    .alias("return_ratio")))


def post_redemption_retention(summary: DataFrame) -> DataFrame:
    """Share ordering in the next month for redeemers, other test buyers and control buyers.

    ``summary`` has one row per assigned customer with n_post, n_next and
    own_code_orders (orders in post using a code sent to them).
    """
    bought = F.col("n_post") > 0
    redeemer = (F.col("arm") == "test") & bought & (F.coalesce("own_code_orders", F.lit(0)) > 0)
    groups = {
        "test_redeemers": redeemer,
        "test_other_buyers": (F.col("arm") == "test") & bought & ~redeemer,
        "control_buyers": (F.col("arm") == "control") & bought,
    }
    aggs = []
    for name, member in groups.items():
        aggs += [count_where(member).alias(f"{name}__n"),
                 count_where(member & (F.col("n_next") > 0)).alias(f"{name}__next")]
    totals = summary.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("customer_group"),
                              F.col(f"{name}__n").alias("customers"),
                              F.col(f"{name}__next").alias("ordered_next")) for name in groups])
    return (totals.select(F.inline(rows))
            .withColumn("share", ratio(F.col("ordered_next"), F.col("customers"))))


def variant_breakdown(summary: DataFrame, variants: DataFrame) -> DataFrame:
    """Increase share and GMV growth per tier x coupon variant against the tier's control.

    ``summary``: one row per assigned customer with tier and pre/post
    totals; ``variants``: customer_id, coupon_type, coupon_value.
    """
    def stats(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        return (df.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias(f"{prefix}_customers"),
                     count_where(F.col("n_post") > F.col("n_pre")).alias("_inc"),
                     F.sum("gmv_pre").alias("_pre"), F.sum("gmv_post").alias("_post"))
                .withColumn(f"{prefix}_increase_share", ratio(F.col("_inc"), F.col(f"{prefix}_customers")))
                .withColumn(f"{prefix}_gmv_growth", growth(F.col("_pre"), F.col("_post")))
                .drop("_inc", "_pre", "_post"))

    test = summary.where(F.col("arm") == "test").join(variants, "customer_id", "inner")
    test_stats = stats(test, ["tier", "coupon_type", "coupon_value"], "test")
    control_stats = stats(summary.where(F.col("arm") == "control"), ["tier"], "control") \
        .drop("control_customers")
    joined = test_stats.join(control_stats, "tier", "left")
    return joined.select(
        "tier", "coupon_type", "coupon_value", "test_customers", "test_increase_share", "test_gmv_growth",
        "control_increase_share", "control_gmv_growth",
        pp(F.col("test_increase_share") - F.col("control_increase_share")).alias("increase_gap_pp"),
        pp(F.col("test_gmv_growth") - F.col("control_gmv_growth")).alias("gmv_growth_gap_pp"))


def customer_code_totals(counted: DataFrame, windows: dict[str, Period]) -> DataFrame:
    """One pass over counted orders: per (customer_id, code) the orders, GMV and
    discount in each named window (code null for orders without one).

    Per-customer totals and coded-order totals both derive from this table,
    so the log is deduplicated once for jobs that need both.
    """
    ts = F.col("order_ts")
    inside = F.lit(False)
    aggs = []
    for name, period in windows.items():
        member = in_period(ts, period)
        inside = inside | member
        aggs += [count_where(member).alias(f"n_{name}"),
                 F.coalesce(F.sum(F.when(member, F.col("amount"))), zero_money()).cast(MONEY_SUM).alias(f"gmv_{name}"),
                 F.coalesce(F.sum(F.when(member, F.coalesce("discount_amount", F.lit(0)))), zero_money())
                 .cast(MONEY_SUM).alias(f"discount_{name}")]
    return (counted.where(inside).withColumn("code", text.upper_code("coupon_code"))
            .groupBy("customer_id", "code").agg(*aggs))


def summary_from_code_totals(totals: DataFrame, roster: DataFrame, windows: list[str]) -> DataFrame:
    """Per assigned customer: n_w and gmv_w for each window, zeros included."""
    aggs = []
    for name in windows:
        aggs += [F.sum(f"n_{name}").alias(f"n_{name}"), F.sum(f"gmv_{name}").cast(MONEY_SUM).alias(f"gmv_{name}")]
    per_customer = totals.groupBy("customer_id").agg(*aggs)
    filled = []
    for name in windows:
        filled += [F.coalesce(f"n_{name}", F.lit(0).cast("bigint")).alias(f"n_{name}"),
                   F.coalesce(f"gmv_{name}", zero_money()).cast(MONEY_SUM).alias(f"gmv_{name}")]
    return roster.select("customer_id", "arm").join(per_customer, "customer_id", "left") \
        .select("customer_id", "arm", *filled)


def coded_from_code_totals(totals: DataFrame, window: str) -> DataFrame:
    """Per (customer_id, code) with a code: orders and discount in ``window``."""
    return (totals.where(F.col("code").isNotNull() & (F.col(f"n_{window}") > 0))
            .select("customer_id", "code", F.col(f"n_{window}").alias("orders"),
                    F.col(f"discount_{window}").alias("discount")))


def discount_depth(code_totals: DataFrame, sent: DataFrame, variants: DataFrame, window: str) -> DataFrame:
    """Per coupon type and value: how deep the discounts of redeemed orders went.

    ``code_totals`` comes from ``customer_code_totals``; an order is a
    redemption when it used a code sent to its customer; ``variants`` gives
    each recipient's counting coupon (customer_id, coupon_type, coupon_value).
    """
    own = (code_totals.where(F.col("code").isNotNull() & (F.col(f"n_{window}") > 0))
           .join(sent, ["customer_id", "code"], "inner")
           .groupBy("customer_id")
           .agg(F.sum(f"n_{window}").alias("orders"), F.sum(f"gmv_{window}").alias("gmv"),
                F.sum(f"discount_{window}").alias("discount")))
    per_variant = (own.join(variants, "customer_id", "inner")
                   .groupBy("coupon_type", "coupon_value")
                   .agg(F.count(F.lit(1)).alias("redeemers"),
                        F.sum("orders").cast("bigint").alias("redeemed_orders"),
                        F.sum("gmv").cast(MONEY_SUM).alias("gmv"),
                        F.sum("discount").cast(MONEY_SUM).alias("discount")))
    return per_variant.select("coupon_type", "coupon_value", "redeemers", "redeemed_orders", "gmv", "discount",
                              ratio(F.col("discount"), F.col("redeemed_orders")).alias("discount_per_order"),
                              ratio(F.col("discount"), F.col("gmv")).alias("discount_share"))
