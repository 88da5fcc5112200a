"""The redemption log of the coupon service: timing, reconciliation and misuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolab.functions import text
from promolab.functions.numeric import MONEY_SUM, count_where, ratio

RECONCILED = ["redemption_id", "coupon_code", "customer_id", "order_id", "redeemed_at", "discount_amount",
              "campaign", "finding"]


def coupon_key(column: str = "coupon_code") -> Column:
    """A coupon code trimmed and upper-cased."""
    return F.upper(text.trimmed(column))


def single_redemptions(redemptions: DataFrame) -> DataFrame:
    """Each redemption once, its code trimmed and upper-cased."""
    return redemptions.dropDuplicates(["redemption_id"]).withColumn("coupon_code", coupon_key())


def sent_coupons(sends: DataFrame) -> DataFrame:
    """Distinct ``customer_id, coupon_code`` of the send log."""
    return sends.select("customer_id", coupon_key().alias("coupon_code")).distinct()


def redemption_curve(sends: DataFrame, redemptions: DataFrame, last_day: int = 30) -> DataFrame:
    """Per send channel and day since sending: coupons redeemed, and the share redeemed so far.

    A coupon counts once per recipient, from its first send on.
    """
    first = (sends.groupBy("customer_id", coupon_key().alias("coupon_code"))
             .agg(F.min(F.struct("sent_at", "channel")).alias("_first"))
             .select("customer_id", "coupon_code", "_first.sent_at", "_first.channel"))
    used = (redemptions.where(F.col("order_id").isNotNull())
            .groupBy("customer_id", coupon_key().alias("coupon_code"), "redeemed_at").agg(F.lit(1).alias("_used")))
    redeemed = (first.join(used, ["customer_id", "coupon_code"]).where("redeemed_at >= sent_at")
                .groupBy("customer_id", "coupon_code", "channel", "sent_at")
                .agg(F.min("redeemed_at").alias("redeemed_at")))
    per_day = (redeemed.groupBy("channel", F.expr("extract(DAY FROM redeemed_at - sent_at)").cast("int").alias("day"))
               .agg(F.count(F.lit(1)).alias("redeemed")))
    days = (first.groupBy("channel").agg(F.count(F.lit(1)).alias("sent"))
            .select("channel", "sent", F.explode(F.sequence(F.lit(0), F.lit(last_day))).alias("day")))
    so_far = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(per_day, ["channel", "day"], "left")
            .withColumn("redeemed", F.coalesce("redeemed", F.lit(0).cast("bigint")))
            .select("channel", "day", "sent", "redeemed",
                    ratio(F.sum("redeemed").over(so_far), F.col("sent")).alias("redeemed_share")))


def redemptions_with_orders(redemptions: DataFrame, orders: DataFrame) -> DataFrame:
    """Redemptions that name an order beside it, and delivered orders with a code beside none.

    ``orders`` holds one row per order. One pass over the orders serves both
    the reconciliation and the search for orders without a redemption.
    """
    earlier = Window.partitionBy("order_id").orderBy("redeemed_at", "redemption_id")
    named = (single_redemptions(redemptions).where(F.col("order_id").isNotNull())
             .withColumn("_use", F.row_number().over(earlier)))
    facts = orders.select("order_id", F.lit(True).alias("_found"), F.col("customer_id").alias("_customer"),
                          text.upper_code("coupon_code").alias("_code"),
                          F.coalesce(text.folded("status") == "delivered", F.lit(False)).alias("_delivered"),
                          F.col("discount_amount").alias("_discount"))
    return (named.join(facts, "order_id", "full")
            .where(F.col("redemption_id").isNotNull() | (F.col("_delivered") & F.col("_code").isNotNull())))


def reconcile(redemptions: DataFrame, beside_orders: DataFrame, sends: DataFrame) -> DataFrame:
    """Every redemption with the first thing found wrong with it, or ``ok``.

    ``beside_orders`` comes from ``redemptions_with_orders``. Redemptions
    without an order are many and share no key, so they join no orders.
    """
    given_up = single_redemptions(redemptions).where(F.col("order_id").isNull())
    every = beside_orders.where(F.col("redemption_id").isNotNull()).unionByName(given_up, allowMissingColumns=True)
    sent = sent_coupons(sends)
    campaign = sent.select("coupon_code").distinct().withColumn("_campaign", F.lit(True))
    known = (every.join(sent.withColumn("_recipient", F.lit(True)), ["customer_id", "coupon_code"], "left")
             .join(campaign, "coupon_code", "left").withColumn("campaign", F.col("_campaign").isNotNull()))
    same_order = (F.col("_customer") == F.col("customer_id")) & (F.col("_code") == F.col("coupon_code"))
    finding = (F.when(F.col("_found").isNull(), "no_order")
               .when(F.col("_use") > 1, "repeated")
               .when(~F.coalesce(same_order, F.lit(False)), "order_differs")
               .when(~F.col("_delivered"), "not_delivered")
               .when(F.col("campaign") & F.col("_recipient").isNull(), "not_recipient")
               .when(F.col("redeemed_at") >= F.col("expires_at"), "expired")
               .when(~F.coalesce(F.col("_discount") == F.col("discount_amount"), F.lit(False)), "discount_differs")
               .otherwise("ok"))
    return known.withColumn("finding", finding).select(*RECONCILED)


def orders_without_redemption(beside_orders: DataFrame, sends: DataFrame) -> DataFrame:
    """Delivered orders that carry a campaign code but were never redeemed."""
    return (beside_orders.where(F.col("redemption_id").isNull())
            .select("order_id", F.col("_customer").alias("customer_id"), F.col("_code").alias("coupon_code"),
                    F.col("_discount").alias("discount_amount"))
            .join(sent_coupons(sends), "coupon_code", "left_semi"))


def foreign_redemptions(redemptions: DataFrame, sent: DataFrame) -> DataFrame:
    """Redemptions of campaign codes by customers they were never sent to."""
    return (single_redemptions(redemptions)
            .join(sent, ["customer_id", "coupon_code"], "left_anti")
            .join(sent, "coupon_code", "left_semi")
            .select("redemption_id", "coupon_code", "customer_id", "discount_amount", "redeemed_at"))


def misuse_by_code(foreign: DataFrame) -> DataFrame:
    """Per campaign code: the customers it was not sent to, their redemptions and discounts."""
    per_customer = (foreign.groupBy("coupon_code", "customer_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("discount_amount").alias("_discount"),
                         F.min("redeemed_at").alias("_first")))
    return (per_customer.groupBy("coupon_code")
            .agg(count_where(F.col("customer_id").isNotNull()).alias("foreign_customers"),
                 F.sum("_n").alias("foreign_redemptions"),
                 F.sum("_discount").cast(MONEY_SUM).alias("foreign_discount"),
                 F.min("_first").alias("first_foreign_at")))


def sharing_links(used: DataFrame, sends: DataFrame) -> DataFrame:
    """Links ``a, b`` between users of a campaign code and those it was sent to.

    ``used`` has customer_id and code of orders. Everyone around a code is
    linked with its first recipient, so links grow with uses and sends, not
    with their product.
    """
    sent = sent_coupons(sends).withColumnRenamed("coupon_code", "code")
    foreign = (used.select("customer_id", "code").join(sent, ["customer_id", "code"], "left_anti")
               .join(sent, "code", "left_semi"))
    recipients = sent.join(foreign, "code", "left_semi")
    hubs = recipients.groupBy("code").agg(F.min("customer_id").alias("a"))
    return (foreign.unionByName(recipients).join(hubs, "code")
            .select("a", F.col("customer_id").alias("b")).where("a <> b"))
