"""The coupon send log: the coupon that counts per recipient, and sent codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_coupons(coupon_sends: DataFrame) -> DataFrame:
    """One row per recipient with the coupon of their earliest send.

    Ties on ``sent_at`` go to the smallest ``coupon_code``. Columns:
    customer_id, coupon_code, coupon_type, coupon_value, first_sent_at,
    n_sends (exact repeats counted once), n_codes (distinct codes).

    A recipient has a handful of sends, so ``min_by`` over a struct keyed by
    (sent_at, coupon_code) is a bounded per-customer aggregation.
    """
    distinct_sends = coupon_sends.distinct()
    first = F.min_by(F.struct("coupon_code", "coupon_type", "coupon_value", "sent_at"),
                     F.struct("sent_at", "coupon_code"))
    return (distinct_sends.groupBy("customer_id")
            .agg(first.alias("_first"),
                 F.count(F.lit(1)).alias("n_sends"),
                 F.count_distinct("coupon_code").alias("n_codes"))
            .select("customer_id",
                    F.col("_first.coupon_code").alias("coupon_code"),
                    F.col("_first.coupon_type").alias("coupon_type"),
                    F.col("_first.coupon_value").alias("coupon_value"),
                    F.col("_first.sent_at").alias("first_sent_at"),
                    "n_sends", "n_codes"))


def sent_codes(coupon_sends: DataFrame) -> DataFrame:
    """Distinct (customer_id, code) pairs of campaign codes, upper-cased."""
    return (coupon_sends.select("customer_id", F.upper(F.trim("coupon_code")).alias("code"))
            .distinct())


def campaign_codes(coupon_sends: DataFrame) -> DataFrame:
    """Distinct campaign codes, upper-cased."""
    return coupon_sends.select(F.upper(F.trim("coupon_code")).alias("code")).distinct()
