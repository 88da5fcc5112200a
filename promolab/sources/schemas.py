"""Declared schemas of the study's input tables (no inference at read time)."""

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("discount_amount", T.DecimalType(18, 2)),
    T.StructField("coupon_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("delivery_city", T.StringType()),
    T.StructField("item_count", T.IntegerType()),
    T.StructField("note", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

ASSIGNMENTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("arm", T.StringType()),
    T.StructField("assigned_at", T.TimestampNTZType()),
])

COUPON_SENDS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("coupon_code", T.StringType()),
    T.StructField("coupon_type", T.StringType()),
    T.StructField("coupon_value", T.DecimalType(18, 2)),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
])

COUPON_REDEMPTIONS = T.StructType([
    T.StructField("redemption_id", T.LongType()),
    T.StructField("coupon_code", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("discount_amount", T.DecimalType(18, 2)),
    T.StructField("redeemed_at", T.TimestampNTZType()),
    T.StructField("expires_at", T.TimestampNTZType()),
])

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("signup_ts", T.TimestampNTZType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
])

STUDY_PERIODS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("period_idx", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

BY_NAME = {
    "purchases": PURCHASES,
    "assignments": ASSIGNMENTS,
    "coupon_sends": COUPON_SENDS,
    "coupon_redemptions": COUPON_REDEMPTIONS,
    "shoppers": SHOPPERS,
    "study_periods": STUDY_PERIODS,
}

#: Columns a source must have; the others may be absent and are then null.
REQUIRED = {
    "purchases": ("order_id", "customer_id", "order_ts", "amount", "status", "ingested_at"),
    "assignments": ("customer_id", "arm"),
}
