"""The order change log: current versions, counted orders and the clean table.

The log holds one row per delivery of an order event. Exact re-deliveries
repeat a row; later versions of an order arrive with a newer ``ingested_at``.
The current version of an order is its row with the greatest ``ingested_at``
(rows equal in ``order_id`` and ``ingested_at`` are copies, so any of them
will do).

Picking the current version needs every version of an order in one task, so
it is the one full shuffle of the log, keyed by ``order_id``; no order has
more than a handful of rows, so it never skews. A ``row_number`` window is
used rather than ``max_by(struct)``: the latter plans as a sort aggregate
that sorts the log twice (map and reduce side) for very few copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolab.functions import text
from promolab.functions.numeric import MONEY
from promolab.sources.calendar import ts_literal

CLEAN_COLUMNS = [
    "order_id", "customer_id", "order_ts", "amount", "discount_amount", "coupon_code",
    "status", "channel", "delivery_city", "item_count", "ingested_at", "period",
]

DEFAULT_WINDOW = (dt.date(2023, 1, 1), dt.date(2024, 7, 1))


def current_versions(purchases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``order_id``: its latest-``ingested_at`` version.

    ``columns`` limits what is carried through the shuffle (column pruning
    does not see through the window), ``order_id`` and ``ingested_at`` always
    included.
    """
    keep = ["order_id", "ingested_at"] + [c for c in (columns or purchases.columns)
                                          if c not in ("order_id", "ingested_at")]
    latest_first = Window.partitionBy("order_id").orderBy(F.col("ingested_at").desc())
    return (purchases.select(*keep)
            .where(F.col("order_id").isNotNull())
            .withColumn("_version", F.row_number().over(latest_first))
            .where(F.col("_version") == 1)
            .drop("_version"))


def counted_filter() -> F.Column:
    """The rule for an order to count: complete fields and status delivered."""
    return (F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull()
            & F.col("amount").isNotNull() & (text.folded("status") == "delivered"))


def counted_orders(purchases: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Orders whose current version is complete and delivered.

    Columns: order_id, customer_id, order_ts, amount and any ``extra``
    columns of the current version.
    """
    columns = ["customer_id", "order_ts", "amount", "status", *extra]
    return (current_versions(purchases, columns)
            .where(counted_filter())
            .select("order_id", "customer_id", "order_ts", "amount", *extra))


def rejection_reason(window: tuple[dt.date, dt.date] = DEFAULT_WINDOW) -> F.Column:
    """The first failed check of a current version, null when it is clean."""
    start, end = window
    return (F.when(F.col("customer_id").isNull(), "null_customer")
            .when(F.col("order_ts").isNull(), "null_order_ts")
            .when(F.col("amount").isNull(), "null_amount")
            .when((F.col("order_ts") < ts_literal(start))
                  | (F.col("order_ts") >= ts_literal(end)), "outside_calendar"))


def normalise_current(current: DataFrame, window: tuple[dt.date, dt.date] = DEFAULT_WINDOW) -> DataFrame:
    """Normalise current versions and tag each with its rejection reason.

    Output: the clean columns plus ``reason`` (null for clean orders).
    """
    normalised = (current
                  .withColumn("discount_amount",
                              F.coalesce(F.col("discount_amount"), F.lit(0).cast(MONEY)))
                  .withColumn("coupon_code", text.upper_code("coupon_code"))
                  .withColumn("status", text.folded("status"))
                  .withColumn("delivery_city", text.nfc_udf(text.collapsed("delivery_city")))
                  .withColumn("period", F.date_format("order_ts", "yyyy-MM"))
                  .withColumn("reason", rejection_reason(window)))
    return normalised.select(*CLEAN_COLUMNS, "reason")


def clean_and_quarantine(purchases: DataFrame,
                         window: tuple[dt.date, dt.date] = DEFAULT_WINDOW) -> DataFrame:
    """Every order's normalised current version with its ``reason``.

    Rows with a null ``reason`` form the clean table; the rest are the
    quarantine, each with the check it failed.
    """
    columns = [c for c in CLEAN_COLUMNS if c not in ("order_id", "ingested_at", "period")]
    return normalise_current(current_versions(purchases, columns), window)


def clean_orders(purchases: DataFrame, window: tuple[dt.date, dt.date] = DEFAULT_WINDOW) -> DataFrame:
    """The clean order table: one normalised row per valid current version."""
    tagged = clean_and_quarantine(purchases, window)
    return tagged.where(F.col("reason").isNull()).drop("reason")
