"""Sets of merchants that many customers order from, compared between two windows."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions.numeric import count_where, ratio
from promolab.session import materialize

MIN_CUSTOMERS = 5
MIN_SHARE = 0.01
WINDOWS = ("before", "after")
#: Sets times merchants up to which this table is sent to every task; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


def frequent_sets(visits: DataFrame, buyers: dict[tuple[str, str], int], min_customers: int = MIN_CUSTOMERS,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """``arm, merchants`` (ascending) of every set frequent in either window."""
    found = visits.sparkSession.createDataFrame([], "arm string, merchants array<bigint>")
    for (arm, window), n in sorted(buyers.items()):
        baskets = (visits.where((F.col("arm") == arm) & (F.col("window") == window))
                   .groupBy("customer_id").agg(F.collect_set("merchant_id").alias("items")))
        needed = max(min_customers, math.ceil(min_share * n - 1e-9))
        # Half a customer less, as the share is turned back into a count by rounding up.
        model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / n)).fit(baskets)
        sets = model.freqItemsets.where(F.col("freq") >= needed)
        found = found.unionByName(sets.select(F.lit(arm).alias("arm"), F.array_sort("items").alias("merchants")))
    return found.distinct()


def compare_merchant_sets(visits: DataFrame, min_customers: int = MIN_CUSTOMERS, min_share: float = MIN_SHARE) -> DataFrame:
    """Per arm and set frequent in either window: who has it before, after and in both.

    ``visits`` holds each ``customer_id, arm, window, merchant_id`` once, stored. A
    customer has a set if they ordered from all its merchants within the window.
    """
    # At most one row per arm and window.
    buyers = {(r["arm"], r["window"]): r["n"] for r in
              visits.groupBy("arm", "window").agg(F.count_distinct("customer_id").alias("n")).collect()}
    sets = frequent_sets(visits, buyers, min_customers, min_share).persist()
    try:
        members = sets.select("arm", "merchants", F.explode("merchants").alias("merchant_id"))
        if members.count() <= BROADCAST_ROWS:
            members = F.broadcast(members)
        having = (visits.join(members, ["arm", "merchant_id"]).groupBy("arm", "merchants", "customer_id")
                  .agg(*[count_where(F.col("window") == w).alias(w) for w in WINDOWS]))
        has = {w: F.col(w) == F.size("merchants") for w in WINDOWS}
        counted = having.groupBy("arm", "merchants").agg(
            *[count_where(has[w]).alias(f"customers_{w}") for w in WINDOWS],
            count_where(has["before"] & has["after"]).alias("customers_both"))

        def share(window: str):
            n = F.when(F.col("arm") == "test", F.lit(buyers.get(("test", window)))).otherwise(F.lit(buyers.get(("control", window))))
            return ratio(F.col(f"customers_{window}"), n).alias(f"share_{window}")

        return materialize(counted.select(
            "arm", F.array_join(F.col("merchants").cast("array<string>"), ",").alias("merchants"), "customers_before", "customers_after",
            "customers_both", share("before"), share("after")))
    finally:
        sets.unpersist()
