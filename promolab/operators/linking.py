"""Groups of customers linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``customer_id, group_id`` (smallest customer reachable) for links ``a, b``.

    Every pass hands each customer the smallest group number among their
    neighbours, then replaces that number by the one its own customer has, so
    a chain of any length needs few passes. Numbers stay distributed and are
    checkpointed after each pass.
    """
    links = links.where("a <> b")
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct())
    groups = materialize(both.groupBy(F.col("a").alias("customer_id")).agg(F.min("b").alias("_least"))
                         .select("customer_id", F.least("customer_id", "_least").alias("group_id")))
    while True:
        heard = (both.join(groups, both["a"] == groups["customer_id"])
                 .groupBy(F.col("b").alias("customer_id")).agg(F.min("group_id").alias("_heard")))
        nearer = groups.join(heard, "customer_id").select(
            "customer_id", F.col("group_id").alias("_old"), F.least("group_id", "_heard").alias("_near"))
        further = groups.select(F.col("customer_id").alias("_near"), F.col("group_id").alias("_further"))
        passed = materialize(nearer.join(further, "_near")
                             .select("customer_id", "_old", F.least("_near", "_further").alias("group_id")))
        groups = passed.select("customer_id", "group_id")
        if passed.where("group_id < _old").isEmpty():
            return groups
