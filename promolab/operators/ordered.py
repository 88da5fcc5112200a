"""Running counts in a global value order without a single-task window.

Values are folded to distinct values with their counts, range-partitioned,
and each range's totals become offsets for the ranges after it (a table
with one row per range). Running counts are then completed within each
range. The tagged ranges are checkpointed so both passes see the same
partition assignment even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolab.session import materialize


def running_counts(counts: DataFrame, order_col: str, count_cols: Sequence[str],
                   partitions: int = 64) -> DataFrame:
    """Add ``run_<c>`` (inclusive running sum in ``order_col`` order) and
    ``total_<c>`` for every count column."""
    ranged = materialize(counts.repartitionByRange(partitions, order_col)
                         .withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_rt_{c}") for c in count_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select("_range", *[
        x for c in count_cols for x in (
            F.coalesce(F.sum(f"_rt_{c}").over(before), F.lit(0)).alias(f"_off_{c}"),
            F.sum(f"_rt_{c}").over(everything).alias(f"total_{c}"))])
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_range")
    for c in count_cols:
        out = out.withColumn(f"run_{c}", F.col(f"_off_{c}") + F.sum(c).over(within))
    return out.drop("_range", *[f"_off_{c}" for c in count_cols])


def number_in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``position`` (1, 2, ... over all rows in ``order``) and ``total`` (all rows).

    ``order`` should leave no ties. Rows are numbered within value ranges, and
    the sizes of earlier ranges (one row per range) are added.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
               .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                       F.sum("_size").over(Window.partitionBy()).alias("total")))
    return (ranged.withColumn("position", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
            .join(F.broadcast(offsets), "_range")
            .withColumn("position", F.col("position") + F.col("_before"))
            .drop("_range", "_before"))


def rank_by_hash(df: DataFrame, group_cols: Sequence[str], id_col: str, prefix_len: int = 3) -> DataFrame:
    """Add ``rank``: 1, 2, ... within ``group_cols`` ordered by
    md5(id as decimal text) and then id.

    A group may hold most rows (for example every customer with no baseline
    orders). The md5 prefix splits each group into up to 16**prefix_len
    buckets that sort in the same order as the full hash; a row's rank is
    its rank within its bucket plus the sizes of the earlier buckets, taken
    from a table with one row per bucket.
    """
    hashed = (df.withColumn("_md5", F.md5(F.col(id_col).cast("string")))
              .withColumn("_prefix", F.substring("_md5", 1, prefix_len)))
    keys = [*group_cols, "_prefix"]
    local = Window.partitionBy(*keys).orderBy("_md5", id_col)
    sizes = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group_cols).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (hashed.withColumn("_local", F.row_number().over(local))
            .join(offsets, keys)
            .withColumn("rank", (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_md5", "_prefix", "_local", "_offset"))
