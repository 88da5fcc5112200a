"""Follow the headline gap day by day while the order log streams in.

The headline is the share of customers who ordered more often in the campaign month
than in the month before. Whoever reads a gap every day and stops at the first large
one is often fooled by chance, so the bounds here hold for all days of the month at
once: they exceed the gap's standard error by a factor that the largest of the
month's gaps passes in 5% of campaigns without an effect.

Each micro-batch adds rows to four tables (see ``order_state``): ``versions`` of
orders, ``cells`` with changes of orders per customer and date, ``risen`` with changes
in how many customers have risen per date, and the ``bounds`` published after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolab.functions import ship_with_tasks
from promolab.sources.calendar import Period, in_range
from promolab.sources.order_log import counted_filter, current_versions
from promolab.streaming.monitor import VERSION_COLUMNS, VERSIONS_SCHEMA
from promolab.streaming.order_state import latest_versions, read_batches, stream_log, write_batch

ship_with_tasks(__name__)

CELLS_SCHEMA = "customer_id bigint, arm string, date date, orders bigint"
RISEN_SCHEMA = "arm string, date date, risen bigint"
BOUNDS_SCHEMA = "date date, test_share double, control_share double, gap_pp double, lower_pp double, upper_pp double"

#: How often the month's largest gap leaves the bounds when there is no effect.
FALSE_ALARMS = 0.05
#: Simulated months behind the factor; its error stays near 0.2%.
DRAWS = 200_000


def simultaneous_factor(covariance: np.ndarray, alarms: float = FALSE_ALARMS, draws: int = DRAWS) -> float:
    """What the largest of ``|gap| / standard error`` exceeds with probability ``alarms``.

    Gaps are jointly normal around 0 with this ``covariance``; those that never vary
    do not count. Draws come from a fixed seed, so reruns agree.
    """
    error = np.sqrt(np.diag(covariance))
    varies = error > 0
    if not varies.any():
        return 0.0
    correlation = covariance[np.ix_(varies, varies)] / np.outer(error[varies], error[varies])
    size, axes = np.linalg.eigh(correlation)
    root = axes * np.sqrt(np.maximum(size, 0))
    rng = np.random.default_rng(7)
    largest = np.concatenate([np.abs(rng.standard_normal((10_000, len(root))) @ root.T).max(axis=1)
                              for _ in range(draws // 10_000)])
    return float(np.quantile(largest, 1 - alarms))


def gap_covariance(shares: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """Covariance of the gaps of all days, from each arm's (row's) shares and its size.

    Whoever has risen by one day has risen by every later day, so the share of both
    days together is the earlier one's.
    """
    return sum((np.minimum.outer(p, p) - np.outer(p, p)) / n for p, n in zip(shares, customers, strict=True))


def daily_bounds(risen: DataFrame, sizes: DataFrame, post: Period) -> DataFrame:
    """The gap and its bounds on every date of ``post``.

    ``risen`` holds ``arm, date, risen``: customers who first outnumber their former
    orders on that date. ``sizes`` holds ``arm, customers``. No rows without both arms.
    """
    dates = F.explode(F.sequence(F.lit(post.start), F.date_sub(F.lit(post.end), 1)))
    so_far = Window.partitionBy("arm").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    shares = (sizes.select("arm", "customers", dates.alias("date")).join(risen, ["arm", "date"], "left")
              .select("arm", "date", "customers", F.coalesce(F.sum("risen").over(so_far), F.lit(0)).alias("risen")))

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["arm", "date", "customers", "risen"]), *batches])
        wide = rows.pivot(index="date", columns="arm", values=["customers", "risen"]).sort_index().astype(float)
        if set(rows["arm"]) != {"test", "control"}:
            return
        customers = np.array([wide["customers", arm].iloc[0] for arm in ("test", "control")])
        test, control = (wide["risen", arm].to_numpy() / n for arm, n in zip(("test", "control"), customers, strict=True))
        covariance = gap_covariance(np.array([test, control]), customers)
        gap, reach = 100 * (test - control), 100 * simultaneous_factor(covariance) * np.sqrt(np.diag(covariance))
        yield pd.DataFrame({"date": wide.index, "test_share": test, "control_share": control, "gap_pp": gap,
                            "lower_pp": gap - reach, "upper_pp": gap + reach})

    # Two rows per date of one month.
    return shares.repartition(1).mapInPandas(bound, BOUNDS_SCHEMA)


def _orders_per_date(versions: DataFrame, pre: Period, post: Period, sign: int) -> DataFrame:
    """Counted orders of both months; those of ``pre`` all under its first date."""
    date = F.when(in_range(F.col("order_ts"), pre.start, pre.end), F.lit(pre.start)).otherwise(F.to_date("order_ts"))
    either = in_range(F.col("order_ts"), pre.start, pre.end) | in_range(F.col("order_ts"), post.start, post.end)
    return (latest_versions(versions).where(counted_filter() & either)
            .select("customer_id", date.alias("date"), F.lit(sign).cast("bigint").alias("orders")))


def _first_risen(cells: DataFrame, orders: str, pre: Period) -> DataFrame:
    """``arm, date``: when each customer's orders of the month first outnumber those before."""
    signed = F.when(F.col("date") == F.lit(pre.start), -F.col(orders)).otherwise(F.col(orders))
    # A customer has one row per date, and the month before comes first.
    ahead = F.sum(signed).over(Window.partitionBy("customer_id").orderBy("date"))
    return (cells.select("customer_id", "arm", "date", ahead.alias("_ahead")).where("_ahead > 0")
            .groupBy("customer_id", "arm").agg(F.min("date").alias("date")))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, roster: DataFrame, sizes: DataFrame,
                pre: Period, post: Period) -> None:
    """Apply one micro-batch of raw log rows and publish the bounds after it."""
    out = out_dir.rstrip("/")
    earlier, now = F.col("batch") < batch_id, F.col("batch") == batch_id
    write_batch(current_versions(batch, VERSION_COLUMNS), f"{out}/versions", batch_id)
    stored = read_batches(spark, f"{out}/versions", VERSIONS_SCHEMA).where(F.col("batch") <= batch_id)
    versions = (stored.join(stored.where(now).select("order_id"), "order_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        changes = (_orders_per_date(versions.where(earlier), pre, post, -1)
                   .unionByName(_orders_per_date(versions, pre, post, 1))
                   .groupBy("customer_id", "date").agg(F.sum("orders").alias("orders")).where("orders <> 0")
                   .join(roster.select("customer_id", "arm"), "customer_id"))
        write_batch(changes.select("customer_id", "arm", "date", "orders"), f"{out}/cells", batch_id)
    finally:
        versions.unpersist()
    cells = read_batches(spark, f"{out}/cells", CELLS_SCHEMA).where(F.col("batch") <= batch_id)
    changed = cells.where(now).select("customer_id").distinct()
    per_date = (cells.join(changed, "customer_id", "left_semi").groupBy("customer_id", "arm", "date")
                .agg(F.sum("orders").alias("after"), F.coalesce(F.sum(F.when(earlier, F.col("orders"))), F.lit(0)).alias("before"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        moved = (_first_risen(per_date, "after", pre).withColumn("risen", F.lit(1).cast("bigint"))
                 .unionByName(_first_risen(per_date, "before", pre).withColumn("risen", F.lit(-1).cast("bigint")))
                 .groupBy("arm", "date").agg(F.sum("risen").alias("risen")).where("risen <> 0"))
        write_batch(moved.coalesce(1), f"{out}/risen", batch_id)
    finally:
        per_date.unpersist()
    risen = (read_batches(spark, f"{out}/risen", RISEN_SCHEMA).where(F.col("batch") <= batch_id)
             .groupBy("arm", "date").agg(F.sum("risen").alias("risen")))
    write_batch(daily_bounds(risen, sizes, post), f"{out}/bounds", batch_id)


def start_effect_monitor(spark: SparkSession, source_dir: str, roster: DataFrame, pre: Period, post: Period, out_dir: str,
                         checkpoint_dir: str, file_pattern: str = "*.parquet", available_now: bool = True,
                         max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start the monitor; ``published_bounds`` reads what the last batch published."""
    sizes = roster.groupBy("arm").agg(F.count(F.lit(1)).alias("customers"))
    writer = (stream_log(spark, source_dir, file_pattern, max_files_per_trigger)
              .writeStream.foreachBatch(
                  lambda batch, batch_id: apply_batch(spark, batch, batch_id, out_dir, roster, sizes, pre, post))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def published_bounds(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bounds after the last batch, one row per date of the month."""
    bounds = read_batches(spark, f"{out_dir.rstrip('/')}/bounds", BOUNDS_SCHEMA)
    # One row.
    last = F.broadcast(bounds.agg(F.max("batch").alias("batch")))
    return bounds.join(last, "batch").drop("batch")
