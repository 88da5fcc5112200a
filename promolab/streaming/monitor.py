"""Live per-month, per-arm order and GMV totals while the order log streams in.

Each micro-batch adds rows to three tables (see ``order_state``):

1. ``versions``: the batch's latest version of each of its orders.
2. ``cells``: by how much orders and GMV of an assigned customer's month
   change, because the touched orders' current versions change. A later
   version thus retracts the earlier one, and late rows of any delay count.
3. ``totals``: the changes per month and arm; a customer adds to the buyers
   when the month's first order appears and leaves them with its last one.

The published totals are the sums of the third table. It is written last, in
one file, so readers see all of a batch or nothing of it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolab.functions.numeric import MONEY_SUM
from promolab.sources.calendar import Calendar, in_calendar, period_of
from promolab.sources.order_log import counted_filter, current_versions
from promolab.streaming.order_state import latest_versions, read_batches, stream_log, write_batch

VERSION_COLUMNS = ["order_id", "ingested_at", "customer_id", "order_ts", "amount", "status"]
VERSIONS_SCHEMA = ("order_id bigint, ingested_at timestamp_ntz, customer_id bigint, order_ts timestamp_ntz, "
                   "amount decimal(18,2), status string")
CELLS_SCHEMA = "customer_id bigint, period string, arm string, orders bigint, gmv decimal(28,2)"
TOTALS_SCHEMA = "period string, arm string, orders bigint, buyers bigint, gmv decimal(28,2)"
TOTALS_COLUMNS = ["period", "arm", "orders", "buyers", "gmv"]


def _counted(versions: DataFrame, calendar: Calendar, sign: int) -> DataFrame:
    ts = F.col("order_ts")
    return (latest_versions(versions).where(counted_filter() & in_calendar(ts, calendar))
            .select("customer_id", period_of(ts, calendar).alias("period"),
                    F.lit(sign).cast("bigint").alias("orders"),
                    (F.col("amount") * F.lit(sign)).cast(MONEY_SUM).alias("gmv")))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, roster: DataFrame,
                calendar: Calendar) -> None:
    """Apply one micro-batch of raw log rows to the monitor's tables."""
    out = out_dir.rstrip("/")
    earlier = F.col("batch") < batch_id
    write_batch(current_versions(batch, VERSION_COLUMNS), f"{out}/versions", batch_id)
    stored = read_batches(spark, f"{out}/versions", VERSIONS_SCHEMA).where(F.col("batch") <= batch_id)
    touched = stored.where(F.col("batch") == batch_id).select("order_id")
    versions = stored.join(touched, "order_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changes = (_counted(versions.where(earlier), calendar, -1).unionByName(_counted(versions, calendar, 1))
                   .groupBy("customer_id", "period")
                   .agg(F.sum("orders").alias("orders"), F.sum("gmv").cast(MONEY_SUM).alias("gmv"))
                   .where((F.col("orders") != 0) | (F.col("gmv") != 0))
                   .join(roster.select("customer_id", "arm"), "customer_id"))
        write_batch(changes.select("customer_id", "period", "arm", "orders", "gmv"), f"{out}/cells", batch_id)
    finally:
        versions.unpersist()

    cells = read_batches(spark, f"{out}/cells", CELLS_SCHEMA).where(F.col("batch") <= batch_id)
    changed = cells.where(F.col("batch") == batch_id).select("customer_id", "period")
    now = F.col("batch") == batch_id
    per_cell = (cells.join(changed, ["customer_id", "period"], "left_semi")
                .groupBy("customer_id", "period", "arm")
                .agg(F.sum("orders").alias("after"),
                     F.coalesce(F.sum(F.when(earlier, F.col("orders"))), F.lit(0)).alias("before"),
                     F.sum(F.when(now, F.col("gmv"))).alias("gmv")))
    totals = (per_cell.groupBy("period", "arm")
              .agg(F.sum(F.col("after") - F.col("before")).alias("orders"),
                   F.sum((F.col("after") > 0).cast("bigint") - (F.col("before") > 0).cast("bigint")).alias("buyers"),
                   F.sum("gmv").cast(MONEY_SUM).alias("gmv")))
    write_batch(totals.coalesce(1), f"{out}/totals", batch_id)


def start_campaign_monitor(spark: SparkSession, source_dir: str, roster: DataFrame, calendar: Calendar,
                           out_dir: str, checkpoint_dir: str, file_pattern: str = "*.parquet",
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the monitor; ``published_totals`` reads its state after each batch."""
    writer = (stream_log(spark, source_dir, file_pattern, max_files_per_trigger)
              .writeStream.foreachBatch(
                  lambda batch, batch_id: apply_batch(spark, batch, batch_id, out_dir, roster, calendar))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def published_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders, buyers and GMV per month and arm with any counted order."""
    return (read_batches(spark, f"{out_dir.rstrip('/')}/totals", TOTALS_SCHEMA)
            .groupBy("period", "arm")
            .agg(F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers"),
                 F.sum("gmv").cast(MONEY_SUM).alias("gmv"))
            .where(F.col("orders") > 0).select(*TOTALS_COLUMNS))
