"""Continuous ingest of the order log into the clean order table.

The stream's progress (which log files were processed) lives in the
checkpoint. Each batch stores its latest version per order, normalised and
checked; readers take the latest version over all batches. A restart replays
at most the unfinished batch, which replaces its own rows, so nothing is lost
or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolab.sources import order_log
from promolab.streaming.order_state import latest_versions, path_exists, read_batches, stream_log, write_batch

VERSIONS_SCHEMA = (
    "order_id bigint, customer_id bigint, order_ts timestamp_ntz, amount decimal(18,2), "
    "discount_amount decimal(18,2), coupon_code string, status string, channel string, delivery_city string, "
    "item_count int, ingested_at timestamp_ntz, period string, reason string")


def ingest_batch(batch: DataFrame, batch_id: int, table_dir: str,
                 window: tuple[dt.date, dt.date] = order_log.DEFAULT_WINDOW) -> None:
    """Store one micro-batch of raw log rows."""
    write_batch(order_log.clean_and_quarantine(batch, window), f"{table_dir.rstrip('/')}/versions", batch_id)


def start_order_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       file_pattern: str = "*.parquet", available_now: bool = True,
                       max_files_per_trigger: int | None = None, processing_time: str | None = None,
                       window: tuple[dt.date, dt.date] = order_log.DEFAULT_WINDOW) -> StreamingQuery:
    """Start the ingest stream; orders placed outside ``window`` go to the quarantine."""
    writer = (stream_log(spark, source_dir, file_pattern, max_files_per_trigger)
              .writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, table_dir, window))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir.rstrip('/')}/versions"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no orders were ingested under {table_dir}")
    return latest_versions(read_batches(spark, path, VERSIONS_SCHEMA))


def clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean order table: current versions that pass every check."""
    return _current(spark, table_dir).where(F.col("reason").isNull()).select(*order_log.CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders whose current version fails a check, with the reason."""
    return (_current(spark, table_dir).where(F.col("reason").isNotNull())
            .select(*order_log.CLEAN_COLUMNS, "reason"))
