"""Flag personal campaign coupons used by others while redemptions stream in.

Each micro-batch adds the redemptions by strangers that no earlier batch held,
and the codes flagged for the first time (see ``order_state`` for how batches
are stored and repeated safely).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolab.operators.redemptions import foreign_redemptions, misuse_by_code
from promolab.sources.schemas import COUPON_REDEMPTIONS
from promolab.streaming.order_state import read_batches, stream_log, write_batch

FOREIGN_SCHEMA = ("redemption_id bigint, coupon_code string, customer_id bigint, discount_amount decimal(18,2), "
                  "redeemed_at timestamp_ntz")
FLAGGED_SCHEMA = "coupon_code string, first_foreign_at timestamp_ntz"


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, sent: DataFrame) -> None:
    """Store a batch's redemptions by strangers and publish the codes they flag first."""
    foreign = foreign_redemptions(batch, sent)
    if batch_id > 0:
        known = read_batches(spark, f"{out_dir}/foreign", FOREIGN_SCHEMA).where(F.col("batch") < batch_id)
        foreign = foreign.join(known, "redemption_id", "left_anti")
    write_batch(foreign, f"{out_dir}/foreign", batch_id)
    stored = read_batches(spark, f"{out_dir}/foreign", FOREIGN_SCHEMA)
    flagged = (stored.where(F.col("batch") == batch_id)
               .join(stored.where(F.col("batch") < batch_id), "coupon_code", "left_anti")
               .groupBy("coupon_code").agg(F.min("redeemed_at").alias("first_foreign_at")))
    write_batch(flagged, f"{out_dir}/flagged", batch_id)


def start_misuse_watch(spark: SparkSession, source_dir: str, sent: DataFrame, out_dir: str, checkpoint_dir: str,
                       file_pattern: str = "*.parquet", available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the watch; ``sent`` holds the distinct customer_id and coupon_code of the send log."""
    out = out_dir.rstrip("/")
    writer = (stream_log(spark, source_dir, file_pattern, max_files_per_trigger, COUPON_REDEMPTIONS)
              .writeStream.foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, out, sent))
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def flagged_codes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Misuse totals per flagged code over all batches so far."""
    return misuse_by_code(read_batches(spark, f"{out_dir.rstrip('/')}/foreign", FOREIGN_SCHEMA))
