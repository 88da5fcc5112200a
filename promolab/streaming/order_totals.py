"""Live totals per month and arm from keyed stream state, without reading stored history.

The stream keeps its own state in two steps:

1. per order, the latest version: a newer one passes on what it changes;
2. per customer and month, the number of orders: tells when the month's first order
   appears or its last goes.

An access to the state costs far more than an entry. Entries are thus dealt by hash over
``BUCKETS`` keys, and within a key over pages of about ``PAGE`` entries, of which a batch
reads and writes those that it touches. The pages double in number as a key fills up, so
what a batch costs depends on its own rows, however long the history.
Arms are joined to the changes
per customer and month, thus the roster must stay the same as long as a checkpoint is used.
The changes per month and arm are stored by batch, like those of the ``monitor``, whose
``published_totals`` adds them up. A batch repeated after a stop starts from the state
before it and replaces its rows.
"""

from __future__ import annotations

import json
from binascii import crc32
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from promolab.functions import ship_with_tasks
from promolab.functions.numeric import MONEY_SUM
from promolab.sources.calendar import Calendar, in_calendar, period_of
from promolab.sources.order_log import counted_filter
from promolab.streaming.monitor import TOTALS_COLUMNS
from promolab.streaming.order_state import stream_log, write_batch

ship_with_tasks(__name__)

BUCKETS = 1024
PAGE = 256
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CHANGE = "customer_id bigint, period string, orders bigint, cents bigint"


def _values(rows: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    for part in rows:
        yield from zip(*(part[column].tolist() for column in columns), strict=True)


class Pages(StatefulProcessor):
    """Keeps a key's entries by name, dealt over pages of JSON."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.size = handle.getValueState("size", "entries bigint, pages bigint")
        self.pages = handle.getMapState("pages", "page bigint", "entries string")

    def load(self, names: Iterable[str]) -> dict:
        """The entries of all pages on which any of the names lie."""
        self.entries, self.n_pages = self.size.get() or (0, 1)
        if not self.entries:
            return {}
        return self._read({crc32(name.encode()) % self.n_pages for name in names})

    def _read(self, pages: Iterable[int]) -> dict:
        found = {}
        for page in pages:
            if stored := self.pages.getValue((page,)):
                found |= json.loads(stored[0])
        return found

    def store(self, known: dict, changed: dict) -> None:
        """Put the changed entries into the pages that ``load`` gave as ``known``."""
        entries, n_pages = self.entries + len(changed.keys() - known.keys()), self.n_pages
        while entries > PAGE * n_pages:
            n_pages *= 2
        if n_pages > self.n_pages and self.entries:
            known = self._read(range(self.n_pages))
        pages = {}
        for name, entry in (known | changed).items():
            pages.setdefault(crc32(name.encode()) % n_pages, {})[name] = entry
        for page, held in pages.items():
            self.pages.updateValue((page,), (json.dumps(held, separators=(",", ":")),))
        # Doubling the pages leaves none of them behind: one that has lost all its entries is emptied.
        if n_pages > self.n_pages and self.entries:
            for page in set(range(self.n_pages)) - pages.keys():
                self.pages.updateValue((page,), ("{}",))
        if (entries, n_pages) != (self.entries, self.n_pages):
            self.size.update((entries, n_pages))

    def close(self) -> None:
        pass


class OrderChanges(Pages):
    """Keeps each order's latest version and passes on what newer ones change per customer and month."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        newest = {}
        for order, arrived, customer, period, cents in _values(rows, "order", "arrived", "customer_id", "period", "cents"):
            if order not in newest or arrived > newest[order][0]:
                newest[order] = (arrived, customer, period, cents)
        known = self.load(newest)
        newer = {order: version for order, version in newest.items() if order not in known or version[0] > known[order][0]}
        if not newer:
            return
        changed = {}
        for order, version in newer.items():
            for sign, (_, customer, period, cents) in ((-1, known.get(order, (None,) * 4)), (1, version)):
                # Versions that do not count have no period.
                if period is not None:
                    orders, total = changed.get((customer, period), (0, 0))
                    changed[customer, period] = orders + sign, total + sign * cents
        self.store(known, newer)
        yield pd.DataFrame([(*cell, *change) for cell, change in changed.items() if any(change)],
                           columns=["customer_id", "period", "orders", "cents"])


class BuyerChanges(Pages):
    """Counts each customer's orders of a month and tells whether the customer became a buyer or is none any more."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changed = {}
        for customer, period, orders, cents in _values(rows, "customer_id", "period", "orders", "cents"):
            before = changed.get((customer, period), (0, 0))
            changed[customer, period] = before[0] + orders, before[1] + cents
        names = {cell: f"{cell[0]} {cell[1]}" for cell in changed}
        known = self.load(names.values())
        self.store(known, {name: known.get(name, 0) + changed[cell][0] for cell, name in names.items()})
        before = {cell: known.get(name, 0) for cell, name in names.items()}
        yield pd.DataFrame([(*cell, orders, cents, int(before[cell] + orders > 0) - int(before[cell] > 0))
                            for cell, (orders, cents) in changed.items()],
                           columns=["customer_id", "period", "orders", "cents", "present"])


def _bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).alias("bucket")


def changes(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Changes per customer and month of a streamed raw order log."""
    ts = F.col("order_ts")
    counts = counted_filter() & in_calendar(ts, calendar)
    versions = (log.where(F.col("order_id").isNotNull())
                .select(_bucket("order_id"), F.col("order_id").cast("string").alias("order"),
                        F.coalesce(F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("")).alias("arrived"),
                        F.when(counts, period_of(ts, calendar)).alias("period"),
                        # Only versions that do not count lack these; pandas would turn integers with nulls into floats.
                        F.coalesce("customer_id", F.lit(0)).alias("customer_id"),
                        F.coalesce((F.col("amount") * 100).cast("bigint"), F.lit(0)).alias("cents")))
    by_customer = versions.groupBy("bucket").transformWithStateInPandas(OrderChanges(), CHANGE, "Append", "None")
    return (by_customer.select(_bucket("customer_id", "period"), "customer_id", "period", "orders", "cents")
            .groupBy("bucket").transformWithStateInPandas(BuyerChanges(), f"{CHANGE}, present bigint", "Append", "None"))


def store_totals(batch: DataFrame, batch_id: int, out_dir: str, roster: DataFrame) -> None:
    """Store a batch's changes per month and arm."""
    totals = batch.join(roster.select("customer_id", "arm"), "customer_id").groupBy("period", "arm").agg(
        F.sum("orders").alias("orders"), F.sum("present").alias("buyers"),
        (F.sum("cents").cast("decimal(28,0)") / 100).cast(MONEY_SUM).alias("gmv"))
    write_batch(totals.select(*TOTALS_COLUMNS).coalesce(1), f"{out_dir.rstrip('/')}/totals", batch_id)


def start_order_totals(spark: SparkSession, source_dir: str, roster: DataFrame, calendar: Calendar, out_dir: str,
                       checkpoint_dir: str, file_pattern: str = "*.parquet", available_now: bool = True,
                       max_files_per_trigger: int | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start the stream; ``monitor.published_totals`` reads the totals after each batch.

    State is kept in ``partitions`` parts, by default one for each core. The number is
    fixed by the first start of a checkpoint.
    """
    log = stream_log(spark, source_dir, file_pattern, max_files_per_trigger)
    writer = (changes(log, calendar).writeStream.outputMode("append")
              .foreachBatch(lambda batch, batch_id: store_totals(batch, batch_id, out_dir, roster))
              .option("checkpointLocation", checkpoint_dir))
    # Keyed state needs RocksDB; the stream takes over the session's settings as it starts.
    settings = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
                "spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
