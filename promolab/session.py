"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "promolab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; jobs that must cut lineage or stage
    tables write below it so any executor can read them after a loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a local folder is shared by all of them.
        folder = tempfile.mkdtemp(prefix="promolab-shared-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/promolab/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def materialize(df):
    """Compute ``df`` once and cut its lineage before several passes read it.

    Multi-pass operators (exact quantiles, fences joined back, rank offsets,
    model fitting) would otherwise re-run the log deduplication under each
    pass. The checkpoint lands in the shared folder, so a lost executor's
    blocks are re-read rather than recomputed from the raw log. The frame
    is persisted while the checkpoint is written, because writing a
    checkpoint runs a second job that would otherwise compute it again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


#: Rows of a few numbers each up to which a table is sent to every task.
BROADCAST_ROWS = 1_000_000


def stored_and_small(df):
    """Compute ``df`` once and mark it for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    For tables with one row per group that are joined back to all values: a shuffle
    by group would send most values to a few tasks. A larger table is left to the
    planner.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
