"""Tables that grow by one folder per micro-batch.

A batch writes only its own rows, into ``batch=<id>``, and reads only folders
of earlier batches. Applying a batch again, after a stop at any point, thus
replaces its own folder with the same rows, and nothing counts twice. What a
batch writes depends on its size, not on the history stored before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolab.sources.schemas import PURCHASES


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows, replacing what an earlier attempt left of them."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all batches, with their ``batch`` number."""
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def latest_versions(versions: DataFrame) -> DataFrame:
    """The version with the greatest ``ingested_at`` of each order."""
    latest = Window.partitionBy("order_id").orderBy(F.col("ingested_at").desc())
    return (versions.withColumn("_version", F.row_number().over(latest))
            .where(F.col("_version") == 1).drop("_version"))


def stream_log(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
               max_files_per_trigger: int | None = None, schema: StructType = PURCHASES) -> DataFrame:
    """A raw log (by default of orders) as a stream of new Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)
