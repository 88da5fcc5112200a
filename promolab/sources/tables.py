"""Read the study tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read.schema(schemas.BY_NAME[name]).format(fmt)
    return reader.load(table_path(data_dir, name))


@dataclass(frozen=True)
class StudyTables:
    """Lazily read input tables of one study."""

    purchases: DataFrame
    assignments: DataFrame
    coupon_sends: DataFrame
    shoppers: DataFrame
    study_periods: DataFrame


def read_study(spark: SparkSession, data_dir: str) -> StudyTables:
    return StudyTables(**{f.name: read_table(spark, data_dir, f.name) for f in fields(StudyTables)})


def load_table(spark: SparkSession, source: str, name: str, columns: dict[str, str] | None = None,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read a table of any Spark format into the declared schema of ``name``.

    ``columns`` maps our column names to the source's; columns the source
    lacks become typed nulls, and every column is cast to its declared type.
    Use it for order logs or rosters exported by other systems (CSV, JSON,
    ORC, a catalog table through ``fmt="table"``).
    """
    mapping = columns or {}
    reader_options = {"header": "true"} if fmt == "csv" else {}
    reader_options.update(options or {})
    raw = (spark.table(source) if fmt == "table"
           else spark.read.format(fmt).options(**reader_options).load(source))
    present = set(raw.columns)
    absent = sorted({c for c in mapping.values() if c not in present}
                    | {c for c in schemas.REQUIRED.get(name, ()) if mapping.get(c, c) not in present})
    if absent:
        raise ValueError(f"{source} lacks columns {absent} of table {name}")
    selected = []
    for field in schemas.BY_NAME[name].fields:
        src = mapping.get(field.name, field.name)
        value = F.col(src) if src in present else F.lit(None)
        selected.append(value.cast(field.dataType).alias(field.name))
    return raw.select(*selected)


def load_orders(spark: SparkSession, source: str, columns: dict[str, str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read an order change log into the purchases schema."""
    return load_table(spark, source, "purchases", columns, fmt)


def load_assignments(spark: SparkSession, source: str, columns: dict[str, str] | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Read a campaign roster into the assignments schema (labels are mapped
    to arms by ``roster.assigned_customers``)."""
    return load_table(spark, source, "assignments", columns, fmt)
