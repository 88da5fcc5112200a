"""Run the whole campaign study in one command and write every output.

  python -m promolab.plans.study --data DIR --out DIR [--pre 2023-12] [--post 2024-01] [--previous 2023-11]

Inputs are validated before anything is written; a missing input table
or column exits with status 2. Outputs are written with overwrite, so a
rerun replaces them. The clean order table and the roster are written
first and every later output reads them, so the raw log is deduplicated
once per run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.operators import compare, lifecycle, metrics
from promolab.operators import panel as panel_ops
from promolab.plans.context import POST, PRE, PREVIOUS
from promolab.plans.ingest import write_clean_orders, write_panel, write_roster
from promolab.session import build_session, new_work_dir
from promolab.sources import schemas
from promolab.sources.calendar import load_calendar
from promolab.sources.tables import read_table, table_path
from promolab.streaming.order_state import path_exists

STUDY_INPUTS = ("purchases", "assignments", "shoppers", "study_periods")


class StudyInputError(ValueError):
    """An input table is missing or lacks a required column."""


def validate_inputs(spark: SparkSession, data_dir: str) -> None:
    for name in STUDY_INPUTS:
        path = table_path(data_dir, name)
        if not path_exists(spark, path):
            raise StudyInputError(f"missing input table {name} at {path}")
        present = set(spark.read.parquet(path).columns)
        missing = [f.name for f in schemas.BY_NAME[name].fields if f.name not in present]
        if missing:
            raise StudyInputError(f"input table {name} lacks columns {missing}")


def run_campaign_study(spark: SparkSession, data_dir: str, out_dir: str | None = None, pre: str = PRE,
                       post: str = POST, previous: str = PREVIOUS) -> DataFrame:
    """Write clean_orders, roster, panel, report, lifecycle_breakdown and
    baseline_balance below ``out_dir`` (a fresh folder under the shared
    folder when not given); return (output, rows) per output."""
    validate_inputs(spark, data_dir)
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "campaign_study")
    calendar = load_calendar(read_table(spark, data_dir, "study_periods"))
    for name in (pre, post, previous):
        calendar[name]
    lifecycle.lifecycle_windows(calendar, previous, pre)
    purchases = read_table(spark, data_dir, "purchases")
    clean = write_clean_orders(spark, purchases, calendar, f"{out}/clean_orders_run")
    roster_table = write_roster(spark, read_table(spark, data_dir, "assignments"),
                                read_table(spark, data_dir, "shoppers"), f"{out}/roster_run")
    arms = roster_table.select("customer_id", "arm")
    counted = clean.where(F.col("status") == "delivered").select("order_id", "customer_id", "order_ts", "amount")
    stored_panel = write_panel(spark, panel_ops.customer_panel(counted, arms, calendar), f"{out}/panel")

    windows = lifecycle.lifecycle_windows(calendar, previous, pre)
    windows["post"] = calendar[post]
    summary = panel_ops.panel_windows(stored_panel, windows)
    summary = lifecycle.with_lifecycle(summary).withColumnRenamed("n_current", "n_pre") \
        .withColumnRenamed("gmv_current", "gmv_pre")
    outputs = {
        "report": metrics.campaign_report(summary),
        "lifecycle_breakdown": lifecycle.lifecycle_breakdown(summary),
        "baseline_balance": compare.baseline_balance(
            summary.select("arm", F.col("n_pre").alias("n_orders"), F.col("gmv_pre").alias("gmv")),
            ["n_orders", "gmv"]),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    written = {
        "clean_orders": f"{out}/clean_orders_run/clean_orders",
        "roster": f"{out}/roster_run/roster",
        "panel": f"{out}/panel",
        **{name: f"{out}/{name}" for name in outputs},
    }
    rows = [(name, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "output string, rows bigint")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with the input Parquet tables")
    parser.add_argument("--out", required=True, help="folder that receives every output")
    parser.add_argument("--pre", default=PRE)
    parser.add_argument("--post", default=POST)
    parser.add_argument("--previous", default=PREVIOUS)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("promolab-study", args.master)
    try:
        report = run_campaign_study(spark, args.data, args.out, args.pre, args.post, args.previous)
    except StudyInputError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    for row in report.collect():
        print(f"{row.output}\t{row.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
