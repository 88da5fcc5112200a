"""How much the headline gaps move once late and corrected rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.operators import metrics, panel
from promolab.plans.context import POST, PRE, Study, open_study
from promolab.plans.headline import CAMPAIGN_REPORT_SQL
from promolab.sources import order_log
from promolab.sources.calendar import ts_literal

RESTATEMENT_CUTOFF = dt.datetime(2024, 2, 1)


def report_from_log(study: Study, log: DataFrame, pre: str, post: str) -> DataFrame:
    counted = order_log.counted_orders(log)
    summary = panel.customer_windows(counted, study.roster, {"pre": study.period(pre), "post": study.period(post)})
    return metrics.campaign_report(summary)


def report_restatement(spark: SparkSession, data_dir: str, cutoff: dt.datetime = RESTATEMENT_CUTOFF,
                       pre: str = PRE, post: str = POST) -> DataFrame:
    """Per metric: the gap from rows ingested before ``cutoff``, the gap from
    the complete log, and the change."""
    study = open_study(spark, data_dir)
    log = study.tables.purchases
    as_of = report_from_log(study, log.where(F.col("ingested_at") < ts_literal(cutoff)),
                            pre, post)
    final = report_from_log(study, log, pre, post)
    return (as_of.select("metric", F.col("gap").alias("as_of_gap"))
            .join(final.select("metric", F.col("gap").alias("final_gap")), "metric")
            .withColumn("change", F.col("final_gap") - F.col("as_of_gap")))


# Equivalent DuckDB SQL for the job above; tests compare the job with it.
_AS_OF_REPORT = CAMPAIGN_REPORT_SQL.replace(
    "FROM purchases WHERE order_id IS NOT NULL",
    "FROM purchases WHERE order_id IS NOT NULL AND ingested_at < TIMESTAMP '2024-02-01'")

REPORT_RESTATEMENT_SQL = (
    "WITH as_of AS (" + _AS_OF_REPORT + "), final AS (" + CAMPAIGN_REPORT_SQL + ")\n"
    "SELECT a.metric, a.gap AS as_of_gap, f.gap AS final_gap, f.gap - a.gap AS change\n"
    "FROM as_of a JOIN final f ON f.metric = a.metric")
