"""Physical-plan checks: pruning, no cartesian products, one log shuffle."""

import re

import pytest

from promolab.operators.distributions import boxplot_outliers, boxplot_stats
from promolab.plans import distributions, headline, longitudinal, segments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [headline.purchase_frequency, headline.frequency_change,
                                 segments.lifecycle_breakdown, segments.campaign_report_by_city,
                                 longitudinal.inter_order_gap_stats, distributions.ticket_distribution,
                                 longitudinal.seasonality_index])
def test_no_cartesian_products(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_log_scan_prunes_columns(spark, data_root):
    plan = _plan(headline.frequency_change(spark, f"{data_root}/sf0.001"))
    scans = [re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
             for line in plan.splitlines() if "FileScan parquet" in line and "purchases.parquet" in line]
    assert scans
    for columns in scans:
        names = {c.split("#")[0] for c in columns.split(",")}
        assert names == {"order_id", "customer_id", "order_ts", "amount", "status", "ingested_at"}


def test_report_shuffles_the_log_once(spark, data_root):
    df = headline.frequency_change(spark, f"{data_root}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"Exchange hashpartitioning\(order_id#\d+L", final))) == 1


def test_boxplot_fences_are_broadcast(spark):
    values = spark.range(2000).selectExpr("id % 2 AS arm", "CAST(id AS double) AS ticket")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (boxplot_stats, boxplot_outliers):
            plan = _plan(job(values, "ticket", ["arm"]))
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
