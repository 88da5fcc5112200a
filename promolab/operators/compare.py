"""Comparisons of the two arms: baseline balance and side-by-side gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions.numeric import count_where, pp

SMD_THRESHOLD = 0.1


def baseline_balance(customers: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Per covariate: arm means, sample variances and standardised mean difference.

    smd = (mean_test - mean_control) / sqrt((var_test + var_control) / 2),
    null when the denominator is 0 or an arm has fewer than two customers;
    ``imbalanced`` flags |smd| > 0.1. One global aggregation computes every
    covariate for both arms.
    """
    aggs = [count_where(F.col("arm") == "test").alias("_n_test"),
            count_where(F.col("arm") == "control").alias("_n_control")]
    for cov in covariates:
        x = F.col(cov).cast("double")
        for arm in ("test", "control"):
            value = F.when(F.col("arm") == arm, x)
            aggs += [F.avg(value).alias(f"{cov}__mean_{arm}"), F.var_samp(value).alias(f"{cov}__var_{arm}")]
    stats = customers.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(cov).alias("covariate"),
                              F.col(f"{cov}__mean_test").alias("mean_test"),
                              F.col(f"{cov}__mean_control").alias("mean_control"),
                              F.col(f"{cov}__var_test").alias("var_test"),
                              F.col(f"{cov}__var_control").alias("var_control"))
                     for cov in covariates])
    long = stats.select("_n_test", "_n_control", F.inline(rows))
    denominator = F.sqrt((F.col("var_test") + F.col("var_control")) / 2.0)
    usable = (F.col("_n_test") >= 2) & (F.col("_n_control") >= 2) & (denominator > 0)
    smd = F.when(usable, (F.col("mean_test") - F.col("mean_control")) / denominator)
    return (long.withColumn("smd", smd)
            .select("covariate", "mean_test", "mean_control", "var_test", "var_control", "smd",
                    (F.abs(F.col("smd")) > SMD_THRESHOLD).alias("imbalanced")))


def arm_gap(df: DataFrame, metric: str, keys: Sequence[str] = (), unit: str = "pp") -> DataFrame:
    """Put the arms' values of ``metric`` side by side with their difference.

    ``df`` has one row per (keys, arm). Output: keys, test, control, gap
    (×100 when ``unit`` is 'pp'), null when an arm is missing.
    """
    value = F.col(metric).cast("double")
    sides = df.groupBy(*keys).agg(F.max(F.when(F.col("arm") == "test", value)).alias("test"),
                                  F.max(F.when(F.col("arm") == "control", value)).alias("control"))
    diff = F.col("test") - F.col("control")
    return sides.withColumn("gap", pp(diff) if unit == "pp" else diff)
