"""Distribution summaries: histograms, boxplots, outliers, deciles and the KS gap.

All of them start from per-customer values (one row per customer and
month), so the heavy per-order work is already folded away. Boxplot fences
are one row per group; they are broadcast after a check of their number, and
a caller grouping by something very large gets a shuffle join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions.numeric import count_where, ratio
from promolab.operators.ordered import running_counts
from promolab.operators.quantiles import exact_quantiles
from promolab.session import stored_and_small

WHISKER = 1.5
APPROX_ACCURACY = 10_000


def customer_tickets(sparse: DataFrame) -> DataFrame:
    """customer_id, arm, period, ticket for customers with orders in the month."""
    return sparse.select("customer_id", "arm", "period", "period_idx",
                         ratio(F.col("gmv"), F.col("n_orders")).alias("ticket"))


def quartiles(values: DataFrame, value: str, by: Sequence[str], exact: bool = True,
              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group: n, q1, median, q3 (linear interpolation when exact)."""
    if exact:
        return exact_quantiles(values, value, by, [0.25, 0.5, 0.75], names=["q1", "median", "q3"]) \
            .select(*by, "n", "q1", "median", "q3")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile_approx(F.col(value), probs, accuracy)
    return (values.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def with_fences(stats: DataFrame, whisker: float = WHISKER) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return (stats.withColumn("lower_fence", F.col("q1") - F.lit(whisker) * iqr)
            .withColumn("upper_fence", F.col("q3") + F.lit(whisker) * iqr))


def boxplot_stats(values: DataFrame, value: str, by: Sequence[str], whisker: float = WHISKER,
                  exact: bool = True, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Count, quartiles, fences, whisker ends and outlier count per group."""
    fences = stored_and_small(with_fences(quartiles(values, value, by, exact, accuracy), whisker))
    x = F.col(value)
    inside = (x >= F.col("lower_fence")) & (x <= F.col("upper_fence"))
    ends = (values.where(x.isNotNull())
            .join(fences.select(*by, "lower_fence", "upper_fence"), list(by))
            .groupBy(*by)
            .agg(F.min(F.when(inside, x)).alias("lower_whisker"),
                 F.max(F.when(inside, x)).alias("upper_whisker"),
                 count_where(~inside).alias("n_outliers")))
    return fences.join(ends, list(by))


def boxplot_outliers(values: DataFrame, value: str, by: Sequence[str], whisker: float = WHISKER,
                     exact: bool = True) -> DataFrame:
    """Rows whose value lies strictly outside their group's fences, with ``side``."""
    fences = stored_and_small(with_fences(quartiles(values, value, by, exact), whisker))
    x = F.col(value)
    side = F.when(x < F.col("lower_fence"), "low").when(x > F.col("upper_fence"), "high")
    return (values.where(x.isNotNull())
            .join(fences.select(*by, "lower_fence", "upper_fence"), list(by))
            .withColumn("side", side).where(F.col("side").isNotNull())
            .drop("lower_fence", "upper_fence"))


def histogram(values: DataFrame, value: str, bin_width: float, partitions: int = 64) -> DataFrame:
    """Per arm and bin used by either arm: customers, share and cumulative share.

    Each bin's counts for both arms are one conditional aggregation; the
    cumulative counts run over the bins in order through range partitions
    (``ordered.running_counts``), so no task holds every bin; each bin then
    fans out into one row per arm with customers, so a bin used by one arm
    gets a zero row for the other without a join.
    """
    binned = values.where(F.col(value).isNotNull()) \
        .withColumn("bin", F.floor(F.col(value) / F.lit(float(bin_width))).cast("bigint"))
    per_bin = binned.groupBy("bin").agg(count_where(F.col("arm") == "test").alias("test"),
                                        count_where(F.col("arm") == "control").alias("control"))
    run = running_counts(per_bin, "bin", ["test", "control"], partitions)
    rows = F.array(*[F.struct(F.lit(arm).alias("arm"), F.col(arm).alias("customers"),
                              F.col(f"run_{arm}").alias("_run"), F.col(f"total_{arm}").alias("_total"))
                     for arm in ("test", "control")])
    return (run.select("bin", F.inline(rows)).where(F.col("_total") > 0)
            .select("arm", "bin", "customers",
                    ratio(F.col("customers"), F.col("_total")).alias("share"),
                    ratio(F.col("_run"), F.col("_total")).alias("cum_share")))


def approx_deciles(values: DataFrame, value: str, by: Sequence[str],
                   accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group: n and approximate deciles d = 1..9."""
    probs = F.array(*[F.lit(d / 10.0) for d in range(1, 10)])
    stats = (values.where(F.col(value).isNotNull()).groupBy(*by)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx(F.col(value), probs, accuracy).alias("_d")))
    return stats.select(*by, "n", F.posexplode("_d").alias("_pos", "value")) \
        .select(*by, (F.col("_pos") + 1).cast("int").alias("d"), "n", "value")


def ks_statistic(values: DataFrame, value: str, partitions: int = 64) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov D between the test and control values.

    The empirical CDFs are running counts over the distinct values in
    order (``ordered.running_counts``), never one global window.
    """
    counts = (values.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v"))
              .agg(count_where(F.col("arm") == "test").alias("ct"),
                   count_where(F.col("arm") == "control").alias("cc")))
    cdf = running_counts(counts, "v", ["ct", "cc"], partitions)
    gap = F.abs(ratio(F.col("run_ct"), F.col("total_ct")) - ratio(F.col("run_cc"), F.col("total_cc")))
    out = cdf.agg(F.coalesce(F.max("total_ct"), F.lit(0)).cast("bigint").alias("n_test"),
                  F.coalesce(F.max("total_cc"), F.lit(0)).cast("bigint").alias("n_control"),
                  F.max(gap).alias("_d"))
    return out.select("n_test", "n_control",
                      F.when((F.col("n_test") > 0) & (F.col("n_control") > 0), F.col("_d")).alias("ks_d"))
