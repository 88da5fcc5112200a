"""Statistical tests and effect decompositions of the arm comparison.

Every test reduces the customers to a few sufficient statistics with one
aggregation; the distribution tails are then evaluated on that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolab.functions import stats as st
from promolab.functions.numeric import count_where, ratio

PERMUTATIONS = 20_000
BOOTSTRAP_RESAMPLES = 20_000
SEED = 20240101


def increase_share_ztest(totals: DataFrame) -> DataFrame:
    """Two-proportion z-test on ``metrics.arm_totals`` (one row)."""
    nt, nc = F.col("customers_test"), F.col("customers_control")
    xt, xc = F.col("increased_test"), F.col("increased_control")
    share_t, share_c = ratio(xt, nt), ratio(xc, nc)
    pooled = ratio(xt + xc, nt + nc)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), nt.cast("double"))
                                                 + F.try_divide(F.lit(1.0), nc.cast("double"))))
    usable = (nt > 0) & (nc > 0) & (se > 0)
    z = F.when(usable, (share_t - share_c) / se)
    return (totals.select(nt.alias("n_test"), nc.alias("n_control"), share_t.alias("share_test"),
                          share_c.alias("share_control"), z.alias("z"))
            .withColumn("p_value", st.normal_two_sided_udf(F.col("z"))))


def welch_test(values: DataFrame, value: str) -> DataFrame:
    """Welch t-test of the mean of ``value`` between test and control."""
    x = F.col(value).cast("double")
    aggs = []
    for arm in ("test", "control"):
        v = F.when(F.col("arm") == arm, x)
        aggs += [count_where(F.col("arm") == arm).alias(f"n_{arm}"), F.avg(v).alias(f"mean_{arm}"),
                 F.var_samp(v).alias(f"var_{arm}")]
    s = values.agg(*aggs)
    at = F.col("var_test") / F.col("n_test")
    ac = F.col("var_control") / F.col("n_control")
    denom = F.sqrt(at + ac)
    usable = (F.col("n_test") >= 2) & (F.col("n_control") >= 2) & (denom > 0)
    t = F.when(usable, (F.col("mean_test") - F.col("mean_control")) / denom)
    dof = F.when(usable, (at + ac) ** 2 / (at ** 2 / (F.col("n_test") - 1) + ac ** 2 / (F.col("n_control") - 1)))
    return (s.select("n_test", "n_control", "mean_test", "mean_control", t.alias("t"), dof.alias("df"))
            .withColumn("p_value", st.student_t_two_sided_udf(F.col("t"), F.col("df"))))


def difference_in_differences(totals: DataFrame) -> DataFrame:
    """Per metric (orders, gmv): per-customer means by arm and month, and the DiD."""
    def mean(metric: str, month: str, arm: str) -> F.Column:
        return ratio(F.col(f"{metric}_{month}_{arm}"), F.col(f"customers_{arm}"))

    rows = []
    for label, metric in (("orders", "orders"), ("gmv", "gmv")):
        rows.append(F.struct(F.lit(label).alias("metric"),
                             mean(metric, "pre", "test").alias("test_pre"),
                             mean(metric, "post", "test").alias("test_post"),
                             mean(metric, "pre", "control").alias("control_pre"),
                             mean(metric, "post", "control").alias("control_post")))
    long = totals.select(F.inline(F.array(*rows)))
    did = (F.col("test_post") - F.col("test_pre")) - (F.col("control_post") - F.col("control_pre"))
    return long.withColumn("did", did)


def gmv_growth_decomposition(summary: DataFrame) -> DataFrame:
    """Per arm: GMV ratio post/pre split into buyers, frequency and ticket ratios."""
    per_arm = (summary.groupBy("arm")
               .agg(count_where(F.col("n_pre") > 0).alias("bp"), count_where(F.col("n_post") > 0).alias("bq"),
                    F.sum("n_pre").alias("op"), F.sum("n_post").alias("oq"),
                    F.sum("gmv_pre").alias("gp"), F.sum("gmv_post").alias("gq")))
    c = F.col
    return per_arm.select(
        "arm",
        ratio(c("bq"), c("bp")).alias("buyers_ratio"),
        F.try_divide(ratio(c("oq"), c("bq")), ratio(c("op"), c("bp"))).alias("frequency_ratio"),
        F.try_divide(ratio(c("gq"), c("oq")), ratio(c("gp"), c("op"))).alias("ticket_ratio"),
        ratio(c("gq"), c("gp")).alias("gmv_ratio"))


def order_bucket(n: F.Column) -> F.Column:
    return F.when(n >= 3, "3+").otherwise(n.cast("string"))


def frequency_transition_matrix(summary: DataFrame) -> DataFrame:
    """Per arm: customers moving between pre and post order-count buckets."""
    cells = (summary.groupBy("arm", order_bucket(F.col("n_pre")).alias("pre_bucket"),
                             order_bucket(F.col("n_post")).alias("post_bucket"))
             .agg(F.count(F.lit(1)).alias("customers")))
    return cells.withColumn("share", ratio(F.col("customers"),
                                           F.sum("customers").over(Window.partitionBy("arm"))))


def permutation_test(totals: DataFrame) -> DataFrame:
    """Permutation p-value of the increase-share gap (random relabellings)."""
    nt, nc = F.col("customers_test"), F.col("customers_control")
    gap = ratio(F.col("increased_test"), nt) - ratio(F.col("increased_control"), nc)
    return totals.select(
        gap.alias("observed_gap"),
        st.permutation_p_udf(nt, nc, F.col("increased_test") + F.col("increased_control"), gap,
                             F.lit(PERMUTATIONS), F.lit(SEED)).alias("p_value"),
        F.lit(PERMUTATIONS).cast("bigint").alias("n_permutations"))


def bootstrap_gap_interval(totals: DataFrame, level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of the increase-share gap in pp."""
    nt, nc = F.col("customers_test"), F.col("customers_control")
    gap = ratio(F.col("increased_test"), nt) - ratio(F.col("increased_control"), nc)
    interval = st.bootstrap_interval_udf(nt, F.col("increased_test"), nc, F.col("increased_control"),
                                         F.lit(level), F.lit(BOOTSTRAP_RESAMPLES), F.lit(SEED))
    return totals.select(
        (gap * 100.0).alias("observed_gap_pp"), (interval[0] * 100.0).alias("ci_low_pp"),
        (interval[1] * 100.0).alias("ci_high_pp"), F.lit(level).alias("level"),
        F.lit(BOOTSTRAP_RESAMPLES).cast("bigint").alias("n_resamples"))
