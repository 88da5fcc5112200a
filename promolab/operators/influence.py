"""How much of the result is due to coupon use, and how much to single customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolab.functions.numeric import growth, ratio

METRICS = ("orders", "gmv", "increased")
NORMAL_95 = 1.959964


def effect_of_use(customers: DataFrame) -> DataFrame:
    """The effect of using a coupon on each metric: the arms' gap divided by their gap in use.

    ``customers`` holds ``arm, use`` and a column per metric. The test arm got its
    coupons by chance, so its customers differ from control only by how many use one.
    """
    def of(arm: str, value: str) -> Column:
        return F.when(F.col("arm") == arm, F.col(value).cast("double"))

    # One row with the moments of both arms.
    moments = customers.agg(*[c for arm in ("test", "control") for c in (
        F.count(of(arm, "use")).alias(f"n_{arm}"), F.avg(of(arm, "use")).alias(f"use_{arm}"), F.var_samp(of(arm, "use")).alias(f"vu_{arm}"),
        *[x for m in METRICS for x in (F.avg(of(arm, m)).alias(f"{m}_{arm}"), F.var_samp(of(arm, m)).alias(f"v_{m}_{arm}"),
                                       F.covar_samp(of(arm, m), of(arm, "use")).alias(f"c_{m}_{arm}"))])])
    enough = (F.col("n_test") >= 2) & (F.col("n_control") >= 2)
    per_metric = F.array(*[F.struct(F.lit(m).alias("metric"), F.when(enough, F.col(f"{m}_test") - F.col(f"{m}_control")).alias("outcome_gap"),
                                    *[F.col(f"{p}_{m}_{arm}").alias(f"{p}_{arm}") for p in "vc" for arm in ("test", "control")])
                           for m in METRICS])
    use_gap = F.when(enough, F.col("use_test") - F.col("use_control"))
    rows = (moments.select("n_test", "n_control", "vu_test", "vu_control", use_gap.alias("use_gap"), F.inline(per_metric))
            .withColumn("effect", ratio(F.col("outcome_gap"), F.col("use_gap"))))
    effect = F.col("effect")
    spread = [F.greatest(F.col(f"v_{arm}") - 2 * effect * F.col(f"c_{arm}") + effect * effect * F.col(f"vu_{arm}"), F.lit(0.0)) / F.col(f"n_{arm}")
              for arm in ("test", "control")]
    error = F.when(effect.isNotNull(), F.sqrt(spread[0] + spread[1]) / F.abs("use_gap"))
    return (rows.withColumn("std_error", error)
            .select("metric", "outcome_gap", "use_gap", "effect", "std_error", (effect - NORMAL_95 * F.col("std_error")).alias("lower"),
                    (effect + NORMAL_95 * F.col("std_error")).alias("upper")))


def gaps_without_each(summary: DataFrame) -> DataFrame:
    """Per customer: the arms' growth gaps in orders and GMV, with and without that customer.

    ``summary`` holds ``customer_id, arm`` and ``n_pre, n_post, gmv_pre, gmv_post``.
    Totals are exact, so taking one customer out of them is as good as a new sum.
    """
    measures = {"order": "n", "gmv": "gmv"}
    # One row.
    totals = summary.agg(*[F.sum(F.when(F.col("arm") == arm, F.col(f"{m}_{month}"))).alias(f"_{m}_{month}_{arm}")
                           for m in measures.values() for month in ("pre", "post") for arm in ("test", "control")]).first()

    def gap(measure: str, without: bool) -> Column:
        def total(month: str, arm: str) -> Column:
            every = F.lit(totals[f"_{measure}_{month}_{arm}"])
            return every - F.when(F.col("arm") == arm, F.col(f"{measure}_{month}")).otherwise(0) if without else every
        test, control = (growth(total("pre", arm), total("post", arm)) for arm in ("test", "control"))
        return (test - control) * 100

    return summary.select(
        "customer_id", "arm", *[c for name, m in measures.items() for c in (
            gap(m, False).alias(f"{name}_gap_pp"), gap(m, True).alias(f"{name}_gap_without_pp"))])
