"""Plan the next test: placebo gaps, detectable effects and a balanced roster."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.functions.balancing import balance
from promolab.functions.numeric import count_where, growth, pp, ratio
from promolab.operators.ordered import number_in_order
from promolab.session import materialize
from promolab.sources.calendar import Calendar, spine

ship_with_tasks(__name__)

#: Normal quantiles for 5 % two-sided significance and 80 % power, added.
DETECTION = 2.801585
#: Coupon types and values the next campaign tries.
VARIANTS = (("percent", 10), ("percent", 20), ("fixed", 10), ("fixed", 20))


def monthly_gaps(sparse: DataFrame, sizes: DataFrame, calendar: Calendar, post: str) -> DataFrame:
    """Per metric and two consecutive months up to ``post``: the gap between the arms in pp.

    ``sparse`` holds customers' months with orders, ``sizes`` the customers per
    arm. Output: metric, period, gap.
    """
    months = [p for p in calendar.periods if p.start <= calendar[post].start]
    following = F.create_map(*[F.lit(x) for a, b in zip(months, months[1:]) for x in (b.idx, a.idx)])
    before = Window.partitionBy("customer_id").orderBy("period_idx")
    had = F.when(F.lag("period_idx").over(before) == following[F.col("period_idx")], F.lag("n_orders").over(before))
    totals = (sparse.where(F.col("period_idx").isin([p.idx for p in months]))
              .withColumn("_more", F.col("n_orders") > F.coalesce(had, F.lit(0)))
              .groupBy("period", "arm").agg(count_where(F.col("_more")).alias("more"), F.sum("n_orders").alias("orders"),
                                            F.sum("gmv").alias("gmv")))
    full = (sizes.select("arm", "customers", F.explode(spine(calendar, months)).alias("_p"))
            .select("arm", "customers", "_p.period", "_p.period_idx").join(totals, ["period", "arm"], "left")
            .fillna(0, ["more", "orders", "gmv"]))
    previous = Window.partitionBy("arm").orderBy("period_idx")
    changes = full.select(
        "period", "period_idx", "arm", ratio(F.col("more"), F.col("customers")).alias("frequency_increase_share"),
        *[growth(F.lag(c).over(previous), F.col(c)).alias(name)
          for c, name in (("orders", "order_volume_growth"), ("gmv", "gmv_growth"))])
    metrics = ["frequency_increase_share", "order_volume_growth", "gmv_growth"]
    gaps = (changes.where(F.col("period_idx") != months[0].idx).groupBy("period").agg(*[
        pp(F.max(F.when(F.col("arm") == "test", F.col(m))) - F.max(F.when(F.col("arm") == "control", F.col(m)))).alias(m)
        for m in metrics]))
    return gaps.select("period", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("gap")) for m in metrics])))


def placebo_test(gaps: DataFrame, post: str) -> DataFrame:
    """Per metric: the campaign month's gap against those of earlier months."""
    earlier = F.when(F.col("period") != post, F.col("gap"))
    campaign = F.max(F.when(F.col("period") == post, F.col("gap"))).over(Window.partitionBy("metric"))
    return (gaps.withColumn("_campaign", campaign).groupBy("metric")
            .agg(F.max("_campaign").alias("campaign_gap_pp"), F.count(earlier).alias("placebo_pairs"),
                 F.avg(earlier).alias("placebo_mean_pp"), F.min(earlier).alias("placebo_min_pp"),
                 F.max(earlier).alias("placebo_max_pp"),
                 count_where(F.abs(earlier) >= F.abs("_campaign")).alias("as_large"))
            .withColumn("as_large", F.when(F.col("campaign_gap_pp").isNotNull(), F.col("as_large")))
            .withColumn("p_value", (F.col("as_large") + 1) / (F.col("placebo_pairs") + 1)))


def detectable_effects(summary: DataFrame, months: Sequence[int]) -> DataFrame:
    """Per metric and test length: the smallest lift found, and customers needed for 1 %.

    ``summary`` has ``n_<k>`` and ``gmv_<k>`` of each assigned customer over k months.
    """
    values = {(metric, k): value.cast("double") for k in months for metric, value in (
        ("orders", F.col(f"n_{k}")), ("gmv", F.col(f"gmv_{k}")), ("buyer", F.col(f"n_{k}") > 0))}
    stats = summary.agg(
        F.count(F.lit(1)).alias("customers"), count_where(F.col("arm") == "test").alias("_test"),
        count_where(F.col("arm") == "control").alias("_control"),
        *[f(v).alias(f"{name}_{m}_{k}") for (m, k), v in values.items() for f, name in ((F.avg, "mean"), (F.stddev_samp, "sd"))])
    rows = stats.select("customers", "_test", "_control", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(k).alias("months"), F.col(f"mean_{m}_{k}").alias("mean"),
                 F.col(f"sd_{m}_{k}").alias("sd")) for m, k in values])))
    spread = F.when(F.col("mean") > 0, F.lit(DETECTION) * F.col("sd") / F.col("mean"))
    sizes = F.try_divide(F.lit(1.0), F.col("_test")) + F.try_divide(F.lit(1.0), F.col("_control"))
    return rows.select("metric", "months", "customers", "mean", "sd", (spread * F.sqrt(sizes)).alias("detectable_lift"),
                       (2 * F.pow(spread / 0.01, 2)).alias("needed_per_arm"))


def paired_roster(customers: DataFrame, seed: int) -> DataFrame:
    """Split customers of like history by chance, and spread coupons over each tier's test customers.

    ``customers`` has customer_id, tier, orders_before and gmv_before. Neighbours in GMV
    order among equals in tier and orders form a pair; one of them is tested.
    """
    keys = ["tier", "orders_before"]
    lined_up = number_in_order(customers, *keys, "gmv_before", "customer_id").drop("total")
    groups = lined_up.groupBy(*keys).agg(F.min("position").alias("_start"), F.max("position").alias("_end"))
    second = (F.col("position") - F.col("_start")) % 2
    number = F.col("position") - second
    coin = F.pmod(F.xxhash64(F.lit(seed), F.lit("arm"), number), F.lit(2))
    split = (lined_up.join(groups, keys)
             .withColumn("arm", F.when(coin == second, "test").otherwise("control"))
             .withColumn("pair", F.when(number < F.col("_end"), number)))
    shuffled = number_in_order(split.where("arm = 'test'").select(
        "customer_id", "tier", F.xxhash64(F.lit(seed), F.lit("coupon"), "customer_id").alias("_draw")),
        "tier", "_draw", "customer_id")
    offers = F.array(*[F.struct(F.lit(kind).alias("type"), F.lit(value).cast("decimal(18,2)").alias("value"))
                       for kind, value in VARIANTS])
    coupons = shuffled.select("customer_id", offers[(F.col("position") % len(VARIANTS)).cast("int")].alias("_offer"))
    return split.join(coupons, "customer_id", "left").select(
        "customer_id", *keys, "gmv_before", F.col("pair").cast("bigint").alias("pair"), "arm",
        F.col("_offer.type").alias("coupon_type"), F.col("_offer.value").alias("coupon_value"))


#: Groups that one task splits; each takes some 50 microseconds.
GROUPS_PER_TASK = 20_000


def split_groups(groups: DataFrame, measures: Sequence[str], seed: int) -> DataFrame:
    """``group_id, arm``: every group's arm, by chance, with like totals of all ``measures`` in both arms.

    Each total differs between the arms by at most ``len(measures)`` times its largest
    group. Groups are split in shares by a hash of their number; the few that a share
    leaves undecided are settled together, so the result depends on ``seed`` and the
    groups alone, not on their order or the cluster.
    """
    def settle(decide_all: bool):
        def settled(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["_order", "group_id"], ignore_index=True)
            rng = np.random.default_rng([seed, int(rows["_share"].iloc[0])])
            return rows.assign(leaning=balance(rows[list(measures)].to_numpy(float), rows["leaning"].to_numpy(), rng, decide_all))
        return settled

    numbered = groups.select("group_id", *[F.col(m).cast("double").alias(m) for m in measures], F.lit(0.0).alias("leaning"),
                             F.xxhash64(F.lit(seed), "group_id").alias("_order"))
    shares = 1 + groups.count() // GROUPS_PER_TASK
    numbered = numbered.withColumn("_share", F.pmod("_order", F.lit(shares)))
    first = materialize(numbered.groupBy("_share").applyInPandas(settle(False), numbered.schema))
    # At most one undecided group per measure and share.
    rest = (first.where(F.abs("leaning") < 1).withColumn("_share", F.lit(shares).cast("bigint"))
            .groupBy("_share").applyInPandas(settle(True), numbered.schema))
    return (first.where(F.abs("leaning") == 1).unionByName(rest)
            .select("group_id", F.when(F.col("leaning") > 0, "test").otherwise("control").alias("arm")))
