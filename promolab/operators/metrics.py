"""Purchase metrics: frequency, growth, ticket, consumption and retention.

Two input shapes are used. A *summary* has one row per assigned customer
with ``n_pre``, ``n_post``, ``gmv_pre`` and ``gmv_post`` (from
``panel.customer_windows`` with windows named pre and post). A *period
total* has one row per period and arm (``panel.period_arm_totals``). Arm
level results are aggregations over two groups, so they cost one partial
aggregation per task and a tiny final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolab.functions import text

from promolab.functions.numeric import MONEY_SUM, count_where, growth, pp, ratio, sum_where, zero_money
from promolab.session import materialize
from promolab.sources.calendar import Period, in_period
from promolab.sources.roster import ARMS


def frequency_change(summary: DataFrame) -> DataFrame:
    """Per customer: orders_pre, orders_post, diff and change."""
    diff = F.col("n_post") - F.col("n_pre")
    change = (F.when(diff > 0, "increased").when(diff == 0, "unchanged").otherwise("decreased"))
    return summary.select("customer_id", "arm", F.col("n_pre").alias("orders_pre"),
                          F.col("n_post").alias("orders_post"), diff.alias("diff"),
                          change.alias("change"))


def frequency_increase_share(summary: DataFrame, by: Sequence[str] = ("arm",)) -> DataFrame:
    """Customers, those with more orders in post than pre, and their share."""
    return (summary.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("customers"),
                 count_where(F.col("n_post") > F.col("n_pre")).alias("increased"))
            .withColumn("share", ratio(F.col("increased"), F.col("customers"))))


def order_volume_growth(summary: DataFrame, by: Sequence[str] = ("arm",)) -> DataFrame:
    return (summary.groupBy(*by)
            .agg(F.sum("n_pre").alias("orders_pre"), F.sum("n_post").alias("orders_post"))
            .withColumn("growth", growth(F.col("orders_pre"), F.col("orders_post"))))


def gmv_growth(summary: DataFrame, by: Sequence[str] = ("arm",)) -> DataFrame:
    return (summary.groupBy(*by)
            .agg(F.sum("gmv_pre").cast(MONEY_SUM).alias("gmv_pre"), F.sum("gmv_post").cast(MONEY_SUM).alias("gmv_post"))
            .withColumn("growth", growth(F.col("gmv_pre"), F.col("gmv_post"))))


def retention_rate(summary: DataFrame, by: Sequence[str] = ("arm",)) -> DataFrame:
    """Buyers in pre, those of them buying in post too, and the rate."""
    return (summary.groupBy(*by)
            .agg(count_where(F.col("n_pre") > 0).alias("buyers_pre"),
                 count_where((F.col("n_pre") > 0) & (F.col("n_post") > 0)).alias("retained"))
            .withColumn("rate", ratio(F.col("retained"), F.col("buyers_pre"))))


def arm_totals(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group (one row when empty): the report's counts for both arms.

    Columns per arm ``a``: customers_a, increased_a, orders_pre_a,
    orders_post_a, gmv_pre_a, gmv_post_a, buyers_pre_a, retained_a.
    """
    aggs = []
    zero = F.lit(0).cast("bigint")
    for arm in ARMS:
        mine = F.col("arm") == arm
        aggs += [
            count_where(mine).alias(f"customers_{arm}"),
            count_where(mine & (F.col("n_post") > F.col("n_pre"))).alias(f"increased_{arm}"),
            sum_where(mine, F.col("n_pre"), zero).alias(f"orders_pre_{arm}"),
            sum_where(mine, F.col("n_post"), zero).alias(f"orders_post_{arm}"),
            sum_where(mine, F.col("gmv_pre"), zero_money()).alias(f"gmv_pre_{arm}"),
            sum_where(mine, F.col("gmv_post"), zero_money()).alias(f"gmv_post_{arm}"),
            count_where(mine & (F.col("n_pre") > 0)).alias(f"buyers_pre_{arm}"),
            count_where(mine & (F.col("n_pre") > 0) & (F.col("n_post") > 0)).alias(f"retained_{arm}"),
        ]
    return summary.groupBy(*by).agg(*aggs) if by else summary.agg(*aggs)


# The report's metrics in output order, with the unit of their gap.
REPORT_METRICS = (
    ("frequency_increase_share", "pp"),
    ("order_volume_growth", "pp"),
    ("gmv_growth", "pp"),
    ("average_ticket", "absolute"),
    ("retention_rate", "pp"),
)


def _report_value(metric: str, arm: str) -> F.Column:
    def c(name: str) -> F.Column:
        return F.col(f"{name}_{arm}")

    if metric == "frequency_increase_share":
        return ratio(c("increased"), c("customers"))
    if metric == "order_volume_growth":
        return growth(c("orders_pre"), c("orders_post"))
    if metric == "gmv_growth":
        return growth(c("gmv_pre"), c("gmv_post"))
    if metric == "average_ticket":
        return ratio(c("gmv_post"), c("orders_post"))
    if metric == "retention_rate":
        return ratio(c("retained"), c("buyers_pre"))
    raise ValueError(metric)


def report_rows(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Turn ``arm_totals`` into rows (by..., metric, test, control, gap, unit)."""
    rows = F.array(*[
        F.struct(F.lit(metric).alias("metric"),
                 _report_value(metric, "test").alias("test"),
                 _report_value(metric, "control").alias("control"),
                 F.lit(unit).alias("unit"))
        for metric, unit in REPORT_METRICS])
    exploded = totals.select(*by, F.inline(rows))
    diff = F.col("test") - F.col("control")
    gap = F.when(F.col("unit") == "pp", pp(diff)).otherwise(diff)
    return exploded.select(*by, "metric", "test", "control", gap.alias("gap"), "unit")


def campaign_report(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The headline report: one row per metric (and ``by`` group)."""
    return report_rows(arm_totals(summary, by), by)


def increase_share_gap(summary: DataFrame) -> DataFrame:
    """One row: test and control increase shares and the gap in pp."""
    totals = arm_totals(summary)
    test = _report_value("frequency_increase_share", "test")
    control = _report_value("frequency_increase_share", "control")
    return totals.select(test.alias("test"), control.alias("control"),
                         pp(test - control).alias("gap_pp"))


def purchase_frequency(period_totals: DataFrame) -> DataFrame:
    return period_totals.select(
        "period", "arm", "customers", "buyers", "orders",
        ratio(F.col("orders"), F.col("customers")).alias("orders_per_customer"),
        ratio(F.col("orders"), F.col("buyers")).alias("orders_per_buyer"))


def average_ticket(period_totals: DataFrame) -> DataFrame:
    return period_totals.select("period", "arm", "orders", "gmv",
                                ratio(F.col("gmv"), F.col("orders")).alias("ticket"))


def consumption_profile(period_totals: DataFrame) -> DataFrame:
    return period_totals.select(
        "period", "arm", "customers", "buyers", "gmv",
        ratio(F.col("gmv"), F.col("customers")).alias("gmv_per_customer"),
        ratio(F.col("gmv"), F.col("buyers")).alias("gmv_per_buyer"),
        ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_share"))


# Metrics of the long comparison table, in output order.
SERIES_METRICS = ("customers", "buyers", "orders", "gmv", "orders_per_customer", "average_ticket")


def comparison_series(period_totals: DataFrame) -> DataFrame:
    """Long table (period, arm, metric, value) for comparative charts."""
    values = {
        "customers": F.col("customers").cast("double"),
        "buyers": F.col("buyers").cast("double"),
        "orders": F.col("orders").cast("double"),
        "gmv": F.col("gmv").cast("double"),
        "orders_per_customer": ratio(F.col("orders"), F.col("customers")),
        "average_ticket": ratio(F.col("gmv"), F.col("orders")),
    }
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), values[m].alias("value"))
                     for m in SERIES_METRICS])
    return period_totals.select("period", "arm", F.inline(rows))


def customer_ticket(panel: DataFrame) -> DataFrame:
    """Per customer and period: n_orders, gmv and ticket (null without orders)."""
    return panel.select("customer_id", "arm", "period", "n_orders", "gmv",
                        ratio(F.col("gmv"), F.col("n_orders")).alias("ticket"))


def channel_mix_shift(counted: DataFrame, roster: DataFrame, pre: Period, post: Period) -> DataFrame:
    """Per arm and ordering channel: orders and share of the arm's orders in
    pre and post, and the change in pp.

    ``counted`` carries the current version's ``channel``; it is trimmed
    and lower-cased, 'unknown' when missing. Orders are folded per
    (customer, channel) before the roster join.
    """
    ts = F.col("order_ts")
    channel = F.coalesce(F.when(text.folded("channel") != "", text.folded("channel")), F.lit("unknown"))
    per_customer = (counted.where(in_period(ts, pre) | in_period(ts, post))
                    .groupBy("customer_id", channel.alias("channel"))
                    .agg(count_where(in_period(ts, pre)).alias("n_pre"), count_where(in_period(ts, post)).alias("n_post")))
    per_arm = (per_customer.join(roster.select("customer_id", "arm"), "customer_id", "inner")
               .groupBy("arm", "channel")
               .agg(F.sum("n_pre").alias("orders_pre"), F.sum("n_post").alias("orders_post")))
    arm = Window.partitionBy("arm")
    share_pre = ratio(F.col("orders_pre"), F.sum("orders_pre").over(arm))
    share_post = ratio(F.col("orders_post"), F.sum("orders_post").over(arm))
    return (per_arm.withColumn("share_pre", share_pre).withColumn("share_post", share_post)
            .withColumn("change_pp", pp(F.col("share_post") - F.col("share_pre"))))


def merchant_concentration(counted: DataFrame, roster: DataFrame, period: Period, top: int) -> DataFrame:
    """Per arm: the ``top`` merchants by GMV in ``period``, each with its share of
    the arm's GMV and the running share.

    Orders fold per (customer, merchant) before the roster join. The rank
    filter lets Spark keep only ``top`` rows per arm in each task before the
    shuffle (a partial window group limit), so the window never holds an
    arm's whole merchant list.
    """
    inside = counted.where(in_period(F.col("order_ts"), period))
    per_customer = inside.groupBy("customer_id", "merchant_id").agg(F.sum("amount").alias("gmv"))
    per_merchant = materialize(per_customer.join(roster.select("customer_id", "arm"), "customer_id", "inner")
                               .groupBy("arm", "merchant_id").agg(F.sum("gmv").alias("gmv")))
    arm_total = per_merchant.groupBy("arm").agg(F.sum("gmv").alias("_arm_gmv"))
    ranked = (per_merchant
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("arm").orderBy(F.col("gmv").desc(), F.col("merchant_id"))))
              .where(F.col("rank") <= top))
    running = Window.partitionBy("arm").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return (ranked.join(arm_total, "arm")
            .select("arm", F.col("rank").cast("int").alias("rank"), "merchant_id", "gmv",
                    ratio(F.col("gmv"), F.col("_arm_gmv")).alias("share"),
                    ratio(F.sum("gmv").over(running), F.col("_arm_gmv")).alias("cum_share")))


def weekly_buyer_shares(summary: DataFrame, weeks: list[tuple[str, str]]) -> DataFrame:
    """Per week: each arm's share of assigned customers with an order that week, and the gap in pp.

    ``summary`` has one row per assigned customer with an ``n_<key>`` column
    for every (key, label) in ``weeks``.
    """
    aggs = [count_where(F.col("arm") == arm).alias(f"_c_{arm}") for arm in ARMS]
    for key, _ in weeks:
        for arm in ARMS:
            aggs.append(count_where((F.col("arm") == arm) & (F.col(f"n_{key}") > 0)).alias(f"_b_{key}_{arm}"))
    totals = summary.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("week"), F.lit(label).alias("days"),
                              ratio(F.col(f"_b_{key}_test"), F.col("_c_test")).alias("buyer_share_test"),
                              ratio(F.col(f"_b_{key}_control"), F.col("_c_control")).alias("buyer_share_control"))
                     for i, (key, label) in enumerate(weeks)])
    return (totals.select(F.inline(rows))
            .withColumn("gap_pp", pp(F.col("buyer_share_test") - F.col("buyer_share_control"))))
