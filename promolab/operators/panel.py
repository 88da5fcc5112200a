"""Orders tagged with periods and arms, and the customer-by-period panel.

Orders are aggregated per customer before they meet the roster, so the one
customer that places a large share of all orders is folded by the map-side
partial aggregation instead of landing in one join task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolab.functions.numeric import MONEY_SUM, count_where, sum_where, zero_money
from promolab.sources.calendar import Calendar, Period, in_calendar, in_period, period_of, spine


def label_periods(counted: DataFrame, calendar: Calendar) -> DataFrame:
    """Counted orders inside the calendar with their period and period_idx."""
    ts = F.col("order_ts")
    return (counted.where(in_calendar(ts, calendar))
            .withColumn("period", period_of(ts, calendar))
            .withColumn("period_idx", period_of(ts, calendar, "idx")))


def attach_arm(counted: DataFrame, roster: DataFrame) -> DataFrame:
    """Counted orders of validly assigned customers, with ``arm``.

    The roster has one row per customer, so each order appears at most once.
    The order side is skewed by its hottest customer; adaptive skew-join
    handling splits that partition at run time.
    """
    return counted.join(roster.select("customer_id", "arm"), "customer_id", "inner")


def customer_period_totals(counted: DataFrame, roster: DataFrame, calendar: Calendar) -> DataFrame:
    """Sparse panel: assigned customers' (period, n_orders, gmv) where n_orders > 0.

    Columns: customer_id, arm, period, period_idx, n_orders, gmv.
    """
    labelled = label_periods(counted, calendar)
    totals = (labelled.groupBy("customer_id", "period_idx")
              .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").alias("gmv")))
    names = F.create_map(*[x for p in calendar.periods for x in (F.lit(p.idx), F.lit(p.name))])
    return (totals.join(roster.select("customer_id", "arm"), "customer_id", "inner")
            .select("customer_id", "arm", names[F.col("period_idx")].alias("period"),
                    "period_idx", "n_orders", "gmv"))


def customer_panel(counted: DataFrame, roster: DataFrame, calendar: Calendar,
                   periods: Sequence[Period] | None = None) -> DataFrame:
    """Dense panel: every assigned customer in every period, zeros included.

    Columns: customer_id, arm, period, period_idx, n_orders, gmv. Extra
    roster columns pass through as segment keys.
    """
    chosen = list(periods) if periods is not None else list(calendar.periods)
    sparse = (customer_period_totals(counted, roster, calendar)
              .where(F.col("period_idx").isin([p.idx for p in chosen]))
              .select("customer_id", "period_idx", "n_orders", "gmv"))
    keys = [c for c in roster.columns if c != "customer_id"]
    dense = (roster.select("customer_id", *keys, F.explode(spine(calendar, chosen)).alias("_p"))
             .select("customer_id", *keys, F.col("_p.period").alias("period"),
                     F.col("_p.period_idx").alias("period_idx")))
    return (dense.join(sparse, ["customer_id", "period_idx"], "left")
            .select("customer_id", *keys, "period", "period_idx",
                    F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
                    F.coalesce("gmv", zero_money()).cast(MONEY_SUM).alias("gmv")))


def _window_condition(ts: Column, window: Period | Sequence[Period]) -> Column:
    periods = [window] if isinstance(window, Period) else list(window)
    condition = F.lit(False)
    for p in periods:
        condition = condition | in_period(ts, p)
    return condition


def customer_windows(counted: DataFrame, roster: DataFrame,
                     windows: Mapping[str, Period | Sequence[Period]]) -> DataFrame:
    """One row per assigned customer with orders and GMV in each named window.

    For every name ``w`` the output has ``n_w`` (bigint) and ``gmv_w``
    (decimal(28,2)), zero when the customer has no orders there. Roster
    columns pass through. Only orders inside the union of the windows are
    read past the filter, which the optimiser evaluates on the current
    versions before the per-customer aggregation.
    """
    ts = F.col("order_ts")
    conditions = {name: _window_condition(ts, w) for name, w in windows.items()}
    any_window = F.lit(False)
    for condition in conditions.values():
        any_window = any_window | condition
    aggs = []
    for name, condition in conditions.items():
        aggs.append(count_where(condition).alias(f"n_{name}"))
        aggs.append(sum_where(condition, F.col("amount")).alias(f"gmv_{name}"))
    per_customer = counted.where(any_window).groupBy("customer_id").agg(*aggs)
    joined = roster.join(per_customer, "customer_id", "left")
    filled = []
    for name in conditions:
        filled.append(F.coalesce(F.col(f"n_{name}"), F.lit(0).cast("bigint")).alias(f"n_{name}"))
        filled.append(F.coalesce(F.col(f"gmv_{name}"), zero_money()).cast(MONEY_SUM).alias(f"gmv_{name}"))
    return joined.select(*roster.columns, *filled)


def arm_sizes(roster: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assigned customers per arm (and ``by`` keys)."""
    return roster.groupBy(*by, "arm").agg(F.count(F.lit(1)).alias("customers"))


def period_arm_frame(sizes: DataFrame, calendar: Calendar,
                     periods: Sequence[Period] | None = None) -> DataFrame:
    """Every period for every arm that has customers: period, period_idx, arm, customers."""
    return (sizes.select("arm", "customers", F.explode(spine(calendar, periods)).alias("_p"))
            .select(F.col("_p.period").alias("period"), F.col("_p.period_idx").alias("period_idx"),
                    "arm", "customers"))


def buyer_totals(sparse: DataFrame, by: Sequence[str] = ("period", "arm")) -> DataFrame:
    """Buyers, orders, GMV and repeat buyers from the sparse panel."""
    return (sparse.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.sum("n_orders").alias("orders"),
                 F.sum("gmv").alias("gmv"),
                 count_where(F.col("n_orders") >= 2).alias("repeat_buyers")))


def period_arm_totals(counted: DataFrame, roster: DataFrame, calendar: Calendar) -> DataFrame:
    """Per period and arm with customers: customers, buyers, orders, gmv, repeat_buyers."""
    sparse = customer_period_totals(counted, roster, calendar)
    frame = period_arm_frame(arm_sizes(roster), calendar)
    stats = buyer_totals(sparse)
    return (frame.join(stats, ["period", "arm"], "left")
            .select("period", "period_idx", "arm", "customers",
                    F.coalesce("buyers", F.lit(0).cast("bigint")).alias("buyers"),
                    F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
                    F.coalesce("gmv", zero_money()).cast(MONEY_SUM).alias("gmv"),
                    F.coalesce("repeat_buyers", F.lit(0).cast("bigint")).alias("repeat_buyers")))


def panel_windows(stored_panel: DataFrame, windows: Mapping[str, Period | Sequence[Period]]) -> DataFrame:
    """Like ``customer_windows`` but read from a dense stored panel.

    The panel already has one row per customer and month, so each window is
    a conditional sum over the customer's rows.
    """
    aggs = []
    for name, window in windows.items():
        periods = [window] if isinstance(window, Period) else list(window)
        member = F.col("period_idx").isin([p.idx for p in periods])
        aggs.append(sum_where(member, F.col("n_orders"), F.lit(0).cast("bigint")).alias(f"n_{name}"))
        aggs.append(sum_where(member, F.col("gmv"), zero_money()).cast(MONEY_SUM).alias(f"gmv_{name}"))
    return stored_panel.groupBy("customer_id", "arm").agg(*aggs)
