"""Compare the test arm with a weighted mix of control cities.

The split put livelier customers into the test arm, so the whole control arm is no
fair yardstick. A mix of cities whose control customers moved like the test arm in
every month before the campaign is a better one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.functions.numeric import ratio
from promolab.functions.simplex import mixing_weights
from promolab.operators.panel import customer_period_totals
from promolab.sources.calendar import Calendar, Period, spine

ship_with_tasks(__name__)


def monthly_series(counted: DataFrame, roster: DataFrame, calendar: Calendar) -> DataFrame:
    """``arm, city, customers, series``: orders per customer in every month, per control city and for the test arm.

    ``roster`` holds ``customer_id, arm, city``. The test arm is one row without a
    city. Customers without orders count.
    """
    group = F.struct("arm", F.when(F.col("arm") == "control", F.col("city")).alias("city"))
    grouped = roster.select("customer_id", group.alias("arm"))
    sizes = grouped.groupBy("arm").agg(F.count(F.lit(1)).alias("customers"))
    orders = (customer_period_totals(counted, grouped, calendar).groupBy("arm", "period_idx")
              .agg(F.sum("n_orders").alias("orders")))
    months = sizes.select("arm", "customers", F.explode(spine(calendar)).alias("_p")).select("arm", "customers", "_p.period_idx")
    # At most one entry per calendar month and group.
    return (months.join(orders, ["arm", "period_idx"], "left")
            .withColumn("value", ratio(F.coalesce("orders", F.lit(0)), F.col("customers")))
            .groupBy("arm", "customers").agg(F.array_sort(F.collect_list(F.struct("period_idx", "value"))).alias("_s"))
            .select("arm.arm", "arm.city", "customers", F.col("_s.value").alias("series")))


def city_weights(series: DataFrame, months_before: int) -> DataFrame:
    """``city, customers, weight`` of every control city, from the first ``months_before`` months.

    One task weighs all cities together; it holds one short series per city.
    Without test or control customers there are no rows.
    """
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = pd.concat([pd.DataFrame(columns=["arm", "city", "customers", "series"]), *batches])
        test, cities = groups[groups["arm"] == "test"], groups[groups["arm"] == "control"].sort_values("city")
        if len(test) and len(cities):
            weights = mixing_weights(np.array(cities["series"].tolist(), float).T[:months_before],
                                     np.array(test["series"].iloc[0], float)[:months_before])
            yield cities[["city", "customers"]].assign(weight=weights)

    return series.repartition(1).mapInPandas(weigh, "city string, customers bigint, weight double")


def synthetic_control(series: DataFrame, weights: DataFrame, calendar: Calendar, post: Period) -> DataFrame:
    """``period, test, synthetic, gap, campaign`` for every month of the calendar."""
    def monthly(rows: DataFrame, value: str) -> DataFrame:
        return rows.select("*", F.posexplode("series").alias("_month", value)).drop("series")

    test = monthly(series.where("arm = 'test'").select("series"), "test")
    mixed = (monthly(series.where("arm = 'control'").join(weights.select("city", "weight"), "city").select("weight", "series"), "_v")
             .groupBy("_month").agg(F.sum(F.col("weight") * F.col("_v")).alias("synthetic")))
    names = F.array(*[F.lit(p.name) for p in calendar.periods])
    return (test.join(mixed, "_month")
            .select(names[F.col("_month")].alias("period"), "test", "synthetic", (F.col("test") - F.col("synthetic")).alias("gap"),
                    (F.col("_month") >= calendar.periods.index(post)).alias("campaign")))
