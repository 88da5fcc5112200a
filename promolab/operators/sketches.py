"""Small mergeable summaries of order values per day, which answer for any range of dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a summary: ranks are right within about 0.15% of the orders, at up to some 50 KB per day and arm.
SKETCH_SIZE = 2048


def daily_sketches(counted: DataFrame, roster: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``date, arm, n, sketch`` of the amounts of assigned customers' counted orders."""
    return (counted.join(roster.select("customer_id", "arm"), "customer_id")
            .groupBy(F.to_date("order_ts").alias("date"), "arm")
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col("amount").cast("double"), size).alias("sketch")))


def range_percentiles(store: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]], percents: Sequence[int],
                      size: int = SKETCH_SIZE) -> DataFrame:
    """``from_date, to_date, arm, percent, n, value`` for date ranges, the later date not included.

    Reads the daily summaries alone. Values are amounts of single orders; ranges
    without orders of an arm have no rows for it.
    """
    asked = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in ranges])
    merged = (store.select("*", F.inline(F.filter(asked, lambda r: (F.col("date") >= r["from_date"]) & (F.col("date") < r["to_date"]))))
              .groupBy("from_date", "to_date", "arm")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("_sketch")))
    values = F.array(*[F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_double("_sketch", F.lit(p / 100)).alias("value"))
                       for p in percents])
    return (merged.select("from_date", "to_date", "arm", "n", F.inline(values))
            .select("from_date", "to_date", "arm", "percent", "n", "value"))
