"""Exact quantiles without buffering a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group, so a
group that holds most of the data (an arm, a month) grows without bound.
Here an approximate quantile sketch (bounded memory, rank error at most
n / accuracy) first brackets each wanted position per group, padded by
three times that error (a group with fewer than ``accuracy`` values is
bracketed whole); one pass then counts the values below each bracket and
keeps only the values inside it (at most about max(accuracy,
6 n / accuracy) per group), and a window over those few values finds the
exact order statistics. The result is the linear interpolation at position
p * (n - 1): lo + (position - floor(position)) * (hi - lo).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolab.functions.numeric import count_where
from promolab.session import stored_and_small

ACCURACY = 10_000


def exact_quantiles(values: DataFrame, value: str, by: Sequence[str], probs: Sequence[float],
                    accuracy: int = ACCURACY, names: Sequence[str] | None = None) -> DataFrame:
    """Per group of ``by`` (non-empty): n and the exact quantile of ``value``
    at each of ``probs``, in columns ``names`` (default q0, q1, ...)."""
    if not by:
        raise ValueError("exact_quantiles needs at least one grouping column")
    by = list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    eps = 1.0 / accuracy
    lows = [max(0.0, p - 3 * eps) for p in probs]
    highs = [min(1.0, p + 3 * eps) for p in probs]
    grid = sorted(set(lows + highs + [0.0, 1.0]))
    x = F.col(value).cast("double")
    clean = values.where(x.isNotNull()).select(*by, x.alias("_v"))
    sketch = (clean.groupBy(*by)
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.percentile_approx("_v", F.array(*[F.lit(q) for q in grid]), accuracy).alias("_a")))
    small = F.col("_n") < F.lit(accuracy)
    smallest, largest = F.col("_a")[grid.index(0.0)], F.col("_a")[grid.index(1.0)]
    brackets = stored_and_small(sketch.select(*by, "_n", *[
        c for i, (lo, hi) in enumerate(zip(lows, highs)) for c in (
            F.when(small, smallest).otherwise(F.col("_a")[grid.index(lo)]).alias(f"_lo{i}"),
            F.when(small, largest).otherwise(F.col("_a")[grid.index(hi)]).alias(f"_hi{i}"))]))
    joined = clean.join(brackets, by)
    below = joined.groupBy(*by).agg(*[count_where(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}")
                                      for i in range(len(probs))])
    members = F.array(*[F.when((F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}")), F.lit(i))
                        for i in range(len(probs))])
    candidates = (joined.select(*by, "_v", F.explode(F.filter(members, lambda e: e.isNotNull())).alias("_i"))
                  .groupBy(*by, "_i", "_v").agg(F.count(F.lit(1)).alias("_c")))
    ordered = Window.partitionBy(*by, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (candidates.withColumn("_cum", F.sum("_c").over(ordered))
              .join(below.join(brackets.select(*by, "_n"), by), by))
    offset = F.element_at(F.array(*[F.col(f"_below{i}") for i in range(len(probs))]), F.col("_i") + 1)
    first = offset + F.col("_cum") - F.col("_c")
    last = offset + F.col("_cum") - 1
    prob = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)
    position = prob * (F.col("_n") - 1).cast("double")
    lo_rank, hi_rank = F.floor(position), F.ceil(position)
    picked = (ranked.withColumn("_pos", position)
              .groupBy(*by, "_i", "_n", "_pos")
              .agg(F.max(F.when((first <= lo_rank) & (lo_rank <= last), F.col("_v"))).alias("_vlo"),
                   F.max(F.when((first <= hi_rank) & (hi_rank <= last), F.col("_v"))).alias("_vhi")))
    interpolated = picked.withColumn(
        "_q", F.col("_vlo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_vhi") - F.col("_vlo")))
    return (interpolated.groupBy(*by)
            .agg(F.max("_n").alias("n"),
                 *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]))
