"""Ratio and gap expressions with the null rules the study uses.

Counts and money stay exact until the last step; every ratio is one double
division that yields null on a zero denominator instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(pre: Column, post: Column) -> Column:
    """(post - pre) / pre as double, null when pre is 0."""
    return ratio(post - pre, pre)


def pp(value: Column) -> Column:
    """A share difference in percentage points."""
    return value * F.lit(100.0)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds, as bigint."""
    return F.count_if(condition).cast("bigint")


def sum_where(condition: Column, value: Column, zero: Column | None = None) -> Column:
    """Sum of ``value`` where ``condition`` holds, ``zero`` when none."""
    total = F.sum(F.when(condition, value))
    return F.coalesce(total, zero) if zero is not None else total
