"""A study's inputs and the derived frames that every job starts from."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promolab.sources import order_log, roster
from promolab.sources.calendar import Calendar, Period, load_calendar
from promolab.sources.tables import StudyTables, read_study

# The campaign coupon went out around 2024-01-01: December 2023 is the
# baseline month, January 2024 the campaign month, November 2023 the month
# before the baseline.
PRE = "2023-12"
POST = "2024-01"
PREVIOUS = "2023-11"


@dataclass
class Study:
    spark: SparkSession
    data_dir: str
    tables: StudyTables = field(init=False)

    def __post_init__(self) -> None:
        self.tables = read_study(self.spark, self.data_dir)

    @cached_property
    def calendar(self) -> Calendar:
        return load_calendar(self.tables.study_periods)

    def counted(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """Counted orders (current version, complete, delivered)."""
        return order_log.counted_orders(self.tables.purchases, extra)

    @cached_property
    def roster(self) -> DataFrame:
        """Validly assigned customers: customer_id, arm."""
        return roster.assigned_customers(self.tables.assignments)

    def period(self, name: str) -> Period:
        return self.calendar[name]


def open_study(spark: SparkSession, data_dir: str) -> Study:
    return Study(spark, data_dir)


# Equivalent DuckDB SQL for the two shared rules, used by tests to
# check the jobs against an independent formulation. Queries append their
# own CTEs after these two: ``counted`` (counted orders with discount and
# code) and ``assigned`` (valid roster, customer_id and arm).
COUNTED_AND_ASSIGNED_SQL = """
WITH current_version AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS version_rank
    FROM purchases WHERE order_id IS NOT NULL)
  WHERE version_rank = 1
), counted AS (
  SELECT order_id, customer_id, order_ts, amount, discount_amount, coupon_code
  FROM current_version
  WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL AND amount IS NOT NULL
    AND lower(trim(status)) = 'delivered'
), labelled AS (
  SELECT customer_id,
         CASE WHEN lower(trim(arm)) IN ('test', 'teste') THEN 'test'
              WHEN lower(trim(arm)) IN ('control', 'controle') THEN 'control' END AS mapped
  FROM assignments WHERE customer_id IS NOT NULL
), assigned AS (
  SELECT customer_id, min(mapped) AS arm FROM labelled GROUP BY customer_id
  HAVING count(*) = count(mapped) AND count(DISTINCT mapped) = 1
)"""

# Per assigned customer: orders and GMV in December 2023 (pre) and January
# 2024 (post), zeros included.
PRE_POST_SUMMARY_SQL = COUNTED_AND_ASSIGNED_SQL + """,
summary AS (
  SELECT a.customer_id, a.arm,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01')::BIGINT AS n_pre,
    count(o.order_id) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01')::BIGINT AS n_post,
    coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2023-12-01' AND o.order_ts < TIMESTAMP '2024-01-01'), 0)::DECIMAL(28,2) AS gmv_pre,
    coalesce(sum(o.amount) FILTER (WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-02-01'), 0)::DECIMAL(28,2) AS gmv_post
  FROM assigned a LEFT JOIN counted o ON o.customer_id = a.customer_id
  GROUP BY a.customer_id, a.arm
)"""

# Per assigned customer and study month: orders and GMV, zeros included.
PANEL_SQL = COUNTED_AND_ASSIGNED_SQL + """,
orders_in_period AS (
  SELECT o.customer_id, p.period, p.period_idx, o.amount
  FROM counted o JOIN study_periods p
    ON o.order_ts >= CAST(p.start_date AS TIMESTAMP) AND o.order_ts < CAST(p.end_date AS TIMESTAMP)
), panel AS (
  SELECT a.customer_id, a.arm, p.period, p.period_idx,
         count(o.amount)::BIGINT AS n_orders, coalesce(sum(o.amount), 0)::DECIMAL(28,2) AS gmv
  FROM assigned a CROSS JOIN study_periods p
  LEFT JOIN orders_in_period o ON o.customer_id = a.customer_id AND o.period = p.period
  GROUP BY a.customer_id, a.arm, p.period, p.period_idx
)"""
