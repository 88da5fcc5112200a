"""Small study tables built inside the tests, written as Parquet folders."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import SparkSession

from promolab.sources import schemas

D = decimal.Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def monthly_calendar(first: dt.date = dt.date(2023, 1, 1), months: int = 18) -> list[tuple]:
    rows = []
    year, month = first.year, first.month
    for idx in range(months):
        start = dt.date(year, month, 1)
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        rows.append((start.strftime("%Y-%m"), idx, start, dt.date(year, month, 1)))
    return rows


def purchase(order_id: int, customer_id: int | None, order_ts: str | None, amount: str | None,
             status: str = "delivered", ingested_at: str | None = None, coupon_code: str | None = None,
             discount: str | None = None, city: str = "Porto Claro") -> tuple:
    placed = ts(order_ts) if order_ts else None
    arrived = ts(ingested_at) if ingested_at else (placed or ts("2023-06-01")) + dt.timedelta(minutes=5)
    return (order_id, customer_id, 1, placed, D(amount) if amount is not None else None,
            D(discount) if discount is not None else None, coupon_code, status, "web", city, 1, None, arrived)


def write_study(spark: SparkSession, folder: str, purchases: list[tuple], assignments: list[tuple],
                shoppers: list[tuple] | None = None, coupon_sends: list[tuple] | None = None,
                periods: list[tuple] | None = None, redemptions: list[tuple] | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    tables = {
        "purchases": purchases,
        "assignments": assignments,
        "shoppers": shoppers or [],
        "coupon_sends": coupon_sends or [],
        "coupon_redemptions": redemptions or [],
        "study_periods": periods or monthly_calendar(),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.BY_NAME[name]).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def roster(test_ids, control_ids, when: str = "2023-12-20 00:00:00") -> list[tuple]:
    return [(c, "test", ts(when)) for c in test_ids] + [(c, "control", ts(when)) for c in control_ids]


# The hand-checkable campaign: customers 1-4 test, 5-8 control, 9 unassigned;
# orders 8, 10, 11, 14 and 17 sit on period boundaries.
HAND_CHECKED_ORDERS = [
    purchase(1, 1, "2023-11-10 12:00:00", "10.00"),
    purchase(2, 1, "2023-12-05 12:00:00", "20.00"),
    purchase(3, 1, "2024-01-05 12:00:00", "30.00"),
    purchase(4, 1, "2024-01-20 12:00:00", "40.00"),
    purchase(5, 2, "2023-10-15 12:00:00", "15.00"),
    purchase(6, 2, "2024-01-10 12:00:00", "50.00"),
    purchase(7, 3, "2023-10-01 12:00:00", "25.00"),
    purchase(8, 3, "2023-12-01 00:00:00", "30.00"),
    purchase(9, 3, "2023-12-20 12:00:00", "50.00"),
    purchase(10, 5, "2023-12-31 23:59:59", "40.00"),
    purchase(11, 5, "2024-01-01 00:00:00", "20.00"),
    purchase(12, 6, "2024-01-15 12:00:00", "30.00"),
    purchase(13, 7, "2023-11-20 12:00:00", "35.00"),
    purchase(14, 7, "2024-02-01 00:00:00", "45.00"),
    purchase(15, 8, "2023-12-10 12:00:00", "10.00"),
    purchase(16, 8, "2023-12-11 12:00:00", "30.00"),
    purchase(17, 8, "2024-01-31 23:59:59", "40.00"),
    purchase(18, 9, "2024-01-12 12:00:00", "99.00"),
]

HAND_CHECKED_ROSTER = roster([1, 2, 3, 4], [5, 6, 7, 8])
