"""Totals from keyed stream state, on an order log made up for these tests."""

import random

from pyspark.sql import functions as F

from promolab.sources import schemas
from promolab.sources.calendar import load_calendar
from promolab.streaming import monitor, order_totals
from tests import builders


def random_log(rng, n):
    """Orders in up to three versions that may move, change customer, be cancelled or come late."""
    rows = []
    for order in range(n):
        for version in rng.sample(range(1, 9), rng.randint(1, 3)):
            rows.append(builders.purchase(
                order, rng.choice([1, 2, 3, 4, 4, 4, 9, None]), rng.choice([None, "2023-12-05 10:00:00", "2024-01-07 10:00:00"]),
                rng.choice([None, "10.25", "3.10"]), rng.choice(["delivered", "Delivered ", "cancelled"]),
                ingested_at=f"2024-02-0{version} 00:00:00.{order % 7}"))
    rng.shuffle(rows)
    return rows + rows[:5]


def test_totals_equal_the_log_after_every_start(spark, tmp_path):
    rng = random.Random(6)
    rows = random_log(rng, 60)
    calendar = load_calendar(spark.createDataFrame(builders.monthly_calendar(), schemas.STUDY_PERIODS))
    roster = spark.createDataFrame([(1, "test"), (2, "control"), (3, "control"), (4, "test")], "customer_id long, arm string")
    source, out = str(tmp_path / "log"), str(tmp_path / "totals")
    for start, stop in ((0, 30), (30, len(rows))):
        middle = (start + stop) // 2
        for part in (rows[start:middle], rows[middle:stop]):
            spark.createDataFrame(part, schemas.PURCHASES).coalesce(1).write.mode("append").parquet(source)
        query = order_totals.start_order_totals(spark, source, roster, calendar, out, str(tmp_path / "state"),
                                                max_files_per_trigger=1)
        query.awaitTermination()
        latest = {}
        for r in rows[:stop]:
            row = dict(zip(schemas.PURCHASES.names, r, strict=True))
            if row["order_id"] not in latest or row["ingested_at"] > latest[row["order_id"]]["ingested_at"]:
                latest[row["order_id"]] = row
        arms, want = {1: "test", 2: "control", 3: "control", 4: "test"}, {}
        for row in latest.values():
            if (row["customer_id"] in arms and row["order_ts"] and row["amount"] is not None
                    and row["status"].strip().lower() == "delivered"):
                want.setdefault((row["order_ts"].strftime("%Y-%m"), arms[row["customer_id"]]), []).append(row)
        live = monitor.published_totals(spark, out).withColumn("gmv", F.col("gmv").cast("string"))
        assert {(r.period, r.arm): (r.orders, r.buyers, r.gmv) for r in live.collect()} == {
            k: (len(v), len({r["customer_id"] for r in v}), str(sum(r["amount"] for r in v))) for k, v in want.items()}


def test_orders_share_accesses_to_the_state(spark, tmp_path):
    calendar = load_calendar(spark.createDataFrame(builders.monthly_calendar(), schemas.STUDY_PERIODS))
    roster = spark.createDataFrame([(c, "test") for c in range(20)], "customer_id long, arm string")
    rows = [builders.purchase(order, order % 20, "2024-01-07 10:00:00", "2.00", "delivered") for order in range(5000)]
    spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.parquet(str(tmp_path / "log"))
    query = order_totals.start_order_totals(spark, str(tmp_path / "log"), roster, calendar, str(tmp_path / "totals"),
                                            str(tmp_path / "state"))
    query.awaitTermination()
    assert sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]) < 2500
    assert [(r.orders, r.buyers) for r in monitor.published_totals(spark, str(tmp_path / "totals")).collect()] == [(5000, 20)]


def test_totals_stay_right_while_pages_double(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(order_totals, "BUCKETS", 2)
    monkeypatch.setattr(order_totals, "PAGE", 2)
    test_totals_equal_the_log_after_every_start(spark, tmp_path)
