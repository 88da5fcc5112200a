"""Jobs that plan the next campaign, on small customers made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promolab.operators.linking import linked_groups
from promolab.operators.planning import paired_roster
from promolab.operators.redemptions import sent_coupons
from promolab.streaming import coupon_misuse
from promolab.sources.schemas import COUPON_REDEMPTIONS, COUPON_SENDS
from tests.builders import D, ts


def test_roster_pairs_neighbours_and_spreads_coupons(spark):
    people = (spark.range(1, 202).select(
        F.col("id").alias("customer_id"), F.when(F.col("id") % 3 == 0, "plus").otherwise("standard").alias("tier"),
        (F.col("id") % 2).alias("orders_before"), ((F.col("id") * 37) % 50).cast("decimal(28,2)").alias("gmv_before")))
    rows = paired_roster(people, 1).toPandas().sort_values("customer_id", ignore_index=True)
    again = paired_roster(people.repartition(5), 1).toPandas().sort_values("customer_id", ignore_index=True)
    assert rows.equals(again)
    assert not rows.equals(paired_roster(people, 2).toPandas().sort_values("customer_id", ignore_index=True))
    for (tier, orders), group in rows.groupby(["tier", "orders_before"]):
        ordered = group.sort_values(["gmv_before", "customer_id"], ignore_index=True)
        for first in range(0, len(ordered) - 1, 2):
            two = ordered.iloc[first:first + 2]
            assert two.pair.nunique() == 1 and set(two.arm) == {"test", "control"}
        assert group.pair.isna().sum() == len(group) % 2
    assert (rows.pair.value_counts() == 2).all()
    for _, tested in rows[rows.arm == "test"].groupby("tier"):
        sizes = tested.groupby(["coupon_type", "coupon_value"]).size()
        assert len(sizes) == 4 and sizes.max() - sizes.min() <= 1
    assert rows[rows.arm == "control"].coupon_type.isna().all()


def test_long_chains_and_hubs_form_one_group(spark):
    chain = spark.range(100, 160).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(10, 90).select(F.col("id").alias("a"), F.lit(5).cast("bigint").alias("b"))
    groups = {r.customer_id: r.group_id for r in linked_groups(chain.union(hub)).collect()}
    assert groups == {c: 100 for c in range(100, 161)} | {c: 5 for c in [5, *range(10, 90)]}


def test_misuse_counts_copies_once_across_batches_and_replays(spark, tmp_path):
    sent = sent_coupons(spark.createDataFrame(
        [(1, "jan-a", "fixed", D(10), ts("2024-01-01"), "sms"), (2, "JAN-B", "fixed", D(10), ts("2024-01-01"), "sms")],
        COUPON_SENDS))

    def used(number, code, customer, day):
        return number, code, customer, None, D("2.50"), dt.datetime(2024, 1, day), None

    batches = [[used(1, "JAN-A ", 9, 5), used(2, "JAN-B", 2, 5), used(3, "HELLO", 9, 5)],
               [used(1, "JAN-A ", 9, 5), used(4, "jan-a", 8, 3), used(5, "jan-b", 1, 6)], []]
    out = str(tmp_path)
    for number, rows in [(0, batches[0]), (1, batches[1]), (1, batches[1]), (2, batches[2])]:
        coupon_misuse.apply_batch(spark, spark.createDataFrame(rows, COUPON_REDEMPTIONS), number, out, sent)
    totals = {r.coupon_code: tuple(r)[1:] for r in coupon_misuse.flagged_codes(spark, out).collect()}
    assert totals == {"JAN-A": (2, 2, D("5.00"), dt.datetime(2024, 1, 3)), "JAN-B": (1, 1, D("2.50"), dt.datetime(2024, 1, 6))}
    flagged = spark.read.parquet(f"{out}/flagged").select("coupon_code", "batch").collect()
    assert sorted(map(tuple, flagged)) == [("JAN-A", 0), ("JAN-B", 1)]
