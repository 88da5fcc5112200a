"""Inputs of other shapes: folder tables in streams, and sources that lack columns."""

import pytest

from promolab.plans import headline, streams
from promolab.sources.tables import load_orders, load_table


def test_streams_read_a_folder_of_part_files(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("assignments", "coupon_sends", "shoppers", "study_periods"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/in/{name}.parquet")
    spark.read.parquet(f"{source}/purchases.parquet").repartition(3).write.parquet(f"{tmp_path}/in/purchases.parquet")
    whole = streams.streaming_order_ingest(spark, source, f"{tmp_path}/a")
    parts = streams.streaming_order_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/b")
    assert parts.count() > 0
    assert parts.select("order_id", "amount").exceptAll(whole.select("order_id", "amount")).isEmpty()
    assert parts.count() == whole.count()


def test_absent_columns_are_an_error(spark, data_root):
    source = f"{data_root}/sf0.001/purchases.parquet"
    with pytest.raises(ValueError, match="total"):
        load_orders(spark, source, {"amount": "total"})
    with pytest.raises(ValueError, match="arm"):
        load_table(spark, source, "assignments")


def test_gmv_growth_keeps_the_money_type(spark, data_root):
    types = dict(headline.gmv_growth(spark, f"{data_root}/sf0.001").dtypes)
    assert types["gmv_pre"] == types["gmv_post"] == "decimal(28,2)"
