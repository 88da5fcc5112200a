"""Streaming ingest with restarts, and the incremental panel refresh."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from promolab.plans import ingest
from promolab.plans.context import open_study
from promolab.plans.refresh import build_panel_snapshot, read_watermark, refresh_panel
from promolab.sources import order_log
from promolab.streaming import monitor, order_ingest
from promolab.sources import schemas
from promolab.sources.calendar import load_calendar
from tests import builders


def _split_log(spark, data_dir, folder, pieces):
    """Cut the log into ``pieces`` slices in ingested_at order, as it would arrive."""
    log = open_study(spark, data_dir).tables.purchases
    ordered = log.withColumn("_slice", F.ntile(pieces).over(Window.orderBy("ingested_at", "order_id")))
    paths = []
    for k in range(1, pieces + 1):
        path = f"{folder}/part-{k:03d}"
        ordered.where(F.col("_slice") == k).drop("_slice").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _copy_slice(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("overwrite").parquet(dst)


def test_streaming_ingest_survives_restart(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    slices = _split_log(spark, data_dir, str(tmp_path / "slices"), 4)
    source = tmp_path / "source"
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for k, path in enumerate(slices[:2]):
        _copy_slice(spark, path, str(source / f"slice={k}"))
    first = order_ingest.start_order_ingest(spark, str(source), table, checkpoint, max_files_per_trigger=1)
    first.awaitTermination(600)
    for k, path in enumerate(slices[2:], start=2):
        _copy_slice(spark, path, str(source / f"slice={k}"))
    second = order_ingest.start_order_ingest(spark, str(source), table, checkpoint, max_files_per_trigger=1)
    second.awaitTermination(600)
    streamed = order_ingest.clean_table(spark, table)
    expected = order_log.clean_orders(open_study(spark, data_dir).tables.purchases)
    columns = order_log.CLEAN_COLUMNS
    assert streamed.select(*columns).exceptAll(expected.select(*columns)).count() == 0
    assert expected.select(*columns).exceptAll(streamed.select(*columns)).count() == 0


def test_replayed_batch_changes_nothing(spark, data_root, tmp_path):
    log = open_study(spark, f"{data_root}/odd").tables.purchases
    table = str(tmp_path / "table")
    order_ingest.ingest_batch(log, 0, table)
    once = order_ingest.clean_table(spark, table).collect()
    order_ingest.ingest_batch(log, 0, table)
    twice = order_ingest.clean_table(spark, table).collect()
    assert once and sorted(once, key=str) == sorted(twice, key=str)


def test_monitor_matches_batch_totals(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    study = open_study(spark, data_dir)
    query = monitor.start_campaign_monitor(spark, data_dir, study.roster, study.calendar, str(tmp_path / "m"),
                                           str(tmp_path / "ck"), file_pattern="purchases.parquet")
    query.awaitTermination(600)
    live = monitor.published_totals(spark, str(tmp_path / "m"))
    from promolab.operators import panel
    batch = panel.period_arm_totals(study.counted(), study.roster, study.calendar) \
        .where(F.col("orders") > 0).select("period", "arm", "orders", "buyers", "gmv")
    assert sorted(live.collect()) == sorted(batch.collect())


def test_refresh_equals_fresh_build_and_is_idempotent(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    study = open_study(spark, data_dir)
    root = str(tmp_path / "stored")
    cutoff = dt.datetime(2024, 2, 1)
    build_panel_snapshot(spark, root, study.tables.purchases, study.roster, study.calendar, cutoff)
    refreshed = sorted(refresh_panel(spark, root, study.tables.purchases, study.roster, study.calendar).collect())
    fresh = sorted(ingest.build_customer_panel(spark, data_dir).collect())
    assert refreshed == fresh
    mark = read_watermark(spark, root)
    again = sorted(refresh_panel(spark, root, study.tables.purchases, study.roster, study.calendar).collect())
    assert again == fresh and read_watermark(spark, root) == mark


def test_monitor_incremental_batches_and_replay(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    study = open_study(spark, data_dir)
    slices = _split_log(spark, data_dir, str(tmp_path / "slices"), 3)
    source = tmp_path / "source"
    out, checkpoint = str(tmp_path / "m"), str(tmp_path / "ck")
    _copy_slice(spark, slices[0], str(source / "slice=0"))
    first = monitor.start_campaign_monitor(spark, str(source), study.roster, study.calendar, out, checkpoint,
                                           max_files_per_trigger=1)
    first.awaitTermination(600)
    # Replaying an applied batch, as after a crash before the stream recorded it, changes nothing.
    log = open_study(spark, data_dir).tables.purchases
    before = sorted(monitor.published_totals(spark, out).collect())
    monitor.apply_batch(spark, spark.read.parquet(slices[0]), 0, out, study.roster, study.calendar)
    assert sorted(monitor.published_totals(spark, out).collect()) == before
    for k, path in enumerate(slices[1:], start=1):
        _copy_slice(spark, path, str(source / f"slice={k}"))
    second = monitor.start_campaign_monitor(spark, str(source), study.roster, study.calendar, out, checkpoint,
                                            max_files_per_trigger=1)
    second.awaitTermination(600)
    from promolab.operators import panel
    expected = panel.period_arm_totals(study.counted(), study.roster, study.calendar) \
        .where(F.col("orders") > 0).select("period", "arm", "orders", "buyers", "gmv")
    assert sorted(monitor.published_totals(spark, out).collect()) == sorted(expected.collect())
    assert log.count() > 0


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.PURCHASES)


def _small_study(spark, test_ids, control_ids):
    calendar = load_calendar(spark.createDataFrame(builders.monthly_calendar(), schemas.BY_NAME["study_periods"]))
    arms = spark.createDataFrame([(c, "test") for c in test_ids] + [(c, "control") for c in control_ids],
                                 "customer_id bigint, arm string")
    return calendar, arms


def test_monitor_totals_equal_batch_totals_after_every_batch(spark, tmp_path):
    from promolab.operators import panel
    calendar, arms = _small_study(spark, [1, 2], [3])
    placed = "2024-01-05 12:00:00"
    first = [builders.purchase(1, 1, placed, "20.00", ingested_at="2024-01-05 13:00:00"),
             builders.purchase(2, 3, placed, "7.50", ingested_at="2024-01-05 13:00:00")]
    batches = [
        first,
        [builders.purchase(1, 1, placed, "20.00", "cancelled", "2024-01-06 00:00:00")],
        [builders.purchase(1, 1, placed, "21.00", "delivered", "2024-01-07 00:00:00")],
        first,  # repeats and outdated versions only
        [builders.purchase(3, 99, placed, "5.00")],  # not on the roster
        [],
        [builders.purchase(4, 1, placed, "4.00"), builders.purchase(2, 2, placed, "7.50",
                                                                    ingested_at="2024-01-09 00:00:00")],
    ]
    seen = []
    for batch_id, rows in enumerate(batches):
        seen += rows
        for _ in range(2 if batch_id in (1, 6) else 1):  # some batches are applied again after a stop
            monitor.apply_batch(spark, _log(spark, rows), batch_id, str(tmp_path / "m"), arms, calendar)
        counted = order_log.counted_orders(_log(spark, seen))
        expected = (panel.period_arm_totals(counted, arms, calendar).where("orders > 0")
                    .select(*monitor.TOTALS_COLUMNS))
        live = monitor.published_totals(spark, str(tmp_path / "m"))
        assert sorted(live.collect()) == sorted(expected.collect()), batch_id


def test_refresh_survives_stops_and_rows_that_change_nothing(spark, tmp_path, monkeypatch):
    from promolab.operators import panel
    from promolab.plans import refresh
    calendar, arms = _small_study(spark, [1], [2])
    root = str(tmp_path / "stored")
    rows = [builders.purchase(1, 1, "2024-01-05 12:00:00", "20.00"),
            builders.purchase(2, 2, "2024-01-06 12:00:00", "10.00")]
    build_panel_snapshot(spark, root, _log(spark, rows), arms, calendar, dt.datetime(2024, 2, 1))

    def fresh():
        return sorted(panel.customer_panel(order_log.counted_orders(_log(spark, rows)), arms, calendar)
                      .select(columns).collect())

    columns = ["customer_id", "arm", "period", "period_idx", "n_orders", "gmv"]
    rows.append(builders.purchase(3, 1, "2024-01-07 12:00:00", "5.00", ingested_at="2024-02-02 00:00:00"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the bound was written")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_watermark", stop)
        try:
            refresh_panel(spark, root, _log(spark, rows), arms, calendar)
        except RuntimeError:
            pass
    assert refresh.stored_panel(spark, root).agg(F.sum("n_orders")).first()[0] == 2
    rows.append(builders.purchase(4, 1, "2024-01-08 12:00:00", "6.00", ingested_at="2024-02-03 00:00:00"))
    assert sorted(refresh_panel(spark, root, _log(spark, rows), arms, calendar).select(columns).collect()) == fresh()
    rows.append(builders.purchase(5, 99, "2024-01-08 12:00:00", "6.00", ingested_at="2024-02-04 00:00:00"))
    assert sorted(refresh_panel(spark, root, _log(spark, rows), arms, calendar).select(columns).collect()) == fresh()
    rows.append(builders.purchase(1, 1, "2024-01-05 12:00:00", "20.00", "refunded", "2024-02-05 00:00:00"))
    assert sorted(refresh_panel(spark, root, _log(spark, rows), arms, calendar).select(columns).collect()) == fresh()
    assert read_watermark(spark, root) == dt.datetime(2024, 2, 5, 0, 0, 0, 1)


def test_log_is_shuffled_by_order_once(spark):
    log = _log(spark, [builders.purchase(1, 1, "2024-01-05 12:00:00", "20.00")])
    plan = order_log.clean_and_quarantine(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(order_id") == 1
