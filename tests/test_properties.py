"""Laws the jobs must obey whatever the data: sizes, conservation, symmetry."""

import pytest
from pyspark.sql import functions as F

from promolab.plans import headline, ingest
from promolab.plans.context import open_study
from promolab.sources.calendar import in_calendar
from tests.builders import HAND_CHECKED_ORDERS, HAND_CHECKED_ROSTER, purchase, roster, write_study


def test_panel_rows_and_totals(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    study = open_study(spark, data_dir)
    panel = ingest.build_customer_panel(spark, data_dir)
    customers = study.roster.count()
    assert panel.count() == customers * len(study.calendar.periods)
    counted_assigned = (study.counted().join(study.roster, "customer_id", "left_semi")
                        .where(in_calendar(F.col("order_ts"), study.calendar)).count())
    assert panel.agg(F.sum("n_orders")).collect()[0][0] == counted_assigned


def test_swapping_arms_negates_gaps(spark, tmp_path):
    swapped_roster = [(c, {"test": "control", "control": "test"}[arm], t) for c, arm, t in HAND_CHECKED_ROSTER]
    plain = write_study(spark, str(tmp_path / "plain"), HAND_CHECKED_ORDERS, HAND_CHECKED_ROSTER)
    swapped = write_study(spark, str(tmp_path / "swapped"), HAND_CHECKED_ORDERS, swapped_roster)
    a = {r.metric: r.gap for r in headline.campaign_report(spark, plain).collect()}
    b = {r.metric: r.gap for r in headline.campaign_report(spark, swapped).collect()}
    for metric in a:
        assert b[metric] == pytest.approx(-a[metric])


def test_partition_count_does_not_change_results(spark, data_root):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = sorted(headline.campaign_report(spark, data_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = sorted(headline.campaign_report(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


def test_hash_rank_matches_single_window(spark, data_root):
    from pyspark.sql import Window
    from promolab.operators.ordered import rank_by_hash
    roster_df = open_study(spark, f"{data_root}/odd").roster
    fast = rank_by_hash(roster_df, ["arm"], "customer_id", prefix_len=2)
    window = Window.partitionBy("arm").orderBy(F.md5(F.col("customer_id").cast("string")), "customer_id")
    slow = roster_df.withColumn("rank", F.row_number().over(window).cast("bigint"))
    assert sorted(fast.collect()) == sorted(slow.select(*fast.columns).collect())


def test_edge_cases(spark, tmp_path):
    # No orders at all: a full panel of zeros; share 0, ratios null.
    empty = write_study(spark, str(tmp_path / "empty"), [], roster([1, 2], [3]))
    rows = {r.metric: r for r in headline.campaign_report(spark, empty).collect()}
    assert rows["frequency_increase_share"].test == 0.0
    assert rows["order_volume_growth"].test is None and rows["retention_rate"].gap is None
    assert ingest.build_customer_panel(spark, empty).count() == 3 * 18
    # Only one arm: the other arm and the gap are null.
    one_arm = write_study(spark, str(tmp_path / "one"), HAND_CHECKED_ORDERS, roster([1, 2], []))
    rows = {r.metric: r for r in headline.campaign_report(spark, one_arm).collect()}
    assert rows["frequency_increase_share"].control is None and rows["frequency_increase_share"].gap is None
    # A customer in both arms, an unknown label and a repeated line.
    import datetime as dt
    when = dt.datetime(2023, 12, 20)
    messy = [(1, " TESTE ", when), (1, "test", when), (2, "test", when), (2, "controle", when),
             (3, "holdout", when), (4, None, when), (5, "control", when), (5, "control", when)]
    orders = [purchase(1, 1, "2024-01-05 10:00:00", "10.00"), purchase(2, 5, "2024-01-06 10:00:00", "20.00"),
              purchase(3, None, "2024-01-06 10:00:00", "20.00"), purchase(4, 5, None, "20.00"),
              purchase(5, 5, "2024-01-07 10:00:00", None)]
    folder = write_study(spark, str(tmp_path / "messy"), orders, messy)
    shares = {r.arm: (r.customers, r.increased) for r in headline.frequency_increase_share(spark, folder).collect()}
    assert shares == {"test": (1, 1), "control": (1, 1)}
    from promolab.plans import quality
    reasons = {r.customer_id: r.reason for r in quality.roster_conflicts(spark, folder).collect()}
    assert reasons == {2: "both_arms", 3: "unknown_label", 4: "null_label"}


def test_overlapping_periods_fail(spark, tmp_path):
    import datetime as dt
    periods = [("a", 0, dt.date(2024, 1, 1), dt.date(2024, 2, 1)), ("b", 1, dt.date(2024, 1, 15), dt.date(2024, 3, 1))]
    folder = write_study(spark, str(tmp_path / "overlap"), HAND_CHECKED_ORDERS, HAND_CHECKED_ROSTER, periods=periods)
    with pytest.raises(ValueError):
        headline.purchase_frequency(spark, folder)


def test_report_needs_a_valid_roster(spark, tmp_path):
    import datetime as dt
    from promolab.sources.roster import RosterError
    when = dt.datetime(2023, 12, 20)
    folder = write_study(spark, str(tmp_path / "bad"), HAND_CHECKED_ORDERS, [(1, "holdout", when), (2, None, when)])
    with pytest.raises(RosterError):
        headline.campaign_report(spark, folder)


def test_session_time_zone_does_not_move_period_bounds(spark, data_root):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(headline.campaign_report(spark, data_dir).collect())
        utc_panel = headline.purchase_frequency(spark, data_dir).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = sorted(headline.campaign_report(spark, data_dir).collect())
        local_panel = headline.purchase_frequency(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
    assert sorted(utc_panel) == sorted(local_panel)
