"""The hand-checkable campaign: every number below can be verified on paper."""

import pytest

from promolab.plans import headline, segments, longitudinal
from tests.builders import HAND_CHECKED_ORDERS, HAND_CHECKED_ROSTER, write_study


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    return write_study(spark, str(tmp_path_factory.mktemp("hand")), HAND_CHECKED_ORDERS, HAND_CHECKED_ROSTER)


def test_report(spark, hand_dir):
    rows = {r.metric: r for r in headline.campaign_report(spark, hand_dir).collect()}
    expected = {
        "frequency_increase_share": (0.5, 0.25, 25.0, "pp"),
        "order_volume_growth": (0.0, 0.0, 0.0, "pp"),
        "gmv_growth": (0.2, 0.125, 7.5, "pp"),
        "average_ticket": (40.0, 30.0, 10.0, "absolute"),
        "retention_rate": (0.5, 1.0, -50.0, "pp"),
    }
    assert set(rows) == set(expected)
    for metric, (test, control, gap, unit) in expected.items():
        row = rows[metric]
        assert row.test == pytest.approx(test)
        assert row.control == pytest.approx(control)
        assert row.gap == pytest.approx(gap)
        assert row.unit == unit


def test_frequency_change(spark, hand_dir):
    rows = {r.customer_id: (r.orders_pre, r.orders_post, r.change)
            for r in headline.frequency_change(spark, hand_dir).collect()}
    assert rows == {1: (1, 2, "increased"), 2: (0, 1, "increased"), 3: (2, 0, "decreased"),
                    4: (0, 0, "unchanged"), 5: (1, 1, "unchanged"), 6: (0, 1, "increased"),
                    7: (0, 0, "unchanged"), 8: (2, 1, "decreased")}


def test_lifecycle_labels(spark, hand_dir):
    december = {r.customer_id: r.lifecycle for r in segments.lifecycle_segments(spark, hand_dir).collect()}
    assert december == {1: "active", 2: "dormant", 3: "reactivated", 4: "never", 5: "new", 6: "never",
                        7: "churned", 8: "new"}
    january = {r.customer_id: r.lifecycle for r in
               segments.lifecycle_segments(spark, hand_dir, previous="2023-12", current="2024-01").collect()}
    assert january == {1: "active", 2: "reactivated", 3: "churned", 4: "never", 5: "active", 6: "new",
                       7: "dormant", 8: "active"}


def test_panel_shape(spark, hand_dir):
    from promolab.plans import ingest
    panel = ingest.build_customer_panel(spark, hand_dir)
    assert panel.count() == 8 * 18
    assert panel.agg({"n_orders": "sum"}).collect()[0][0] == 17


def test_ltv_horizon_past_calendar_fails(spark, hand_dir):
    with pytest.raises(ValueError):
        longitudinal.customer_ltv(spark, hand_dir, post="2024-05", horizon=3)


def test_load_orders_with_column_mapping(spark, tmp_path):
    import datetime as dt
    from promolab.sources.roster import assigned_customers
    from promolab.sources.tables import load_assignments, load_orders
    csv = tmp_path / "orders.csv"
    csv.write_text("id,buyer,placed,value,state,seen\n1,7,2024-01-05 10:00:00,12.50,Delivered,2024-01-05 10:01:00\n")
    orders = load_orders(spark, str(csv), {"order_id": "id", "customer_id": "buyer", "order_ts": "placed",
                                           "amount": "value", "status": "state", "ingested_at": "seen"},
                         fmt="csv").collect()
    assert orders[0].order_id == 1 and orders[0].order_ts == dt.datetime(2024, 1, 5, 10) and orders[0].channel is None
    roster_csv = tmp_path / "roster.csv"
    roster_csv.write_text("cid,group\n1,treatment\n2,holdout\n")
    raw = spark.read.option("header", True).csv(str(roster_csv))
    raw.write.mode("overwrite").parquet(str(tmp_path / "roster"))
    loaded = load_assignments(spark, str(tmp_path / "roster"), {"customer_id": "cid", "arm": "group"})
    arms = assigned_customers(loaded, {"test": ("treatment",), "control": ("holdout",)}).collect()
    assert sorted((r.customer_id, r.arm) for r in arms) == [(1, "test"), (2, "control")]


def test_study_command_rejects_missing_input(spark, tmp_path):
    from promolab.plans import study
    assert study.main(["--data", str(tmp_path / "nowhere"), "--out", str(tmp_path / "out")]) == 2


def test_study_rerun_replaces_outputs(spark, hand_dir, tmp_path):
    from promolab.plans import study
    out = str(tmp_path / "study")
    first = {r.output: r.rows for r in study.run_campaign_study(spark, hand_dir, out).collect()}
    second = {r.output: r.rows for r in study.run_campaign_study(spark, hand_dir, out).collect()}
    assert first == second
    assert first["report"] == 5 and first["baseline_balance"] == 2 and first["panel"] == 8 * 18
    report = {r.metric: r.gap for r in spark.read.parquet(f"{out}/report").collect()}
    assert report["gmv_growth"] == pytest.approx(7.5)


def test_arm_gap_side_by_side(spark):
    from promolab.operators.compare import arm_gap
    df = spark.createDataFrame([("a", "test", 0.3), ("a", "control", 0.1), ("b", "test", 0.2)],
                               "segment string, arm string, share double")
    rows = {r.segment: r for r in arm_gap(df, "share", ["segment"]).collect()}
    assert rows["a"].gap == pytest.approx(20.0)
    assert rows["b"].control is None and rows["b"].gap is None


def test_headline_shaped_campaign(spark, tmp_path):
    """Constructed (not real) data that lands on +7 pp, 96% growth in both arms and +1 pp GMV growth."""
    from tests.builders import purchase, roster
    orders, order_id = [], 0

    def add(customer, when, amount="50.00"):
        nonlocal order_id
        order_id += 1
        orders.append(purchase(order_id, customer, when, amount))

    def arm(first_id, ones, twos, threes, premium_single=False):
        ids = list(range(first_id, first_id + 100))
        for c in ids:
            add(c, "2023-12-10 12:00:00")
        counts = [1] * ones + [2] * twos + [3] * threes
        for k, (c, n) in enumerate(zip(ids, counts)):
            for j in range(n):
                amount = "100.00" if premium_single and k == 0 and n == 1 else "50.00"
                add(c, f"2024-01-{10 + j:02d} 12:00:00", amount)
        return ids

    test_ids = arm(1, 43, 18, 39, premium_single=True)
    control_ids = arm(1001, 50, 4, 46)
    folder = write_study(spark, str(tmp_path / "shaped"), orders, roster(test_ids, control_ids))
    rows = {r.metric: r for r in headline.campaign_report(spark, folder).collect()}
    assert rows["frequency_increase_share"].gap == pytest.approx(7.0)
    assert rows["order_volume_growth"].test == pytest.approx(0.96)
    assert rows["order_volume_growth"].control == pytest.approx(0.96)
    assert rows["gmv_growth"].test == pytest.approx(0.97)
    assert rows["gmv_growth"].gap == pytest.approx(1.0)


def test_study_sql_runs_custom_queries(spark, hand_dir):
    from promolab.plans import analyst
    df = analyst.study_sql(spark, hand_dir, "SELECT arm, count(*) AS n FROM {roster} GROUP BY arm")
    assert {r.arm: r.n for r in df.collect()} == {"test": 4, "control": 4}


def test_ingest_side_outputs(spark, tmp_path):
    import datetime as dt
    from promolab.plans import ingest
    from tests.builders import purchase
    when = dt.datetime(2023, 12, 20)
    orders = [purchase(1, 1, "2024-01-05 10:00:00", "10.00", status=" Delivered "),
              purchase(2, None, "2024-01-05 10:00:00", "10.00"),
              purchase(3, 1, "1970-01-01 00:00:00", "10.00"),
              purchase(4, 1, "2024-01-06 10:00:00", None),
              purchase(5, 1, "2024-01-07 10:00:00", "5.00", coupon_code="  jan24-abc ",
                       city="  Sa\u0303o   Teodoro ")]
    roster_rows = [(1, "test", when), (2, "controle", when), (3, "tst", when), (4, "test", when), (4, "control", when)]
    folder = write_study(spark, str(tmp_path / "in"), orders, roster_rows,
                         shoppers=[(1, when, "Porto Claro", "plus", "ios", 1990, True)])
    out = str(tmp_path / "out")
    clean = {r.order_id: r for r in ingest.ingest_order_log(spark, folder, out).collect()}
    assert set(clean) == {1, 5}
    assert clean[1].status == "delivered" and clean[5].coupon_code == "JAN24-ABC"
    assert clean[5].delivery_city == "São Teodoro" and clean[5].period == "2024-01"
    reasons = {r.order_id: r.reason for r in spark.read.parquet(f"{out}/quarantine_orders").collect()}
    assert reasons == {2: "null_customer", 3: "outside_calendar", 4: "null_amount"}
    roster_out = str(tmp_path / "roster")
    valid = {r.customer_id: (r.arm, r.in_customer_table) for r in ingest.ingest_roster(spark, folder, roster_out).collect()}
    assert valid == {1: ("test", True), 2: ("control", False)}
    set_aside = {r.customer_id: r.reason for r in spark.read.parquet(f"{roster_out}/roster_quarantine").collect()}
    assert set_aside == {3: "unknown_label", 4: "both_arms"}
    counts = {r.arm: r.customers for r in spark.read.parquet(f"{roster_out}/roster_counts").collect()}
    assert counts == {"test": 1, "control": 1}
