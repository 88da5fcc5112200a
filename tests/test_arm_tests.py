"""Test statistics of the arm comparison against formulas over customers read by DuckDB."""

import math
import statistics as st

import pytest
from promolab.plans import inference
from promolab.plans.context import PRE_POST_SUMMARY_SQL
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def customers(data_root):
    columns, rows = duckdb_rows(f"{data_root}/odd", PRE_POST_SUMMARY_SQL + """
        SELECT s.*, coalesce(lower(trim(h.tier)), 'unknown') AS tier
        FROM summary s LEFT JOIN (SELECT DISTINCT customer_id, tier FROM shoppers) h ON h.customer_id = s.customer_id""")
    found = [dict(zip(columns, r)) for r in rows]
    return {arm: [c for c in found if c["arm"] == arm] for arm in ("test", "control")}


def _share(group):
    return sum(c["n_post"] > c["n_pre"] for c in group) / len(group)


def test_increase_share_tests_agree_with_the_normal_formula(spark, data_root, customers):
    test, control = customers["test"], customers["control"]
    pooled = _share(test + control)
    gap = _share(test) - _share(control)
    z = gap / math.sqrt(pooled * (1 - pooled) * (1 / len(test) + 1 / len(control)))
    row = inference.increase_share_ztest(spark, f"{data_root}/odd").first()
    assert (row.n_test, row.n_control) == (len(test), len(control))
    assert row.z == pytest.approx(z) and row.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert inference.permutation_test_gap(spark, f"{data_root}/odd").first().p_value == pytest.approx(row.p_value, abs=0.04)
    interval = inference.bootstrap_gap_interval(spark, f"{data_root}/odd").first()
    error = math.sqrt(sum(_share(g) * (1 - _share(g)) / len(g) for g in (test, control)))
    assert interval.ci_low_pp == pytest.approx(100 * (gap - 1.96 * error), abs=0.3)
    assert interval.ci_high_pp == pytest.approx(100 * (gap + 1.96 * error), abs=0.3)


def test_gmv_change_uses_unequal_variances(spark, data_root, customers):
    changes = {arm: [float(c["gmv_post"] - c["gmv_pre"]) for c in group] for arm, group in customers.items()}
    parts = {arm: st.variance(v) / len(v) for arm, v in changes.items()}
    row = inference.gmv_change_welch_test(spark, f"{data_root}/odd").first()
    assert row.t == pytest.approx((st.mean(changes["test"]) - st.mean(changes["control"])) / math.sqrt(sum(parts.values())))
    assert row.df == pytest.approx(sum(parts.values()) ** 2 / sum(p ** 2 / (len(changes[a]) - 1) for a, p in parts.items()))
