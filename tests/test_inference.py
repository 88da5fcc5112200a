"""Distribution tails, resampling and model-based checks against exact answers."""

import math
import random

import pytest

from promolab.functions import stats


def test_distribution_tails():
    assert stats.normal_two_sided(1.959963984540054) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_one_dof_sf(3.841458820694124) == pytest.approx(0.05, rel=1e-9)
    assert stats.student_t_two_sided(2.228138851986274, 10) == pytest.approx(0.05, rel=1e-7)
    assert stats.student_t_two_sided(12.706204736174705, 1) == pytest.approx(0.05, rel=1e-7)
    assert stats.student_t_two_sided(1.96, 1e7) == pytest.approx(stats.normal_two_sided(1.96), rel=1e-5)


def exact_permutation_p(n_test, n_control, increased, observed):
    total = math.comb(n_test + n_control, n_test)
    p = 0.0
    for x in range(max(0, increased - n_control), min(increased, n_test) + 1):
        gap = x / n_test - (increased - x) / n_control
        if abs(gap) >= abs(observed) - 1e-12:
            p += math.comb(increased, x) * math.comb(n_test + n_control - increased, n_test - x) / total
    return p


@pytest.mark.parametrize("nt,nc,xt,xc", [(40, 35, 12, 5), (30, 30, 10, 10), (25, 60, 3, 20)])
def test_permutation_matches_exact(nt, nc, xt, xc):
    observed = xt / nt - xc / nc
    approx = stats.permutation_p_value(nt, nc, xt + xc, abs(observed), 20000, 1)
    assert abs(approx - exact_permutation_p(nt, nc, xt + xc, observed)) < 0.02


def test_permutation_of_billions_follows_the_normal_law():
    n, increased = 3_000_000_000, 900_000_000
    share = increased / (2 * n)
    error = math.sqrt(share * (1 - share) * 2 / n)
    found = stats.permutation_p_value(n, n, increased, 1.5 * error, 20000, 1)
    assert abs(found - stats.normal_two_sided(1.5)) < 0.02


def test_bootstrap_interval_covers_gap():
    low, high = stats.bootstrap_gap_quantiles(500, 120, 480, 90, 20000, 5, 0.95)
    gap = 120 / 500 - 90 / 480
    se = math.sqrt(0.24 * 0.76 / 500 + 0.1875 * 0.8125 / 480)
    assert low < gap < high
    assert (high - low) == pytest.approx(2 * 1.96 * se, rel=0.1)


def brute_force_auc(pairs):
    test = [s for arm, s in pairs if arm == "test"]
    control = [s for arm, s in pairs if arm == "control"]
    wins = sum(1.0 if t > c else 0.5 if t == c else 0.0 for t in test for c in control)
    return wins / (len(test) * len(control))


def test_raking_reaches_test_margins():
    import pandas as pd
    from promolab.functions.raking import rake_weights
    cells = pd.DataFrame([
        ("test", "plus", "0", 30, 6), ("test", "plus", "1", 20, 8), ("test", "standard", "0", 40, 8),
        ("test", "standard", "1", 10, 3), ("control", "plus", "0", 10, 1), ("control", "plus", "1", 10, 3),
        ("control", "standard", "0", 60, 9), ("control", "standard", "1", 20, 5),
    ], columns=["arm", "tier", "bucket", "n", "increased"])
    out = rake_weights(cells).iloc[0]
    assert bool(out["converged"])
    assert out["test_share"] == pytest.approx(25 / 100)
    missing = cells[~((cells["arm"] == "control") & (cells["tier"] == "plus"))]
    assert not bool(rake_weights(missing).iloc[0]["converged"])
