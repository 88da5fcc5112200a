"""Iterative proportional fitting (raking) of control weights to test margins.

Runs inside one task on the table of (arm, tier, bucket) cells, whose size
is bounded by the number of tier levels times the four order buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from promolab.functions import ship_with_tasks

ship_with_tasks(__name__)

RAKING_TOLERANCE = 1e-9
RAKING_MAX_ITERATIONS = 10_000


def rake_weights(cells: pd.DataFrame) -> pd.DataFrame:
    """Iterative proportional fitting of control cell weights to the test margins.

    ``cells`` has arm, tier, bucket, n, increased (one row per cell). Returns
    one row: test_share, raked_control_share, gap_pp, converged.
    """
    test = cells[cells["arm"] == "test"]
    control = cells[cells["arm"] == "control"]
    n_test = float(test["n"].sum())
    test_share = float(test["increased"].sum()) / n_test if n_test > 0 else None
    tiers = sorted(set(cells["tier"]))
    buckets = sorted(set(cells["bucket"]))
    ti = {t: i for i, t in enumerate(tiers)}
    bi = {b: j for j, b in enumerate(buckets)}
    counts = np.zeros((len(tiers), len(buckets)))
    inc = np.zeros_like(counts)
    for row in control.itertuples():
        counts[ti[row.tier], bi[row.bucket]] = row.n
        inc[ti[row.tier], bi[row.bucket]] = row.increased
    target_t = np.zeros(len(tiers))
    target_b = np.zeros(len(buckets))
    for row in test.itertuples():
        target_t[ti[row.tier]] += row.n
        target_b[bi[row.bucket]] += row.n
    converged = False
    share = None
    if n_test > 0 and counts.sum() > 0:
        target_t, target_b = target_t / n_test, target_b / n_test
        a = np.ones(len(tiers))
        b = np.ones(len(buckets))
        for _ in range(RAKING_MAX_ITERATIONS):
            mass = counts * np.outer(a, b)
            row_mass = mass.sum(axis=1)
            a = np.where(row_mass > 0, a * np.divide(target_t * mass.sum(), row_mass,
                                                     out=np.zeros_like(row_mass), where=row_mass > 0), 0.0)
            mass = counts * np.outer(a, b)
            col_mass = mass.sum(axis=0)
            b = np.where(col_mass > 0, b * np.divide(target_b * mass.sum(), col_mass,
                                                     out=np.zeros_like(col_mass), where=col_mass > 0), 0.0)
            mass = counts * np.outer(a, b)
            total = mass.sum()
            if total <= 0:
                break
            err = max(np.abs(mass.sum(axis=1) / total - target_t).max(),
                      np.abs(mass.sum(axis=0) / total - target_b).max())
            if err < RAKING_TOLERANCE:
                converged = True
                break
        if converged:
            weights = np.outer(a, b)
            share = float((weights * inc).sum() / (weights * counts).sum())
    gap = (test_share - share) * 100.0 if converged and test_share is not None else None
    return pd.DataFrame([{"test_share": test_share, "raked_control_share": share,
                          "gap_pp": gap, "converged": converged}])


def rake_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas entry: drop the grouping key and rake."""
    return rake_weights(cells.drop(columns=["_all"], errors="ignore"))
