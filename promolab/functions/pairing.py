"""One-to-one pairing of counted values, nearest first."""

from __future__ import annotations

import heapq

import pandas as pd

from promolab.functions import ship_with_tasks

ship_with_tasks(__name__)


def nearest_pairs(counts: list[tuple[int, int, int]], caliper: int) -> list[tuple[int, int, int]]:
    """Pair test with control customers at most ``caliper`` apart.

    ``counts`` holds distinct (value, test customers, control customers).
    Returns (test value, control value, pairs). The closest remaining
    neighbours are paired first, until none are within the caliper.
    """
    counts = sorted(counts)
    pairs = [(value, value, min(test, control)) for value, test, control in counts if min(test, control) > 0]
    left = [(value, test - control) for value, test, control in counts if test != control]
    surplus = [n for _, n in left]
    before, after = list(range(-1, len(left) - 1)), list(range(1, len(left) + 1))
    queue: list[tuple[int, int, int]] = []

    def consider(i: int, j: int) -> None:
        if i >= 0 and j < len(left) and surplus[i] * surplus[j] < 0 and left[j][0] - left[i][0] <= caliper:
            heapq.heappush(queue, (left[j][0] - left[i][0], i, j))

    for i in range(len(left) - 1):
        consider(i, i + 1)
    while queue:
        _, i, j = heapq.heappop(queue)
        if surplus[i] * surplus[j] >= 0 or after[i] != j:
            continue
        n = min(abs(surplus[i]), abs(surplus[j]))
        test, control = (i, j) if surplus[i] > 0 else (j, i)
        pairs.append((left[test][0], left[control][0], n))
        surplus[test] -= n
        surplus[control] += n
        low, high = (i if surplus[i] else before[i]), (j if surplus[j] else after[j])
        if low >= 0:
            after[low] = high
        if high < len(left):
            before[high] = low
        consider(low, high)
    return pairs


def pair_cell(cell: pd.DataFrame, caliper: int) -> pd.DataFrame:
    """``nearest_pairs`` for the rows (stratum, value, n_test, n_control) of one cell."""
    rows = nearest_pairs(list(zip(cell["value"].tolist(), cell["n_test"].tolist(), cell["n_control"].tolist())), caliper)
    out = pd.DataFrame(rows, columns=["test_value", "control_value", "pairs"]).astype("int64")
    out.insert(0, "stratum", int(cell["stratum"].iloc[0]))
    return out
