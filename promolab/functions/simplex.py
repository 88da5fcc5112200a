"""Non-negative weights that mix series into another one as closely as possible."""

from __future__ import annotations

import numpy as np

from promolab.functions import ship_with_tasks

ship_with_tasks(__name__)

#: Size of the weights' own squares against the squared differences; it only decides between equally close mixes.
TIE_BREAK = 1e-9


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the least ``|a x - b|``, by an active set (Lawson and Hanson)."""
    n = a.shape[1]
    x, free = np.zeros(n), np.zeros(n, bool)
    tolerance = 1e-14 * max(np.abs(a.T @ b).max(initial=0.0), 1e-300)
    # Each pass lowers the distance; the bound only guards against endless rounding.
    for _ in range(30 * n + 100):
        pull = a.T @ (b - a @ x)
        pull[free] = -np.inf
        if free.all() or pull.max() <= tolerance:
            break
        free[pull.argmax()] = True
        while True:
            wanted = np.zeros(n)
            wanted[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (wanted <= 0)
            if not below.any():
                break
            step = (x[below] / (x[below] - wanted[below])).min() if (x[below] > 0).any() else 0.0
            x = x + step * (wanted - x)
            free &= ~(below & (x <= 1e-15))
            x[~free] = 0.0
        x = wanted
    return x


def mixing_weights(series: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``series``, at least 0 and 1 in sum, whose mix comes closest to ``target``.

    Closest means the least sum of squared differences; among equally close mixes the
    weights with the least sum of squares. With weights that sum to 1 the differences
    are a mix of each column's own differences, so the shortest such mix is sought,
    which is a non-negative least-squares problem up to the weights' scale.
    """
    apart = series - target[:, None]
    scale = np.abs(apart).max(initial=0.0) or 1.0
    n = series.shape[1]
    a = np.vstack([apart / scale, np.sqrt(TIE_BREAK) * np.eye(n), np.ones(n)])
    b = np.zeros(len(a))
    b[-1] = 1.0
    weights = nonnegative_least_squares(a, b)
    return weights / weights.sum()
