"""Split things with several measures by chance, so that both sides' totals come out alike."""

from __future__ import annotations

import numpy as np

from promolab.functions import ship_with_tasks

ship_with_tasks(__name__)


def balance(measures: np.ndarray, leaning: np.ndarray, rng: np.random.Generator, decide_all: bool) -> np.ndarray:
    """Move every row's ``leaning`` to -1 or 1 without changing the leaning-weighted totals of ``measures``.

    As long as there are more undecided rows than measures, some of them can move
    together with all totals unchanged until one is decided; a coin picks the direction
    so that on average nobody's leaning changes. At most as many rows as there are
    measures stay in between. ``decide_all`` rounds those too, which moves each total
    by at most that many times its largest row.
    """
    leaning = leaning.astype(float)
    scale = np.abs(measures).max(axis=0, initial=0.0)
    rows = measures / np.where(scale > 0, scale, 1.0)
    open_rows: list[int] = []
    for row in np.flatnonzero(np.abs(leaning) < 1):
        open_rows.append(int(row))
        if len(open_rows) <= rows.shape[1]:
            continue
        now = leaning[open_rows]
        move = np.linalg.svd(rows[open_rows].T)[2][-1]
        moving = np.abs(move) > 1e-12
        room = [((np.sign(way * move) - now)[moving] / (way * move)[moving]).min() for way in (1, -1)]
        way = 0 if rng.random() * (room[0] + room[1]) < room[1] else 1
        now = now + (room[0] if way == 0 else -room[1]) * move
        decided = np.abs(now) > 1 - 1e-9
        leaning[open_rows] = np.where(decided, np.sign(now), now)
        open_rows = [r for r, done in zip(open_rows, decided, strict=True) if not done]
    if decide_all:
        for row in open_rows:
            leaning[row] = np.sign(leaning[row]) or rng.choice([-1.0, 1.0])
    return leaning
