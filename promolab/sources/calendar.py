"""The study calendar: named, non-overlapping, half-open date periods.

The calendar is a fixed-size dimension (one row per study month), so it is
read once to the driver behind a row bound and turned into literal
expressions: period labelling becomes a CASE chain and the panel spine an
``explode`` of a literal array. Neither needs a join, and the literal bounds
let the optimiser fold and push the range filter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PERIODS = 1000


@dataclass(frozen=True)
class Period:
    name: str
    idx: int
    start: dt.date
    end: dt.date


@dataclass(frozen=True)
class Calendar:
    periods: tuple[Period, ...]

    @property
    def start(self) -> dt.date:
        return min(p.start for p in self.periods)

    @property
    def end(self) -> dt.date:
        return max(p.end for p in self.periods)

    def __getitem__(self, name: str) -> Period:
        for period in self.periods:
            if period.name == name:
                return period
        raise KeyError(f"period {name!r} is not in the study calendar")

    def by_index(self, idx: int) -> Period | None:
        return next((p for p in self.periods if p.idx == idx), None)

    def names(self) -> list[str]:
        return [p.name for p in self.periods]

    def following(self, name: str, count: int) -> list[Period]:
        """``count`` consecutive periods starting at ``name``; error past the end."""
        first = self[name]
        chosen = [self.by_index(first.idx + k) for k in range(count)]
        if any(p is None for p in chosen):
            raise ValueError(f"a horizon of {count} periods from {name} runs past the calendar")
        return chosen

    def before(self, name: str) -> list[Period]:
        limit = self[name].start
        return [p for p in self.periods if p.end <= limit]


def load_calendar(periods: DataFrame) -> Calendar:
    """Validate and read the calendar.

    Errors: more than ``MAX_PERIODS`` rows, a repeated name, an empty or
    inverted period, or overlapping periods.
    """
    rows = periods.select("period", "period_idx", "start_date", "end_date").limit(MAX_PERIODS + 1).collect()
    if len(rows) > MAX_PERIODS:
        raise ValueError(f"the study calendar has more than {MAX_PERIODS} periods")
    parsed = tuple(sorted((Period(r.period, int(r.period_idx), r.start_date, r.end_date) for r in rows),
                          key=lambda p: p.start))
    if len({p.name for p in parsed}) != len(parsed):
        raise ValueError("the study calendar repeats a period name")
    for p in parsed:
        if p.start is None or p.end is None or p.start >= p.end:
            raise ValueError(f"period {p.name} is empty or inverted")
    for left, right in zip(parsed, parsed[1:]):
        if right.start < left.end:
            raise ValueError(f"periods {left.name} and {right.name} overlap")
    return Calendar(parsed)


def week_windows(period: Period) -> list[tuple[str, str, Period]]:
    """Split a period into consecutive 7-day windows (the last may be shorter).

    Returns (key, label, window) with keys w1, w2, ... and labels naming the
    days of the month, such as '1-7'.
    """
    out = []
    start, k = period.start, 1
    while start < period.end:
        end = min(start + dt.timedelta(days=7), period.end)
        last = end - dt.timedelta(days=1)
        out.append((f"w{k}", f"{start.day}-{last.day}", Period(f"{period.name} w{k}", -1, start, end)))
        start, k = end, k + 1
    return out


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A zoneless timestamp literal, cast from ISO text so no time zone applies.

    (A Python datetime literal would pass through the Python process's zone
    and the session zone on its way to timestamp_ntz.)
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_range(ts: Column, start: dt.date, end: dt.date) -> Column:
    """``start <= ts < end`` on a timestamp column."""
    return (ts >= ts_literal(start)) & (ts < ts_literal(end))


def in_period(ts: Column, period: Period) -> Column:
    return in_range(ts, period.start, period.end)


def in_calendar(ts: Column, calendar: Calendar) -> Column:
    """True when ``ts`` falls in some period (gaps between periods excluded)."""
    inside = F.lit(False)
    for p in calendar.periods:
        inside = inside | in_period(ts, p)
    return in_range(ts, calendar.start, calendar.end) & inside


def period_of(ts: Column, calendar: Calendar, field: str = "name") -> Column:
    """The name (or ``idx``) of the period holding ``ts``, null outside all."""
    expr = None
    for p in calendar.periods:
        value = F.lit(p.name) if field == "name" else F.lit(p.idx)
        expr = F.when(in_period(ts, p), value) if expr is None else expr.when(in_period(ts, p), value)
    return expr


def spine(calendar: Calendar, periods: list[Period] | None = None) -> Column:
    """A literal array of (period, period_idx) structs, for ``explode``."""
    chosen = periods if periods is not None else list(calendar.periods)
    return F.array(*[F.struct(F.lit(p.name).alias("period"), F.lit(p.idx).alias("period_idx"))
                     for p in chosen])
