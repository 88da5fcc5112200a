"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

STUDY_TABLES = ("purchases", "assignments", "coupon_sends", "coupon_redemptions", "shoppers", "study_periods")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in STUDY_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return columns, rows


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, (tuple, list)) else (False, "seq", str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(a) == decimal.Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _rounded(row, digits=6):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            out.append(round(v, digits))
        else:
            out.append(_norm(v))
    return tuple(out)


def assert_matches(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the DuckDB result as a multiset of rows."""
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert sorted(s_cols) == sorted(d_cols), f"columns differ: {s_cols} vs {d_cols}"
    order = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(r[i] for i in order) for r in d_rows]
    s_rows = [tuple(r) for r in spark_df.collect()]
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    s_sorted = sorted(s_rows, key=lambda r: _sort_key(_rounded(r)))
    d_sorted = sorted(d_rows, key=lambda r: _sort_key(_rounded(r)))
    for s, d in zip(s_sorted, d_sorted):
        assert all(_close(a, b, rel) for a, b in zip(s, d)), f"row differs:\n spark  {s}\n duckdb {d}"
    return len(s_rows)
