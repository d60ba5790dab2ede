"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets: both sides are sorted by a coarsely rounded
key, then compared value by value.  Doubles match within a relative 1e-8 (sums
of many values differ in the last bits with summation order) or an absolute
1e-9; NULL and NaN stay distinct.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["fuel_entries", "fuel_uploads", "trip_requests", "city_states"]


def duck(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def plain(v):
    """Python value with dates as text, decimals as floats and timestamps in UTC."""
    if v is None or isinstance(v, (bool, str, int, float)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return float(v)


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if abs(v) < 1e-6 else float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def canon(records) -> list[tuple]:
    rows = [tuple(plain(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: repr(_key(r)))


def spark_result(df) -> tuple[list[str], list[tuple]]:
    return df.columns, canon(tuple(r) for r in df.collect())


def duck_result(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    names, recs = duck(base_dir, sql)
    return names, canon(recs)


def mismatches(got: list[tuple], want: list[tuple], limit: int = 5) -> list[tuple]:
    """Pairs of rows that differ (after sorting both sides the same way)."""
    out = []
    for a, b in zip(got, want):
        if not _same(a, b):
            out.append((a, b))
            if len(out) >= limit:
                break
    return out
