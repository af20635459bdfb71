"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["itineraries", "offer_lines", "distance_labels"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6e}") for v in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Spark rows equal the DuckDB rows as a multiset (doubles to a relative tolerance)."""
    got_cols = spark_df.columns
    rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, want = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(rows) == len(want), f"{len(rows)} rows from Spark, {len(want)} from DuckDB"
    rows.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(rows, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _close(a, b, rel), f"{g} != {w}"
    return len(rows)
