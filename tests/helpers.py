"""Comparison helpers: Spark results against DuckDB reference SQL or brute-force rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(normalize(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, columns=None) -> None:
    """Multiset equality of two row lists, floats within 1e-9 relative."""
    a, e = sorted_rows(actual), sorted_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y} ({columns})"


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every source table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{source_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(df, con, sql: str) -> None:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], cur.fetchall(), df.columns)
