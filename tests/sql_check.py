"""Comparing a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", repr(round(x, 6)) if isinstance(x, float)
                  else repr(x)) for x in row)


def close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    """Assert the Spark DataFrame and the SQL give the same rows (floats within tolerance)."""
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert close(g, e), f"row differs:\n spark {g}\n sql   {e}"
