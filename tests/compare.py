"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb

TABLES = ("ili_responses", "region_states", "search_terms", "trend_fetches", "trend_points")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows: Sequence, ref_rows: Sequence) -> str | None:
    """None when the two row multisets agree (floats to 1e-7 relative), else a description."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != reference {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return f"first difference: {x} != reference {y}"
    return None
