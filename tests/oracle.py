"""Comparing a Spark result with DuckDB running the query's reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tests.conftest import SOURCE_TABLES


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if not isinstance(v, float) else round(v, 4)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], context: str = "") -> None:
    """Order-insensitive comparison with a float tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(left) == len(right), f"{context}: {len(left)} rows from Spark, {len(right)} from reference"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"{context}: width {len(a)} != {len(b)}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"{context}: {a} != {b}"
