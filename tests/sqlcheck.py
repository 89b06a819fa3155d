"""Compare a Spark result with reference SQL run in DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _sort_key(v):
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else round(v, 4))
    if v is None:
        return (0, "")
    return (2, str(type(v)), v)


def _same(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((_canon(tuple(r)) for r in df.collect()), key=_sort_key)


def rows_of_sql(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    return sorted((_canon(tuple(r)) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_=1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _same(a, e, rel, abs_), f"row {i}: {a!r} != {e!r}"


def assert_matches_sql(df, root: str, sql: str, rel=1e-9, abs_=1e-9) -> None:
    assert_same_rows(rows_of_spark(df), rows_of_sql(root, sql), rel, abs_)
