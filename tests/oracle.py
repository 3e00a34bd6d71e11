"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return _norm(v.asDict())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, root: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
