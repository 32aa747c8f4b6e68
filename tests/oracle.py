"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from gatehouse.schema import SCHEMAS


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        location = os.path.join(path, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(path: str, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in duck(path).execute(sql).fetchall()]


def assert_matches(df, path: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(path, sql)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert g == w, f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}"
