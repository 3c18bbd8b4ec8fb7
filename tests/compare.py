"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("clickstream", "late_clicks", "host_aliases", "search_engines", "stop_words")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tolist"):
        return norm(value.tolist())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return norm(value.item())
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(folder: str, sql: str):
    con = duck(folder)
    return sorted((tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same(df, folder: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_duck(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n   sql {w}"
