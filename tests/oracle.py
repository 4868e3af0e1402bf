"""Run a SQL statement in DuckDB over the feed tables and compare row sets."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("airline_booking_lines", "airports", "booking_lines", "flight_rows", "prediction_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    got, want = rows(df.collect()), rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
