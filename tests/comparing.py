"""Comparing Spark results with DuckDB's over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = ("hired_employees", "departments", "jobs", "hire_batches", "csv_uploads")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, _dt.datetime) and value.tzinfo is not None:
        return value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False):
    """The DataFrame holds exactly the rows the DuckDB SQL returns (as a multiset)."""
    expected = duck(folder).execute(sql).fetchall()
    got = spark_rows(df)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    assert normalize(got) == normalize(expected)
