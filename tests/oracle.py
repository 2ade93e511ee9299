"""Runs DuckDB statements over a folder of Parquet tables and compares their
rows with a Spark DataFrame's."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    return value


def normalize(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()], digits)


def duck_rows(folder: str, sql: str, digits: int = 6) -> list[tuple]:
    return normalize(duck(folder).execute(sql).fetchall(), digits)


def assert_same(df, folder: str, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(folder, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
