"""Comparison of a Spark result with DuckDB running a reference SQL text over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tessera.sources.tables import SCHEMAS


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches(df, con, sql: str, digits: int = 6) -> None:
    """Same column names, same row multiset (floats to ``digits`` decimals)."""
    got = rows_of([tuple(r) for r in df.collect()], digits)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall(), digits)
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, diff[:5]
