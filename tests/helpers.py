"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math

import duckdb


def norm(value):
    """A hashable, order-free form of one value; doubles rounded to six places."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(root: str, sql: str, tables: list[str]) -> list:
    """Rows of ``sql`` run by DuckDB over the named Parquet tables of ``root``."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.sql(sql).fetchall()
