"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("extract_files", "extract_rows", "product_master")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, digits)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_match(
    df: DataFrame, tables_dir: str, sql: str, digits: int = 6
) -> tuple[bool, str]:
    """Compare ``df`` with ``sql`` on the same tables; floats to ``digits`` places."""
    cols, expected = duckdb_rows(tables_dir, sql)
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} != {cols}"
    got = sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        if a != b:
            close = all(
                x == y
                or (
                    isinstance(x, float)
                    and isinstance(y, float)
                    and math.isclose(x, y, rel_tol=1e-9, abs_tol=10 ** -digits)
                )
                for x, y in zip(a, b)
            )
            if not close:
                return False, f"first differing row: {a} != {b}"
    return True, "equal"
