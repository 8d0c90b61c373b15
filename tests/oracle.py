"""Run DuckDB statements over the input tables and compare row multisets."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "shop_orders", "shop_order_items", "shop_customers", "shop_stores", "shop_products",
    "campaign_lines", "weather_payloads", "locations", "load_cursors",
)


def run_sql(source_dir: str, sql: str):
    """Column names and rows of ``sql`` with every input table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normal(value):
    """A comparable form: UTC-naive times, rounded floats, exact decimals."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def as_multiset(rows):
    out = [tuple(normal(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(df, source_dir: str, sql: str, limit_diff: int = 5):
    columns, expected = run_sql(source_dir, sql)
    assert set(columns) <= set(df.columns), f"columns {columns} vs {df.columns}"
    got = as_multiset(spark_rows(df, columns))
    want = as_multiset(expected)
    if got != want:
        only_got = [r for r in got if r not in want][:limit_diff]
        only_want = [r for r in want if r not in got][:limit_diff]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; only expected: {only_want}"
        )
