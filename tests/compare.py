"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import posixpath

import duckdb

TABLE_NAMES = ("shop_customers", "catalog_products", "order_lines", "order_shipments", "landing_lines",
               "checkout_lines")


def duck_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = posixpath.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.6g}")))
        elif isinstance(v, bool):
            key.append((2, int(v)))
        elif isinstance(v, (int,)):
            key.append((3, v))
        else:
            key.append((4, repr(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, limit: int = 5):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:limit]}"
