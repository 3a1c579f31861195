"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["market_orders", "order_items", "customers", "order_payments", "order_reviews",
          "products", "sellers", "geolocation", "category_translation", "states",
          "stop_words", "lexicon"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same(spark_df, con, sql: str, digits: int = 6):
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = rows_of(got, digits), rows_of(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        if x != y:
            close = all(
                (p == q) or (isinstance(p, float) and isinstance(q, float)
                             and abs(p - q) <= 1e-6 * max(1.0, abs(p), abs(q)))
                for p, q in zip(x, y))
            assert close, (x, y)
