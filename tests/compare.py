"""Compare a Spark result with a reference SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "order_ledger",
    "order_feed",
    "customer_rfm",
    "tier_rules",
    "segment_names",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, int):
        return int(value)
    return value


def rows_of_spark(df, digits: int = 6):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def rows_of_sql(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v, digits) for v in row) for row in rel.fetchall())


def assert_same(df, con, sql: str, digits: int = 6):
    cols_s, rows_s = rows_of_spark(df, digits)
    cols_d, rows_d = rows_of_sql(con, sql, digits)
    assert cols_s == cols_d, (cols_s, cols_d)
    only_s = rows_s - rows_d
    only_d = rows_d - rows_s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in SQL, e.g. {list(only_d)[:3]}"
    )
