"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "change_records",
    "envelope_records",
    "orders_t0",
    "orders_t1",
    "warehouse_orders",
    "order_inserts",
    "partitioned_records",
    "consumer_commits",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit=5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
