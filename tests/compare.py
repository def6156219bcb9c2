"""Helpers to compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("log_files", "log_lines", "messages", "statuses", "chats")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    return value


def rows_of_sql(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in index) for r in rel.fetchall())


def rows_of_df(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())
