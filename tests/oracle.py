"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file under ``root``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        files = f"{f}/*.parquet" if os.path.isdir(f) else f
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset; else a short description."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
