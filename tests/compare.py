"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("hired_employees", "departments", "jobs", "landing_files")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(result) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in result)


def spark_rows(df) -> Counter:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> Counter:
    return rows_of(con.execute(sql).fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    left, right = spark_rows(spark_df), duck_rows(con, sql)
    cols = [c for c in spark_df.columns]
    duck_cols = [d[0] for d in con.execute(sql).description]
    if [c.lower() for c in cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {cols} vs {duck_cols}"
    if left == right:
        return ""
    only_spark = list((left - right).items())[:limit]
    only_duck = list((right - left).items())[:limit]
    return (
        f"{sum(left.values())} spark rows vs {sum(right.values())} duckdb rows; "
        f"only in spark: {only_spark}; only in duckdb: {only_duck}"
    )
