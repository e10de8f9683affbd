"""Compare a Spark result with a DuckDB reference statement, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("flight_legs", "passengers", "leg_arrivals")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    ours = Counter(spark_rows(spark_df))
    theirs = Counter(duck_rows(sql, tables_dir))
    if ours == theirs:
        return ""
    extra = list((ours - theirs).elements())[:limit]
    missing = list((theirs - ours).elements())[:limit]
    return (
        f"rows {sum(ours.values())} vs {sum(theirs.values())}; "
        f"only in Spark {extra}; only in reference {missing}"
    )
