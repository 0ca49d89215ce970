"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ("feed_messages", "watch_terms", "hashtag_history", "keyword_history",
          "author_history", "watch_history", "report_requests", "lane_commits")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (v - epoch) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: collections.Counter, duck_rows: collections.Counter, show: int = 5) -> str:
    extra = spark_rows - duck_rows
    missing = duck_rows - spark_rows
    if not extra and not missing:
        return ""
    return (f"spark-only {sum(extra.values())}: {list(extra)[:show]}\n"
            f"sql-only {sum(missing.values())}: {list(missing)[:show]}")
