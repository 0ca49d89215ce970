"""Reports over leaderboards: trailing-range totals and top-k answers.

A report sums a board's stored counts per key over ``anchor - lookback <= date
<= anchor`` (both ends included) and keeps the highest totals, ties broken by
key in ascending code-point order. Ranges are literal bounds, so they reach
the Parquet reader as pushed filters; the final cut is a
``TakeOrderedAndProject`` that never sorts the whole input.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.time import in_trailing_range, to_utc
from buzzboard.operators.boards import Board, rank_within
from buzzboard.settings import REPORT_TOP_K


def trailing_range(rows: DataFrame, anchor: datetime | str, lookback: timedelta,
                   date: str = "date") -> DataFrame:
    """Rows whose ``date`` lies in ``[anchor - lookback, anchor]``.

    When the table carries a ``day`` column (the UTC date of ``date``, as in
    day-partitioned board tables), the matching day range is added so that
    only those partitions are listed and read.
    """
    out = rows.where(in_trailing_range(date, anchor, lookback))
    if "day" in rows.columns:
        hi = to_utc(anchor)
        lo = hi - lookback
        out = out.where(F.col("day").between(F.lit(lo.date()), F.lit(hi.date())))
    return out


def sum_counts(rows: DataFrame, key: str, total: str, out: str = "total_global") -> DataFrame:
    """Stored counts summed per key; rows with a null key are ignored."""
    return (rows.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.sum(total).cast("bigint").alias(out)))


def top_k(totals: DataFrame, key: str, total: str = "total_global",
          k: int = REPORT_TOP_K) -> DataFrame:
    """The ``k`` highest totals, highest first, ties by key ascending."""
    return totals.orderBy(F.col(total).desc(), F.col(key).asc()).limit(k)


def report(board: Board, rows: DataFrame, anchor: datetime | str,
           lookback: timedelta | None = None, k: int = REPORT_TOP_K) -> DataFrame:
    """Top ``k`` keys of a stored board in the trailing range up to ``anchor``."""
    in_range = trailing_range(rows, anchor, lookback or board.lookback)
    return top_k(sum_counts(in_range, board.key, board.total), board.key, k=k)


def all_time(board: Board, rows: DataFrame, k: int) -> DataFrame:
    """Top ``k`` keys of a stored board over its whole history."""
    return top_k(sum_counts(rows, board.key, board.total), board.key, k=k)


def ranked(totals: DataFrame, key: str, total: str, partition: str | list[str],
           k: int | None = REPORT_TOP_K, rank: str = "rank") -> DataFrame:
    """Per-partition ranks 1, 2, ... by total, keeping the first ``k``."""
    out = totals.withColumn(rank, rank_within(partition, key, total).cast("int"))
    return out if k is None else out.where(F.col(rank) <= k)


def stored_bounds(board: Board, rows: DataFrame, anchor: datetime | str,
                  lookback: timedelta | None = None, k: int = 10) -> DataFrame:
    """Lower and upper bounds of each key's true count from a truncated board.

    After collapsing exact repeats, a key's stored counts sum to a lower bound.
    On a date that holds ``k`` or more keys, a key missing from that date can
    have occurred at most as often as the smallest stored count there (the
    date's floor); dates with fewer keys were not cut, so their floor is 0.
    The upper bound adds the floors of the in-range dates where the key is
    missing: ``sum(all floors) - sum(floors of the key's own dates)``.
    """
    in_range = trailing_range(rows, anchor, lookback or board.lookback).distinct()
    keyed = in_range.where(F.col(board.key).isNotNull())
    per_date = (in_range.groupBy("date")
                .agg(F.count_distinct(board.key).alias("_keys"),
                     F.min(board.total).alias("_min"))
                .select("date", F.when(F.col("_keys") >= k, F.col("_min"))
                        .otherwise(F.lit(0)).cast("bigint").alias("_floor")))
    floors_total = per_date.agg(F.coalesce(F.sum("_floor"), F.lit(0))).scalar()
    # A key stored on one date with several counts has that date's floor once.
    own = (keyed.groupBy(board.key, "date").agg(F.sum(board.total).alias("_stored"))
                .join(per_date, "date")
                .groupBy(board.key)
                .agg(F.sum("_stored").cast("bigint").alias("low_bound"),
                     F.sum("_floor").cast("bigint").alias("_own")))
    return own.select(
        board.key, "low_bound",
        (F.col("low_bound") + floors_total - F.col("_own")).cast("bigint").alias("high_bound"))
