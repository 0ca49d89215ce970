"""Maintenance of stored leaderboard tables: dedup, compaction and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.time import utc_day
from buzzboard.operators.boards import Board


def labelled(board: Board, rows: DataFrame) -> DataFrame:
    """Stored rows of one board as ``(board, date, label, total)``."""
    return rows.select(F.lit(board.name).alias("board"), "date",
                       F.col(board.key).alias("label"), F.col(board.total).alias("total"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Exact repeats collapsed to one copy; null keys equal each other."""
    return rows.distinct()


def with_day(rows: DataFrame) -> DataFrame:
    """Adds ``day``, the UTC calendar date of ``date``, the partition column."""
    return rows.withColumn("day", utc_day("date"))


def compacted(rows: DataFrame, files_per_day: int = 1) -> DataFrame:
    """Rows laid out for a day-partitioned rewrite with few files per day.

    Repartitioning by ``day`` (and a small salt when more than one file per
    day is wanted) puts each day's rows in ``files_per_day`` tasks.
    """
    d = with_day(rows)
    if files_per_day <= 1:
        return d.repartition("day")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(files_per_day))
    return d.repartition("day", salt)


def replace_batches(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows with every batch date present in ``new_rows`` replaced.

    Stored dates absent from the new rows stay exactly as stored. Applying the
    same new rows again gives the same table.
    """
    new_dates = new_rows.select("date").distinct()
    kept = stored.join(new_dates, "date", "left_anti").select(*stored.columns)
    return kept.unionByName(new_rows.select(*stored.columns))
