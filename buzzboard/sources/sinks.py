"""Writers: leaderboard tables, replace-by-partition writes and report exports.

Tables are Parquet folders. Writes that may be repeated (stream replays,
backfills) overwrite only the partitions they carry, so running them twice
leaves the same table as running them once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table at ``path``, creating it on first write."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite exactly the partitions present in ``df``; keep all others.

    The dynamic overwrite mode is passed as a writer option on a path write,
    where Spark honours it for this write only.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def chart_rows(report: DataFrame, key: str, total: str = "total_global") -> DataFrame:
    """A report as chart-ready rows ``(rank, label, total)`` in rank order.

    Reports hold at most a handful of rows, so one window partition is fine.
    """
    w = Window.orderBy(F.col(total).desc(), F.col(key).asc())
    return (report.select(F.row_number().over(w).alias("rank"),
                          F.col(key).alias("label"), F.col(total).alias("total"))
                  .orderBy("rank"))


def export_chart(report: DataFrame, key: str, path: str, fmt: str = "csv",
                 total: str = "total_global") -> None:
    """Write a report's ``(rank, label, total)`` rows as one small file."""
    rows = chart_rows(report, key, total).coalesce(1)
    writer = rows.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)
