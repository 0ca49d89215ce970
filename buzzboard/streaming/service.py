"""The whole service in one run: both lanes feed the stored boards, then requests are answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.operators import boards as B
from buzzboard.operators import requests as Q
from buzzboard.plans.report_jobs import stored_board, write_request_rejects
from buzzboard.sources import sinks
from buzzboard.sources.tables import read_report_requests, table_path
from buzzboard.streaming import views as V
from buzzboard.streaming.jobs import fast_lane_stream, slow_lane_stream


def append_boards(rows: DataFrame, boards: tuple[B.Board, ...], root: str) -> None:
    """Append lane rows to each board's table under ``root``, in that table's columns."""
    for b in boards:
        sinks.append_table(B.from_labelled(b, rows), table_path(root, b.history_table))


def lanes_to_reports(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     boards_dir: str | None = None) -> DataFrame:
    """Answers to all report requests from the stored boards extended by both lanes.

    The boards in ``boards_dir`` are extended in place, and created where there are none yet. By
    default, those of ``data_dir`` are copied to a work folder and extended there. The answers and
    the rejected requests are written to the work folder.
    """
    root = V.work_folder(spark, "service", work_dir)
    if boards_dir is None:
        boards_dir = root
        for b in B.BOARDS:
            sinks.append_table(stored_board(spark, data_dir, b), table_path(root, b.history_table))
    append_boards(fast_lane_stream(spark, data_dir), (B.HASHTAGS, B.KEYWORDS), boards_dir)
    append_boards(slow_lane_stream(spark, data_dir), (B.AUTHORS, B.WATCHLIST), boards_dir)
    boards = {b.name: stored_board(spark, boards_dir, b) for b in B.BOARDS}
    valid = Q.validate(read_report_requests(spark, data_dir)).where(F.col("reason").isNull())
    sinks.overwrite_table(Q.answer(valid, boards), f"{root}/answers")
    write_request_rejects(spark, data_dir, f"{root}/rejects")
    return spark.read.parquet(f"{root}/answers")
