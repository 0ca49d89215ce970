"""The whole service extends boards that the caller names and answers from what it added."""

from __future__ import annotations

import os
from datetime import timedelta

from buzzboard.operators import boards as B
from buzzboard.plans.report_jobs import stored_board
from buzzboard.sources.tables import REPORT_REQUESTS_SCHEMA, table_path
from buzzboard.streaming.service import lanes_to_reports
from tests.helpers import at, feed_rows, post, write_board, write_folder


def test_answers_come_from_extended_boards(spark, scratch):
    folder = write_folder(spark, scratch, feed_rows(
        [post("MAGA news today", "Ann", ["New"]), post("more news", "Ann", ["New"])], ts=at(3_605)))
    anchor = at(3_700)
    requests = [(i, board, anchor.strftime("%H:%M:%S"), anchor.strftime("%Y-%m-%d"), anchor)
                for i, board in enumerate(("hashtags", "authors", "watchlist"), 1)]
    spark.createDataFrame(requests, REPORT_REQUESTS_SCHEMA).write.parquet(
        table_path(folder, "report_requests"))
    boards = os.path.join(folder, "boards")
    write_board(spark, table_path(boards, "hashtag_history"), "hashtag", "total_hashtag",
                [("Old", anchor - timedelta(minutes=30), 5), (None, anchor, 1)])
    found = lanes_to_reports(spark, folder, os.path.join(folder, "work"), boards)
    # The slow lane's batch ends after the anchor.
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, "Old", 5), (1, 2, "New", 2)]
    kept = stored_board(spark, boards, B.HASHTAGS).collect()
    assert sorted((r["hashtag"] or "", r["total_hashtag"]) for r in kept) == [
        ("", 1), ("New", 2), ("Old", 5)]
    assert stored_board(spark, boards, B.AUTHORS).count() == 1
