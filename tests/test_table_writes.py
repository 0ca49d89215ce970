"""Writes that must be safe to repeat: backfills, upserts, cleaned and compacted boards."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from buzzboard.operators import boards as B
from buzzboard.plans import history_jobs as HJ
from buzzboard.plans import report_jobs as RJ
from buzzboard.sources.tables import read_board
from tests import oracle


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _table(spark, path, board):
    return oracle.rows_of_spark(read_board(spark, path, board.key, board.total).drop("day"))


def test_backfill_replaces_only_its_range_and_is_idempotent(spark, sf001, scratch):
    paths = {"hashtags": _fresh(scratch, "bf-h"), "keywords": _fresh(scratch, "bf-k")}
    boards = (B.HASHTAGS, B.KEYWORDS)
    whole = HJ.backfill_fast_lane(spark, sf001)
    HJ.write_backfill(spark, whole, boards, paths)
    first = {b.name: _table(spark, paths[b.name], b) for b in boards}
    lo, hi = "2026-05-04 20:00:00", "2026-05-04 21:00:00"
    # a range rebuild leaves the tables as the full build wrote them
    part = HJ.backfill_fast_lane(spark, sf001, lo, hi)
    assert part.where((F.col("date") < lo) | (F.col("date") > hi)).count() == 0
    for _ in range(2):
        HJ.write_backfill(spark, part, boards, paths, lo, hi)
        assert {b.name: _table(spark, paths[b.name], b) for b in boards} == first
    want = oracle.rows_of_duck(oracle.duck(sf001), HJ.FAST_LANE_BOARDS_SQL)
    got = oracle.rows_of_spark(HJ.backfill_fast_lane(spark, sf001))
    assert got == want


def test_upsert_replaces_covered_batches_once(spark, sf001, scratch):
    root = _fresh(scratch, "upsert")
    HJ.write_compacted_boards(spark, sf001, root)
    path = os.path.join(root, B.HASHTAGS.history_table)
    old_day = spark.createDataFrame([("kept", datetime(2001, 2, 3, 4), 5)],
                                    "hashtag string, date timestamp, total_hashtag long")
    old_day.write.parquet(os.path.join(path, "day=2001-02-03"))
    untouched = os.listdir(os.path.join(path, "day=2001-02-03"))
    HJ.write_upserted_board(spark, sf001, path)
    once = _table(spark, path, B.HASHTAGS)
    HJ.write_upserted_board(spark, sf001, path)
    assert _table(spark, path, B.HASHTAGS) == once
    want = oracle.rows_of_duck(oracle.duck(sf001), HJ.MERGED_HASHTAG_BOARD_SQL)
    assert once == want + oracle.rows_of_spark(old_day)
    assert os.listdir(os.path.join(path, "day=2001-02-03")) == untouched


def test_cleaned_and_compacted_boards_keep_their_columns(spark, sf001, scratch):
    clean, compact = _fresh(scratch, "clean"), _fresh(scratch, "compact")
    HJ.write_dedup_board_history(spark, sf001, clean)
    HJ.write_compacted_boards(spark, sf001, compact)
    for b in B.BOARDS:
        stored = RJ.stored_board(spark, sf001, b)
        cleaned = spark.read.parquet(os.path.join(clean, b.history_table))
        assert cleaned.columns == [b.key, "date", b.total]
        assert cleaned.count() == stored.distinct().count()
        packed = spark.read.parquet(os.path.join(compact, b.history_table))
        assert sorted(packed.columns) == sorted([b.key, "date", b.total, "day"])
        assert packed.count() == stored.count()
