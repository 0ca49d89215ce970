"""Physical plans: filters reach the scan, partitions are pruned, no Python in batch jobs."""

from __future__ import annotations

import contextlib
import io
import os

from buzzboard.operators import boards as B
from buzzboard.operators import history as H
from buzzboard.operators import reports as R
from buzzboard.plans import board_jobs as BJ
from buzzboard.plans import report_jobs as RJ
from buzzboard.plans import trending_jobs as TJ
from buzzboard.sources import sinks


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_stored_report_range_reaches_the_scan(spark, sf001):
    plan = _plan(RJ.hashtag_report(spark, sf001))
    assert "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan
    assert "TakeOrderedAndProject" in plan


def test_feed_range_reaches_the_scan(spark, sf001):
    plan = _plan(TJ.exact_hashtag_report(spark, sf001))
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan


def test_batch_boards_run_without_python(spark, sf001):
    for job in (BJ.hashtag_leaderboard, BJ.keyword_leaderboard, BJ.author_leaderboard,
                BJ.watchlist_leaderboard):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "WindowGroupLimit" in plan


def test_reports_prune_day_partitions(spark, sf001, scratch):
    path = os.path.join(scratch, "day-partitioned-hashtags")
    sinks.overwrite_table(H.with_day(RJ.stored_board(spark, sf001, B.HASHTAGS)), path, ["day"])
    rows = spark.read.parquet(path)
    report = R.report(B.HASHTAGS, rows, "2026-03-05 00:30:00")
    plan = _plan(report)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert sorted(report.collect()) == sorted(RJ.hashtag_report(spark, sf001).collect())
