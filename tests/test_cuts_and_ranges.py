"""Top-10 truncation, inclusive report ranges, malformed anchors and bounds."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from buzzboard.functions.time import parse_anchor
from buzzboard.operators import boards as B
from buzzboard.operators import reports as R
from buzzboard.operators.series import anchored_reports
from buzzboard.plans import board_jobs as BJ
from buzzboard.plans import report_jobs as RJ
from tests.helpers import at, feed_rows, post, write_board, write_folder


@pytest.fixture(scope="module")
def three_batches(spark, scratch):
    values, stamps = [], []
    for i in range(3):
        for j in range(10):
            for _ in range(2):
                values.append(post("x", "someone", [f"b{i}_{j}"]))
                stamps.append(at(10 * i + 1))
        values.append(post("x", "someone", ["steady"]))
        stamps.append(at(10 * i + 1))
    return write_folder(spark, scratch, feed_rows(values, ts=stamps))


def test_cut_before_summing_hides_the_steady_leader(spark, three_batches):
    posts = BJ.posts(spark, three_batches)
    cut = B.leaderboard(B.HASHTAGS, posts)
    assert cut.count() == 30
    top = R.all_time(B.HASHTAGS, cut, 10).collect()
    assert all(r["total_global"] == 2 for r in top) and "steady" not in {r["hashtag"] for r in top}
    exact = B.leaderboard(B.HASHTAGS, posts, k=None)
    assert exact.count() == 33
    first = R.all_time(B.HASHTAGS, exact, 10).first()
    assert (first["hashtag"], first["total_global"]) == ("steady", 3)


@pytest.fixture(scope="module")
def range_folder(spark, scratch):
    folder = os.path.join(scratch, "range-board")
    rows = [("x", datetime(2024, 1, 1, 10, 59, 50), 1), ("x", datetime(2024, 1, 1, 11), 10),
            ("x", datetime(2024, 1, 1, 12), 100), ("x", datetime(2024, 1, 1, 12, 0, 10), 1000),
            (None, datetime(2024, 1, 1, 11, 30), 7)]
    write_board(spark, os.path.join(folder, "hashtag_history.parquet"), "hashtag",
                "total_hashtag", rows)
    return folder


def test_report_range_includes_both_ends(spark, range_folder):
    out = RJ.hashtag_report(spark, range_folder, "12:00:00", "2024-01-01").collect()
    assert [(r["hashtag"], r["total_global"]) for r in out] == [("x", 110)]


def test_report_exports_chart_rows(spark, range_folder, scratch):
    path = os.path.join(scratch, "chart-export")
    RJ.hashtag_report(spark, range_folder, "12:00:00", "2024-01-01", export_path=path)
    rows = spark.read.option("header", "true").csv(path).collect()
    assert [(r["rank"], r["label"], r["total"]) for r in rows] == [("1", "x", "110")]


@pytest.mark.parametrize("at_time,at_date", [
    ("24:00:00", "2024-01-01"), ("2024-01-01", "12:00:00"), ("12:00", "2024-01-01"),
    (None, "2024-01-01"), ("12:00:00", ""), ("12:00:00", "2024-02-30")])
def test_malformed_anchor_raises(at_time, at_date):
    with pytest.raises(ValueError):
        parse_anchor(at_time, at_date)


def test_anchor_allows_surrounding_space():
    assert parse_anchor(" 12:00:00", "2024-01-01 ").isoformat() == "2024-01-01T12:00:00+00:00"


def test_bounds_from_a_truncated_board(spark, scratch):
    folder = os.path.join(scratch, "bounds-board")
    d1, d2 = datetime(2024, 1, 1, 0, 0, 10), datetime(2024, 1, 1, 0, 0, 20)
    rows = [(f"k{i}", d1, 20 - i) for i in range(10)]            # a full, cut batch
    rows += [("k0", d2, 3), ("other", d2, 1), ("other", d2, 1)]  # a short batch with a repeat
    write_board(spark, os.path.join(folder, "hashtag_history.parquet"), "hashtag",
                "total_hashtag", rows)
    got = {r["hashtag"]: (r["low_bound"], r["high_bound"])
           for r in RJ.hashtag_report_bounds(spark, folder, "2024-01-01 00:30:00").collect()}
    # floor of d1 is 11 (ten keys); d2 holds two keys so its floor is 0
    assert got["k0"] == (23, 23)
    assert got["other"] == (1, 1 + 11)
    assert got["k9"] == (11, 11)


def test_reports_at_many_anchors_equal_one_report_each(spark):
    rng = random.Random(3)
    start, hour = datetime(2024, 1, 1), timedelta(hours=1)
    steps = timedelta(seconds=1), timedelta(microseconds=56_250_000)
    moment = lambda: start + rng.choice(steps) * rng.randrange(10_000)
    rows = [(rng.choice(["a", "b", "c", "d", None]), moment(), rng.randrange(9)) for _ in range(800)]
    anchors = [moment() for _ in range(40)] + [rows[0][1], rows[1][1] + hour, start - hour]
    got = anchored_reports(
        spark.createDataFrame([("x", a) for a in anchors + anchors[:3]],
                              "board string, anchor timestamp"),
        spark.createDataFrame([("x", date, key, n) for key, date, n in rows],
                              "board string, date timestamp, label string, total long"),
        {"x": hour, "y": hour * 24}, k=3).drop("board")
    want = set()
    for anchor in anchors:
        totals = Counter()
        for key, date, n in rows:
            if key and anchor - hour <= date <= anchor:
                totals[key] += n
        best = sorted(totals.items(), key=lambda item: (-item[1], item[0]))[:3]
        want |= {(anchor, rank, *item) for rank, item in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want
