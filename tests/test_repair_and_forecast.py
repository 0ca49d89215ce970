"""Repairs of boards after outages, and forecasts of hashtags."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from buzzboard.operators import boards as B
from buzzboard.operators.forecast import hashtag_forecasts
from buzzboard.operators.intake import cap_lane, recorded
from buzzboard.operators.decode import decode
from buzzboard.operators.keys import first_hashtags, load_terms
from buzzboard.plans import repair_jobs as R
from buzzboard.plans.history_jobs import lane_rows, replace_dates
from buzzboard.plans.insight_jobs import hashtag_forecast
from buzzboard.settings import FAST_LANE, LANES
from buzzboard.sources.tables import read_board, read_feed, read_watch_terms, table_path
from tests import oracle
from tests.helpers import at, feed_rows, post, write_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_board_changes_match_sql(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    problem = oracle.diff(oracle.rows_of_spark(R.repair_lane_boards(spark, folder)),
                          oracle.rows_of_duck(oracle.duck(folder), R.BOARD_CHANGES_SQL))
    assert not problem, problem


def test_repaired_boards_are_complete(spark, sf001, scratch):
    feed = read_feed(spark, sf001)
    commits = spark.read.parquet(table_path(sf001, "lane_commits"))
    terms = load_terms(read_watch_terms(spark, sf001))
    paths, complete = {}, {}
    for lane in LANES:
        held = recorded(cap_lane(feed, lane), commits.where(F.col("lane") == lane.name))
        boards = R.LANE_BOARDS[lane.name]
        rows = lane_rows(held.select(*feed.columns), lane, boards, terms)
        for b in boards:
            paths[b.name] = os.path.join(scratch, "repaired", b.name)
            complete[b] = B.from_labelled(b, lane_rows(feed, lane, boards, terms))
            replace_dates(spark, rows, b, paths[b.name], None, None)
    for _ in range(2):
        R.repair_lane_boards(spark, sf001, paths)
        for b, rows in complete.items():
            found = read_board(spark, paths[b.name], b.key, b.total).drop("day")
            assert not oracle.diff(oracle.rows_of_spark(found), oracle.rows_of_spark(rows))


def test_label_pushed_out_of_the_ten(spark, scratch):
    # Ten tags are stored; the missed message brings an eleventh that sorts before them.
    tags = [f"tag{i}" for i in range(10)]
    folder = write_folder(spark, scratch, feed_rows([post(tags=[t]) for t in [*tags, "first"]]))
    ranges = spark.createDataFrame([(0, 1, 11), (0, 3, 3), (0, 2, 5)],
                                   "shard long, from_pos long, until_pos long")
    find = lambda some: {(r["label"], r["stored_total"], r["right_total"]) for r in R.board_changes(
        read_feed(spark, folder), some, FAST_LANE, (B.HASHTAGS,)).collect()}
    assert find(ranges) == {("first", None, 1), ("tag9", 1, None)}
    assert find(ranges.selectExpr("shard", "from_pos", "until_pos + 1 AS until_pos")) == set()
    assert len(find(ranges.where("false"))) == 10


def test_forecasts_beat_the_last_hour_and_use_the_past_alone(spark, sf001):
    rows = hashtag_forecast(spark, sf001).collect()
    actual = {(r["hashtag"], r["hour"]): r["actual"] for r in rows}
    assert len(actual) == len(rows) and all(r["forecast"] >= 0 for r in rows)
    hours = sorted({r["hour"] for r in rows})
    assert {r["hour"] for r in rows if r["actual"] is None} == {hours[-1]}
    posts = first_hashtags(decode(read_feed(spark, sf001)))
    counts = defaultdict(int)
    for r in posts.select("hashtag", F.date_trunc("hour", "ts").alias("hour")).collect():
        counts[r["hashtag"], r["hour"]] += 1
    assert all(n == counts.get(key, 0) for key, n in actual.items() if n is not None)
    late = [r for r in rows if hours[len(hours) // 2] <= r["hour"] < hours[-1]]
    naive = sum((counts.get((r["hashtag"], r["hour"] - timedelta(hours=1)), 0) - r["actual"]) ** 2
                for r in late)
    assert sum((r["forecast"] - r["actual"]) ** 2 for r in late) < naive
    cut = hours[20]
    before = hashtag_forecasts(posts.where(F.col("ts") < F.lit(cut))).where(F.col("hour") == F.lit(cut))
    assert ({(r["hashtag"], round(r["forecast"], 9)) for r in before.collect()}
            == {(r["hashtag"], round(r["forecast"], 9)) for r in rows if r["hour"] == cut})


def test_forecast_of_a_few_posts(spark):
    posts = spark.createDataFrame([("a", at(0)), ("a", at(1)), ("b", at(3_600)), ("a", at(3 * 3_600))],
                                  "hashtag string, ts timestamp")
    rows = {(r["hashtag"], (r["hour"] - at(0).replace(tzinfo=None)) // timedelta(hours=1)):
            (r["actual"], round(r["forecast"], 6)) for r in hashtag_forecasts(posts).collect()}
    assert rows == {("a", 1): (0, 2.0), ("a", 2): (0, 0.866667), ("a", 3): (1, 0.2),
                    ("a", 4): (None, 0.525), ("b", 2): (0, 0.433333), ("b", 3): (0, 0.1),
                    ("b", 4): (None, 0.175)}
    assert hashtag_forecasts(posts.where("false")).count() == 0
