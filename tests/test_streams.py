"""Streams over a feed cut into several files: splits, restarts and crashes.

The final tables must equal the batch answers whatever the split, after a
stop and restart, and after a micro-batch that failed halfway and was replayed.
"""

from __future__ import annotations

import os
import shutil
import time
import uuid

import pytest

from buzzboard.plans import history_jobs as HJ
from buzzboard.plans import trending_jobs as TJ
from buzzboard.settings import Lane
from buzzboard.sources.tables import read_feed, read_feed_stream
from buzzboard.streaming import jobs as SJ
from buzzboard.streaming import lanes as L
from buzzboard.streaming import views as V
from tests import oracle
from tests.helpers import feed_rows, post, split_feed, write_folder


@pytest.fixture(scope="module")
def pieces(spark, sf001, scratch):
    return split_feed(spark, sf001, os.path.join(scratch, "feed-pieces"), 4)


def _stage(pieces, names, staged):
    """Copy pieces in order, with gaps so their modification times keep that order."""
    for f in names:
        shutil.copy(os.path.join(pieces, f), staged)
        time.sleep(0.05)


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _same(got_df, con, sql):
    problem = oracle.diff(oracle.rows_of_spark(got_df), oracle.rows_of_duck(con, sql))
    assert not problem, problem


def test_fast_lane_over_many_batches_equals_batch(spark, sf001, pieces, scratch):
    got = SJ.fast_lane_stream(spark, sf001, work_dir=_fresh(scratch, "fast"), source=pieces,
                              max_files=1)
    _same(got, oracle.duck(sf001), HJ.FAST_LANE_BOARDS_SQL)


def test_slow_lane_restart_resumes_without_loss_or_repeats(spark, sf001, pieces, scratch):
    staged = _fresh(scratch, "staged")
    os.makedirs(staged)
    files = sorted(f for f in os.listdir(pieces) if f.endswith(".parquet"))
    _stage(pieces, files[:2], staged)
    root = _fresh(scratch, "slow")
    SJ.slow_lane_stream(spark, sf001, work_dir=root, source=staged, max_files=1)
    _stage(pieces, files[2:], staged)
    got = SJ.slow_lane_stream(spark, sf001, work_dir=root, source=staged, max_files=1)
    _same(got, oracle.duck(sf001), HJ.SLOW_LANE_BOARDS_SQL)


def test_lane_replays_a_batch_that_failed_between_its_writes(spark, sf001, pieces, scratch):
    root = _fresh(scratch, "crash")
    failed = []

    def crash_once(batch_id, board):
        if batch_id == 1 and board == "hashtags" and not failed:
            failed.append(batch_id)
            raise RuntimeError("interrupted on purpose")

    _, query = SJ.run_lane(spark, sf001, L.FAST_LANE_JOB, work_dir=root, source=pieces,
                           max_files=1, after_write=crash_once)
    with pytest.raises(Exception):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    assert failed == [1]
    got = SJ.fast_lane_stream(spark, sf001, work_dir=root, source=pieces, max_files=1)
    _same(got, oracle.duck(sf001), HJ.FAST_LANE_BOARDS_SQL)


def test_rolling_views_over_many_batches(spark, sf001, pieces, scratch):
    con = oracle.duck(sf001)
    _same(SJ.hourly_hashtags_stream(spark, sf001, work_dir=_fresh(scratch, "hourly"),
                                    source=pieces, max_files=1),
          con, TJ.HOURLY_HASHTAG_TOP10_SQL)
    _same(SJ.sliding_hour_hashtags(spark, sf001, work_dir=_fresh(scratch, "sliding"),
                                   source=pieces, max_files=1),
          con, SJ.SLIDING_HOUR_HASHTAG_TOP10_SQL)


def test_stream_cap_counts_arrivals_across_batches_and_restarts(spark, sf001, pieces, scratch):
    staged = _fresh(scratch, "cap-staged")
    os.makedirs(staged)
    files = sorted(f for f in os.listdir(pieces) if f.endswith(".parquet"))
    root = _fresh(scratch, "cap")

    def run():
        feed = read_feed_stream(spark, staged, 1)
        SJ.run_capped_stream(spark, feed, Lane("small", 3_600, 7, 10), root, False).awaitTermination()

    _stage(pieces, files[:2], staged)
    run()
    _stage(pieces, files[2:], staged)
    run()
    got = SJ.read_admitted(spark, root).select(
        "seq", "shard", "pos", "ts", "msg_key", "value", "window_end")
    from buzzboard.plans.duckdb_sql import capped_feed_cte
    sql = (f"WITH {capped_feed_cte('admitted', 3_600, 7, order='seq')} "
           "SELECT seq, shard, pos, ts, msg_key, value, window_end FROM admitted")
    _same(got, oracle.duck(sf001), sql)


def test_a_full_lane_over_many_batches_equals_the_backfill(spark, sf001, pieces, scratch):
    lane = Lane("small", 3_600, 40, 10)
    job = L.LaneJob("small", L.FAST_LANE_JOB.boards, 10, 3_600, 40)
    got = SJ.lane_result(spark, sf001, job, _fresh(scratch, "full"), pieces, 1)
    want = HJ.lane_rows(read_feed(spark, sf001), lane, job.boards)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)
    cut = HJ.FAST_LANE_BOARDS_SQL.replace("600000000", "3600000000").replace("<= 20000", "<= 40")
    _same(got, oracle.duck(sf001), cut)


@pytest.mark.parametrize("producer", [SJ.fast_lane_producer, SJ.slow_lane_producer])
def test_producer_publishes_ascii_json_of_admitted_rows(spark, sf001, scratch, producer):
    import json
    out = producer(spark, sf001, work_dir=_fresh(scratch, "producer")).collect()
    raw = {r[0]: r[1] for r in oracle.duck(sf001).execute(
        "SELECT seq, value FROM feed_messages WHERE json_valid(value)").fetchall()}
    assert {r["seq"] for r in out} == set(raw)
    for r in out:
        assert r["value"].isascii() and json.loads(r["value"]) == json.loads(raw[r["seq"]])


def test_decode_stream_resumes_without_loss_or_repeats(spark, sf001, pieces, scratch):
    from buzzboard.plans import feed_jobs as FJ
    staged = _fresh(scratch, "decode-staged")
    os.makedirs(staged)
    files = sorted(f for f in os.listdir(pieces) if f.endswith(".parquet"))
    root = _fresh(scratch, "decode")
    _stage(pieces, files[:1], staged)
    SJ.decode_feed_stream(spark, sf001, work_dir=root, source=staged, max_files=1)
    _stage(pieces, files[1:], staged)
    got = SJ.decode_feed_stream(spark, sf001, work_dir=root, source=staged, max_files=1)
    _same(got, oracle.duck(sf001), FJ.DECODED_POSTS_SQL)


def test_late_message_reopens_its_own_batch(spark, scratch):
    from buzzboard.sources.tables import FEED_SCHEMA
    from tests.helpers import at, post
    # made-up posts: the second file brings a message for the first batch, ten minutes late
    first = [(1, 0, 1, at(1), None, post("x", "Ann", ["early"])),
             (2, 0, 2, at(2), None, post("x", "Ann", ["other"])),
             (3, 0, 3, at(700), None, post("x", "Ann", ["later"]))]
    second = [(4, 0, 4, at(3), None, post("x", "Ann", ["other"]))]
    folder = _fresh(scratch, "late-feed")
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
        time.sleep(0.05)
    got = SJ.fast_lane_stream(spark, folder, work_dir=_fresh(scratch, "late-lane"),
                              source=os.path.join(folder, "part*", "*.parquet"), max_files=1)
    tags = sorted((r["date"], r["label"], r["total"])
                  for r in got.where("board = 'hashtags'").collect())
    first_batch, later_batch = at(10).replace(tzinfo=None), at(710).replace(tzinfo=None)
    assert tags == [(first_batch, "early", 1), (first_batch, "other", 2),
                    (later_batch, "later", 1)]


def test_lane_writes_nothing_for_batches_without_keys(spark, scratch):
    import json

    from buzzboard.sources.tables import FEED_SCHEMA
    from tests.helpers import at
    # made-up notices and broken bodies: nothing to count on any board
    values = [json.dumps({"delete": {"status": {"id": 1}}}), "{broken", None,
              json.dumps({"limit": {"track": 3}})]
    folder = _fresh(scratch, "no-keys")
    rows = [(i + 1, 0, i + 1, at(i), None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "part0"))
    root = _fresh(scratch, "no-keys-lane")
    got = SJ.fast_lane_stream(spark, folder, work_dir=root,
                              source=os.path.join(folder, "part*", "*.parquet"))
    assert got.count() == 0
    assert not os.path.exists(os.path.join(root, "hashtags"))
    assert not os.path.exists(os.path.join(root, "keywords"))


def test_lane_deals_the_messages_of_one_file_to_several_tasks(spark, scratch, monkeypatch):
    folder = write_folder(spark, scratch, feed_rows([post(f"word{i}", tags=["a"])
                                                     for i in range(400)]))
    parts, contributions = [], L.contributions

    def seen(job, posts, terms):
        parts.append(posts.rdd.getNumPartitions())
        return contributions(job, posts, terms)

    monkeypatch.setattr(L, "contributions", seen)
    got = SJ.fast_lane_consumer(spark, folder, work_dir=_fresh(scratch, "spread"))
    assert [r["total"] for r in got.where("board = 'hashtags'").collect()] == [400]
    assert len(parts) == 1 and parts[0] > 1


def test_tasks_of_a_micro_batch_grow_with_its_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for readers in (5, 10):
        batch = session.range(0, 1000, 1, readers).withColumnRenamed("id", "seq")
        assert V.spread(batch).rdd.getNumPartitions() == 8 * readers


def test_messages_behind_the_cap_are_not_decoded(spark, scratch, monkeypatch):
    folder = write_folder(spark, scratch, feed_rows([post(f"word{i}", tags=["a"])
                                                     for i in range(400)]))
    decoded, decode = [], L.decode

    def seen(feed):
        decoded.append(feed.count())
        return decode(feed)

    monkeypatch.setattr(L, "decode", seen)
    job = L.LaneJob("small", L.FAST_LANE_JOB.boards, 10, 600, 10)
    got = SJ.lane_result(spark, folder, job, _fresh(scratch, "behind"))
    assert [r["total"] for r in got.where("board = 'hashtags'").collect()] == [10]
    assert decoded == [10]
