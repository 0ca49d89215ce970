"""The feed as a stream by shard and position: starts, restarts and odd layouts of its files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from buzzboard.sources import positions as P
from buzzboard.sources.tables import FEED_SCHEMA, read_feed, table_path
from buzzboard.streaming import resume as R
from tests import oracle
from tests.helpers import at


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lanes_go_on_after_their_progress(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    problem = oracle.diff(oracle.rows_of_spark(R.resume_lanes_by_position(spark, folder)),
                          oracle.rows_of_duck(oracle.duck(folder), R.MESSAGES_AFTER_PROGRESS_SQL))
    assert not problem, problem


def _folder(spark, root, name, rows, commits):
    folder = os.path.join(root, name)
    add = lambda new: spark.createDataFrame(new, FEED_SCHEMA).repartition(3).write.mode(
        "append").parquet(table_path(folder, "feed_messages"))
    add(rows)
    spark.createDataFrame(commits, "lane string, shard long, from_pos long, until_pos long"
                          ).write.parquet(table_path(folder, "lane_commits"))
    return folder, add


def test_restart_after_a_stop_and_new_messages(spark, scratch, monkeypatch):
    rows = [(i, i % 2, i // 2 * 3, at(-i), None, None if i % 5 else f"m{i}") for i in range(40)]
    folder, add = _folder(spark, scratch, "positions", [*rows, (90, 0, 30, at(0), None, "again")],
                          [("a", 0, 0, 10), ("a", 0, 0, 4), ("b", 1, 7, 60)])
    work = os.path.join(scratch, "positions-work")
    expected = lambda shown: {("a", r[1], r[2], r[0]) for r in shown if r[1] or r[2] >= 10} | {
        ("b", r[1], r[2], r[0]) for r in shown if not r[1] or r[2] >= 60}
    run = lambda: sorted((r["lane"], r["shard"], r["pos"], r["seq"]) for r in
                         R.resume_lanes_by_position(spark, folder, work).collect())
    # The first run stops after its messages are stored, before its progress is.
    overwrite = R.sinks.overwrite_table
    def fail(df, path, *args):
        if "/progress/" in path:
            raise OSError("stopped")
        overwrite(df, path, *args)
    monkeypatch.setattr(R.sinks, "overwrite_table", fail)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    assert run() == sorted(expected(rows))
    new = [(100 + i, i % 3, 60 + i, at(i), "k", "new") for i in range(9)]
    add([*new, (200, 1, 3, at(0), None, "sent again")])
    assert run() == sorted(expected([*rows, *new]))
    assert run() == sorted(expected([*rows, *new]))
    progress = spark.read.parquet(f"{work}/a/progress")
    assert R.reached_positions(progress) == {"a": {0: 67, 1: 68, 2: 69}}


def test_slices_of_a_file_hold_each_row_once(spark, scratch, sf001, monkeypatch):
    table = pq.read_table(table_path(sf001, "feed_messages"))
    path = os.path.join(scratch, "row-groups.parquet")
    pq.write_table(table, path, row_group_size=300)
    monkeypatch.setattr(P, "_TASK_BYTES", 100_000)
    reader = P.PositionReader({"path": path, "ends": scratch})
    slices = reader.partitions({"3": 100, "5": 9}, {"3": 200, "5": 9, "6": 50, "99": 7})
    assert len(slices) > 5
    found = sorted(s for part in slices for batch in reader.read(part)
                   for s in batch.column("seq").to_pylist())
    wanted = read_feed(spark, sf001).where("shard = 3 AND pos BETWEEN 100 AND 199 OR shard = 6 AND pos < 50")
    assert found == sorted(r["seq"] for r in wanted.collect())
    assert reader.partitions({"3": 5}, {"3": 5}) == []


def test_without_lanes_or_messages(spark, scratch):
    folder, _ = _folder(spark, scratch, "no-messages", [], [("a", 0, 0, 0)])
    assert R.resume_lanes_by_position(spark, folder).count() == 0
    folder, _ = _folder(spark, scratch, "no-lanes", [(1, 0, 0, at(0), None, None)], [])
    assert R.resume_lanes_by_position(spark, folder).count() == 0
