"""The store of what micro-batches add: few folders after many writes, and safe when stopped."""

from __future__ import annotations

import glob
import os
import uuid

from buzzboard.settings import Lane
from buzzboard.streaming import jobs as SJ
from buzzboard.streaming.unit_store import Unit, UnitStore, read_state
from tests.helpers import at, feed_rows, post, write_folder


def test_folders_of_a_unit_stay_few():
    unit, held, copies = Unit(), {}, 0
    for batch in range(5_000):
        taken = unit.taken_in()
        held[batch] = {batch}.union(*(held[f] for f in taken))
        copies += len(held[batch])
        unit = unit.written(batch)
        assert len(unit.folders) <= (batch + 1).bit_length()
    assert sorted(b for f in unit.folders for b in held[f]) == list(range(5_000))
    assert copies <= 5_000 * 13


def _rows(spark, batch, units):
    return spark.createDataFrame([(u, at(u + batch), batch) for u in units],
                                 "unit long, ts timestamp, seq long")


def test_a_stop_at_any_moment_loses_and_repeats_nothing(spark, scratch):
    path = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    added = []
    for batch in range(9):
        units = [0, 600] if batch % 3 else [600]
        # The first try ends before its state is written, after folders were merged.
        for tried in (1, 2):
            store = UnitStore(spark, path, batch)
            store.add(_rows(spark, batch, units), units)
            found = sorted((r["unit"], r["seq"]) for r in store.read([0, 600]).collect())
            assert found == sorted(added + [(u, batch) for u in units]), tried
        store.commit()
        added += [(u, batch) for u in units]
    assert len(UnitStore(spark, path, 9).folders(600)) <= 4


def test_rows_behind_a_closed_place_are_gone(spark, scratch):
    path = os.path.join(scratch, f"closed-{uuid.uuid4().hex[:8]}")
    store = UnitStore(spark, path, 0)
    store.add(_rows(spark, 1, [0, 600]).union(_rows(spark, 5, [0, 600])), [0, 600])
    store.close({0: (int(at(3).timestamp() * 1_000_000), 3)})
    store.commit()
    store = UnitStore(spark, path, 1)
    store.add(_rows(spark, 2, [0]).union(_rows(spark, 4, [0])), [0])
    assert sorted((r["unit"], r["seq"]) for r in store.read([0, 600]).collect()) == [
        (0, 1), (0, 2), (600, 1), (600, 5)]


def test_a_full_window_keeps_one_row_and_late_rows_are_judged(spark, scratch):
    root = os.path.join(scratch, f"quota-{uuid.uuid4().hex[:8]}")
    feed_root = os.path.join(root, "feed")
    lane = Lane("small", 600, 3, 10)
    schema = "seq long, shard int, pos long, ts timestamp, msg_key string, value string"
    texts = [post(text="x")] * 5
    for start, times in ((1, [1, 2, 3, 4, 700]), (6, [5, 6, 701, 702, 703]), (11, [7, 1300, 704, 8, 9])):
        rows = feed_rows(texts, start, [at(t) for t in times])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed_root)
        feed = spark.readStream.schema(schema).parquet(feed_root)
        SJ.run_capped_stream(spark, feed, lane, root, False).awaitTermination()
    assert sorted(r["seq"] for r in SJ.read_admitted(spark, root).collect()) == [
        1, 2, 3, 5, 8, 9, 12]
    state = read_state(spark, f"{root}/quota", 3, "unit long, taken long").collect()
    first = int(at(600).timestamp())
    assert sorted(tuple(r) for r in state) == [(first, 3), (first + 600, 3), (first + 1200, 1)]


def test_tasks_that_write_the_store_grow_with_the_micro_batch(spark, scratch):
    folder = write_folder(spark, scratch, feed_rows([post(name="Someone")] * 40,
                                                    ts=[at(3_600 * i) for i in range(40)]))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    root = os.path.join(scratch, f"tasks-{uuid.uuid4().hex[:8]}")
    assert SJ.slow_lane_consumer(session, folder, work_dir=root).count() == 40
    assert len(glob.glob(f"{root}/store/batch=0/*.parquet")) > 2
