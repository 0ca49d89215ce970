"""Lanes: per-batch leaderboards maintained from a stream of feed messages.

A lane reads the feed once, decodes each message once, and keeps two
leaderboard tables (hashtags and keywords on the fast lane, authors and the
watchlist on the slow lane). With an intake cap, a unit is one cap window and
the store keeps one row per message (``seq, ts`` and its labels), because the
cap decides which messages count by ``(ts, seq)`` order over the whole window.
Once a window is full, it is closed behind its last admitted message: messages behind that
are neither decoded nor stored. Where they end is found from ``seq`` and ``ts`` alone, so a surge
costs little more than the messages that the cap lets through.
Without a cap (a consumer of an already-capped topic), the store keeps
per-batch partial counts, which are additive.

Board tables hold ``(<key>, date, <total>)`` plus the ``unit`` partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.time import bucket_end
from buzzboard.operators import boards as B
from buzzboard.operators import keys as K
from buzzboard.operators.decode import decode
from buzzboard.operators.intake import last_admitted
from buzzboard.settings import FAST_LANE, SLOW_LANE, Lane
from buzzboard.sources.tables import board_schema, read_existing
from buzzboard.streaming import views as V
from buzzboard.streaming.unit_store import UnitStore


@dataclass(frozen=True)
class LaneJob:
    """A lane's boards, batch length, recompute unit and optional intake cap."""

    name: str
    boards: tuple[B.Board, ...]
    batch_seconds: int
    unit_seconds: int
    cap: int | None


FAST_LANE_JOB = LaneJob("fast", (B.HASHTAGS, B.KEYWORDS), FAST_LANE.batch_seconds,
                        FAST_LANE.cap_window_seconds, FAST_LANE.cap)
SLOW_LANE_JOB = LaneJob("slow", (B.AUTHORS, B.WATCHLIST), SLOW_LANE.batch_seconds,
                        SLOW_LANE.cap_window_seconds, SLOW_LANE.cap)


def uncapped(job: LaneJob) -> LaneJob:
    """The same lane reading an already-capped topic: no further cap."""
    return LaneJob(job.name + "-consumer", job.boards, job.batch_seconds, job.unit_seconds, None)


def lane_for(lane: Lane) -> LaneJob:
    return FAST_LANE_JOB if lane is FAST_LANE else SLOW_LANE_JOB


def _unit(ts: Column, seconds: int) -> Column:
    return F.unix_seconds(bucket_end(ts, seconds))


#: What the store of a capped lane holds.
_STORED = "unit long, seq long, ts timestamp, analytic string, label string"


def contributions(job: LaneJob, posts: DataFrame, terms: K.Terms) -> DataFrame:
    """What one micro-batch of decoded messages adds to the lane's store.

    Capped lanes store ``(unit, seq, ts, analytic, label)`` rows: every
    message once with a null analytic (the cap counts every message), plus
    one row per occurrence. Uncapped lanes store partial counts
    ``(unit, date, analytic, label, n)``.
    """
    occ = K.labelled_occurrences(posts, tuple(b.name for b in job.boards), terms)
    unit = _unit(F.col("ts"), job.unit_seconds).alias("unit")
    if job.cap is not None:
        none = F.lit(None).cast("string")
        messages = posts.select(unit, "seq", "ts", none.alias("analytic"), none.alias("label"))
        return messages.unionByName(occ.select(unit, "seq", "ts", "analytic", "label"))
    return (occ.groupBy(unit, bucket_end("ts", job.batch_seconds).alias("date"),
                        "analytic", "label")
               .agg(F.count(F.lit(1)).alias("n")))


def full_windows(job: LaneJob, messages: DataFrame, units: list[int]
                 ) -> dict[int, tuple[int, int]]:
    """Per unit that offers more messages than the cap, the last one it admits.

    The message is named by the microseconds of its ``ts`` and its ``seq``. ``messages`` are
    ``(unit, seq, ts)``, and ``units`` all their units.
    """
    offered = messages.groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    over = [r["unit"] for r in offered.where(F.col("n") > job.cap).collect()]
    if not over:
        return {}
    last = last_admitted(messages.where(F.col("unit").isin(over)), job.unit_seconds, job.cap,
                         len(units))
    return {r["unit"]: (r["us"], r["seq"]) for r in last.select(
        F.unix_seconds("window_end").alias("unit"), F.unix_micros("last.ts").alias("us"),
        "last.seq").collect()}


def close_full_windows(job: LaneJob, store: UnitStore, places: DataFrame,
                       units: list[int]) -> None:
    """Closes the units that are full with the messages of a micro-batch.

    ``places`` are ``(unit, seq, ts)`` of its messages.
    """
    stored = store.read(units, _STORED).where(F.col("analytic").isNull())
    offered = (stored.select("unit", "seq", "ts")
               .unionByName(store.until_closed(places, units).select("unit", "seq", "ts")))
    store.close(full_windows(job, offered, units))


def unit_counts(job: LaneJob, kept: DataFrame) -> DataFrame:
    """Exact counts per ``(unit, analytic, date, label)`` from what the cap left of the store."""
    if job.cap is None:
        return kept.groupBy("unit", "analytic", "date", "label").agg(F.sum("n").alias("n"))
    return (kept.where(F.col("analytic").isNotNull())
                .groupBy("unit", "analytic", bucket_end("ts", job.batch_seconds).alias("date"),
                         "label")
                .agg(F.count(F.lit(1)).alias("n")))


def board_rows(job: LaneJob, counts: DataFrame, board: B.Board, k: int = 10) -> DataFrame:
    """A board's top-``k`` rows per date, with the ``unit`` partition column."""
    rows = (counts.where(F.col("analytic") == board.name)
                  .select("unit", F.col("label").alias(board.key), "date",
                          F.col("n").cast("bigint").alias(board.total)))
    return B.top_k_per_batch(rows, board.key, board.total, k)


def lane_paths(root: str, job: LaneJob) -> dict[str, str]:
    paths = {b.name: f"{root}/{b.name}" for b in job.boards}
    paths["store"] = f"{root}/store"
    paths["checkpoint"] = f"{root}/checkpoint"
    return paths


def lane_batch_handler(spark: SparkSession, job: LaneJob, root: str, terms: K.Terms,
                       after_write: Callable[[int, str], None] | None = None):
    """The ``foreachBatch`` function of a lane.

    ``after_write(batch_id, board)`` is called after each board table write;
    it lets an operator observe progress (or, in tests, interrupt a batch).
    """
    paths = lane_paths(root, job)

    def process(batch: DataFrame, batch_id: int) -> None:
        store = UnitStore(spark, paths["store"], batch_id)
        unit = _unit(F.col("ts"), job.unit_seconds).alias("unit")
        places = batch.select(unit, "seq", "ts").persist()
        try:
            units = V.touched_units(places, F.col("unit"))
            if not units:
                store.commit()
                return
            if job.cap is not None:
                close_full_windows(job, store, places, units)
        finally:
            places.unpersist()
        counted = store.until_closed(batch.select("*", unit), units).select(*batch.columns)
        posts = decode(V.spread(counted)).select(*K.COUNTED_FIELDS).persist()
        try:
            store.add(contributions(job, posts, terms), units, V.task_count(batch))
        finally:
            posts.unpersist()
        counts = unit_counts(job, store.read(units)).persist()
        results = {paths[b.name]: board_rows(job, counts, b) for b in job.boards}
        board_of = {paths[b.name]: b.name for b in job.boards}
        hook = (lambda path: after_write(batch_id, board_of[path])) if after_write else None
        try:
            V.replace_units(spark, results, units, hook)
        finally:
            counts.unpersist()
        store.commit()

    return process


def start_lane(spark: SparkSession, feed_stream: DataFrame, job: LaneJob, root: str,
               terms: K.Terms = (), trigger: dict | None = None,
               after_write: Callable[[int, str], None] | None = None):
    """Start a lane over a feed stream; returns the ``StreamingQuery``.

    Progress is kept in ``<root>/checkpoint``; restarting with the same root
    resumes where the lane stopped.
    """
    handler = lane_batch_handler(spark, job, root, terms, after_write)
    return V.run_view(feed_stream, handler, lane_paths(root, job)["checkpoint"], trigger,
                      f"lane-{job.name}")


def read_lane(spark: SparkSession, job: LaneJob, root: str) -> DataFrame:
    """The lane's tables in the shared ``(board, date, label, total)`` layout."""
    paths = lane_paths(root, job)
    out = None
    for b in job.boards:
        schema = board_schema(b.key, b.total)
        rows = read_existing(spark, paths[b.name], schema=schema)
        if rows is None:
            rows = spark.createDataFrame([], schema)
        part = B.as_labelled(b, rows)
        out = part if out is None else out.unionByName(part)
    return out
