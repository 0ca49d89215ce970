"""Intake caps: admit the first N messages of each time window, drop the rest.

The table form orders a window's rows by ``(ts, seq)``. A window may hold a
large share of all rows (a traffic surge), so rows are never gathered per
window. Instead each window is cut into one-second slices: slice counts are a
small aggregate, their running totals locate the one slice where the cap is
crossed, and only that slice's rows are ranked. Every other row is admitted
or dropped by comparing its slice with the window's cut, through a broadcast
of one row per window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.functions.time import bucket_end
from buzzboard.operators.feed import MAX_BROADCAST_ROWS
from buzzboard.settings import Lane
from buzzboard.sources.scratch import stored

SLICE_SECONDS = 1


def cap_per_interval(feed: DataFrame, window_seconds: int, cap: int,
                     slice_seconds: int = SLICE_SECONDS,
                     max_windows: int | None = None) -> DataFrame:
    """Rows admitted by a cap of ``cap`` per ``window_seconds`` window, by ``(ts, seq)``.

    Adds ``window_end``. Every row counts toward its window's quota; the quota
    starts afresh in every window and nothing is carried over.
    """
    rows = feed.withColumn("window_end", bucket_end("ts", window_seconds))
    slices = F.floor(F.unix_micros("ts") / F.lit(slice_seconds * 1_000_000))
    return first_of_windows(rows, cap, slices, ("ts", "seq"), max_windows=max_windows)


def first_of_windows(rows: DataFrame, cap: int, slices: Column, order: Sequence[str],
                     taken: DataFrame | None = None, max_windows: int | None = None) -> DataFrame:
    """The first ``cap`` rows of every ``window_end``, in the order of the columns ``order``.

    ``slices`` numbers short stretches of that order. ``taken`` gives, as ``(window_end,
    taken)``, how much of a window's quota is used up already. The per-window cut table is
    broadcast when its row count (one per window) is known to be small: ``max_windows``
    states a bound the caller knows, otherwise the windows are counted first.
    """
    sliced = rows.withColumn("_slice", slices)
    counts = sliced.groupBy("window_end", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("window_end").orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    if taken is not None:
        counts = counts.join(taken, "window_end", "left")
        before = before + F.coalesce("taken", F.lit(0))
    running = counts.select("window_end", "_slice", "_n", before.alias("_before"))
    whole = (F.col("_before") + F.col("_n")) <= cap
    crossing = (F.col("_before") < cap) & ((F.col("_before") + F.col("_n")) > cap)
    # Stored, since two branches read it.
    cuts = stored(running.groupBy("window_end").agg(
        F.max(F.when(whole, F.col("_slice"))).alias("_whole_until"),
        F.max(F.when(crossing, F.col("_slice"))).alias("_cut_slice"),
        F.max(F.when(crossing, F.col("_before"))).alias("_cut_before")), "cuts")
    if (cuts.count() if max_windows is None else max_windows) <= MAX_BROADCAST_ROWS:
        cuts = F.broadcast(cuts)
    tagged = sliced.join(cuts, "window_end")
    direct = tagged.where(F.col("_slice") <= F.col("_whole_until")).select(*rows.columns)
    rank = F.row_number().over(Window.partitionBy("window_end").orderBy(*order))
    boundary = (tagged.where(F.col("_slice") == F.col("_cut_slice"))
                      .withColumn("_rn", rank)
                      .where(F.col("_rn") + F.col("_cut_before") <= cap)
                      .select(*rows.columns))
    return direct.unionByName(boundary)


def last_admitted(feed: DataFrame, window_seconds: int, cap: int,
                  max_windows: int | None = None) -> DataFrame:
    """``(window_end, last)``: time and ``seq`` of the last message each window admits."""
    admitted = cap_per_interval(feed.select("ts", "seq"), window_seconds, cap,
                                max_windows=max_windows)
    return admitted.groupBy("window_end").agg(F.max(F.struct("ts", "seq")).alias("last"))


def admitted_in_one_pass(feed: DataFrame, lane: Lane) -> DataFrame:
    """The lane's intake without ``window_end``, for steps that cost much per message.

    The cap is found from two narrow columns; the messages themselves are then read once.
    Copies of one message (equal ``ts`` and ``seq``) are admitted together.
    """
    last = stored(last_admitted(feed, lane.cap_window_seconds, lane.cap), "last-admitted")
    return admitted_up_to(feed, last, lane)


def admitted_up_to(feed: DataFrame, last: DataFrame, lane: Lane) -> DataFrame:
    """The messages up to the last one that their window admits, see ``last_admitted``."""
    rows = feed.withColumn("window_end", bucket_end("ts", lane.cap_window_seconds))
    return (rows.join(last, "window_end").where(F.struct("ts", "seq") <= F.col("last"))
                .select(*feed.columns))


def cap_lane(feed: DataFrame, lane: Lane) -> DataFrame:
    """The lane's intake: first ``lane.cap`` rows per ``lane.cap_window_seconds``."""
    return cap_per_interval(feed, lane.cap_window_seconds, lane.cap)


def recorded(rows: DataFrame, ranges: DataFrame, block: int = 4096,
             missing: bool = False) -> DataFrame:
    """The ``rows`` whose position lies in some range ``(shard, from_pos, until_pos)``.

    Ranges are cut into blocks of positions, so that rows and ranges meet by equality; a
    row is kept once however many ranges hold it. With ``missing``, the rows in no range.
    """
    numbers = F.sequence(F.floor(F.col("from_pos") / block),
                         F.floor((F.col("until_pos") - 1) / block))
    pieces = (ranges.where("from_pos < until_pos")
                    .select(F.col("shard").alias("_shard"), "from_pos", "until_pos",
                            F.explode(numbers).alias("_block")))
    held = ((F.col("shard") == F.col("_shard")) & (F.floor(F.col("pos") / block) == F.col("_block"))
            & (F.col("pos") >= F.col("from_pos")) & (F.col("pos") < F.col("until_pos")))
    return rows.join(pieces, held, "left_anti" if missing else "left_semi")


def lane_lag(feed: DataFrame, commits: DataFrame, lane: Lane) -> DataFrame:
    """Per window: messages offered, admitted, stored by the running lane, and missing."""
    admitted = cap_lane(feed.select("seq", "ts", "shard", "pos"), lane)
    kept = (recorded(admitted, commits.where(F.col("lane") == lane.name)).groupBy("window_end")
            .agg(F.count(F.lit(1)).alias("_stored")))
    done = F.coalesce("_stored", F.lit(0))
    return cap_counts(feed, lane).join(kept, "window_end", "left").select(
        "lane", "window_end", "offered", "admitted", done.alias("stored"),
        (F.col("admitted") - done).alias("missing"))


def cap_counts(feed: DataFrame, lane: Lane) -> DataFrame:
    """Per window: messages offered, admitted and dropped by the lane's cap."""
    offered = (feed.groupBy(bucket_end("ts", lane.cap_window_seconds).alias("window_end"))
                   .agg(F.count(F.lit(1)).alias("offered")))
    admitted = F.least(F.col("offered"), F.lit(lane.cap)).cast("bigint")
    return offered.select(F.lit(lane.name).alias("lane"), "window_end", "offered",
                          admitted.alias("admitted"),
                          (F.col("offered") - admitted).alias("dropped"))
