"""Bursts: when a hashtag ran well above its own usual rate.

Every hour of a hashtag is calm or part of a burst, in which it is expected twice as often as
usual. A burst hour with ``n`` posts gains ``n * ln 2 - m`` against a calm one, where ``m`` is
the usual number in an hour, and each unbroken burst costs ``ln N`` once, for ``N`` hours in all. The
likeliest course gains most; dynamic programming finds it in one pass over the hours with posts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOUR = 3_600
_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("posts", pa.int64())]))


def burst_runs(hours: Sequence[int], counts: Sequence[int], all_hours: int
               ) -> list[tuple[int, int, int]]:
    """``(first hour, last hour, posts)`` of each burst; ``hours`` ascend and have posts.

    Hours without posts never begin or end a burst, since they only cost.
    """
    usual, price = sum(counts) / all_hours, log(all_hours)
    calm, burst, before = 0.0, -inf, 0
    # For each hour, whether a burst there goes on from the hour before, and whether the best
    # calm course up to it comes out of a burst.
    goes_on, ended = [], []
    for hour, n in zip(hours, counts):
        ended.append(burst > calm)
        calm = max(calm, burst)
        on = burst - (hour - before - 1) * usual
        goes_on.append(on > calm - price)
        burst = max(on, calm - price) + n * log(2) - usual
        before = hour
    runs, at, inside = [], len(hours) - 1, burst > calm
    last = at
    while at >= 0:
        if inside and not goes_on[at]:
            runs.append((hours[at], hours[last], sum(counts[at:last + 1])))
            inside = False
        if not inside:
            inside, last = ended[at], at - 1
        at -= 1
    return runs[::-1]


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """``(hashtag, started, ended, posts, strength)`` of each burst in ``posts (hashtag, ts)``.

    A task holds the hours of one hashtag at a time, never its posts.
    """
    hour = F.floor(F.unix_seconds("ts") / F.lit(_HOUR))
    counts = posts.groupBy("hashtag", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    span = posts.agg((F.max(hour) - F.min(hour) + 1).alias("hours")).first()["hours"] or 1
    series = counts.groupBy("hashtag").agg(
        F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("hour", "n"))).alias("hours"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("first", "last", "posts"), run)) for run in burst_runs(
                [h["hour"] for h in hours], [h["n"] for h in hours], span)]
                for hours in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, _RUNS)],
                                             ["hashtag", "total", "runs"])

    schema = "hashtag string, total long, runs array<struct<first: long, last: long, posts: long>>"
    length = F.col("last") - F.col("first") + 1
    return series.mapInArrow(runs, schema).select("hashtag", "total", F.inline("runs")).select(
        "hashtag", F.timestamp_seconds(F.col("first") * _HOUR).alias("started"),
        F.timestamp_seconds((F.col("last") + 1) * _HOUR).alias("ended"), "posts",
        (F.col("posts") * log(2) - length * F.col("total") / F.lit(span)).alias("strength"))
