"""The intake cap on a stream: admit each window's first N arrivals.

On a stream, "first" means arrival order (``seq``). Every micro-batch adds up, per window,
how many rows arrived before it, and admits the rows that still fit. A window's rows are never
gathered in one task: counts of short ``seq`` ranges tell where the quota runs out, and
only that range is ordered.

Between micro-batches, each window keeps one small row: how much of its quota is used. It ends at
the quota, so nothing more is kept of a full window, and a late row, however late, still finds
whether its window has room. A micro-batch that is repeated after a failure replaces its own output
and starts from the same rows.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.time import bucket_end
from buzzboard.operators.intake import first_of_windows
from buzzboard.streaming import views as V
from buzzboard.streaming.unit_store import read_state, write_state

#: Numbers in a ``seq`` range; the one range of a window where its quota ends is ordered.
SEQ_RANGE = 1 << 16
_QUOTA = "unit long, taken long"


def cap_handler(spark: SparkSession, window_seconds: int, cap: int, quota_path: str,
                write: Callable[[DataFrame, int], None]):
    """The ``foreachBatch`` function that hands each micro-batch's admitted rows to ``write``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        before = read_state(spark, quota_path, batch_id, _QUOTA)
        rows = V.spread(batch).withColumn("window_end", bucket_end("ts", window_seconds)).persist()
        unit = F.unix_seconds("window_end")
        try:
            windows = V.touched_units(rows, unit)
            if not windows:
                write_state(before, quota_path, batch_id)
                return
            touched = before.where(F.col("unit").isin(windows))
            taken = touched.select(F.timestamp_seconds("unit").alias("window_end"), "taken")
            ranges = F.floor(F.col("seq") / F.lit(SEQ_RANGE))
            write(first_of_windows(rows, cap, ranges, ("seq",), taken, len(windows)), batch_id)
            offered = rows.where("window_end IS NOT NULL").select(unit.alias("unit"),
                                                                  F.lit(1).alias("taken"))
            used = (touched.unionByName(offered).groupBy("unit")
                           .agg(F.least(F.sum("taken"), F.lit(cap)).cast("long").alias("taken")))
            write_state(before.where(~F.col("unit").isin(windows)).unionByName(used), quota_path,
                        batch_id)
        finally:
            rows.unpersist()

    return process
