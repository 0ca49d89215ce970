"""What a lane's stored boards lack after an outage, as rows to add, change or remove.

Only batches with a missed message can differ. Their messages are decoded once and counted
twice in one pass: all of them, and without the missed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.time import bucket_end
from buzzboard.operators import boards as B
from buzzboard.operators import keys as K
from buzzboard.operators.decode import decode
from buzzboard.operators.intake import admitted_up_to, last_admitted, recorded
from buzzboard.settings import BOARD_TOP_K, Lane
from buzzboard.sources.scratch import stored


def board_changes(feed: DataFrame, ranges: DataFrame, lane: Lane, boards: tuple[B.Board, ...],
                  terms: K.Terms = (), k: int = BOARD_TOP_K) -> DataFrame:
    """``(board, date, label, stored_total, right_total)`` where a lane's boards are wrong.

    ``ranges (shard, from_pos, until_pos)`` are the positions that the lane has dealt with.
    ``stored_total`` is null for a row to add, ``right_total`` for one to remove.
    """
    last = stored(last_admitted(feed, lane.cap_window_seconds, lane.cap), "last-admitted")
    batch = bucket_end("ts", lane.batch_seconds)
    admitted = admitted_up_to(feed.select("seq", "shard", "pos", "ts"), last, lane)
    missed = stored(recorded(admitted, ranges, missing=True)
                    .select("seq", batch.alias("date")).distinct(), "missed")
    damaged = (feed.withColumn("date", batch)
                   .join(missed.select("date").distinct(), "date", "left_semi"))
    occurrences = K.labelled_occurrences(decode(admitted_up_to(damaged, last, lane)),
                                         tuple(b.name for b in boards), terms)
    counts = (occurrences.join(missed.select("seq", F.lit(1).alias("_missed")), "seq", "left")
              .groupBy(F.col("analytic").alias("board"), batch.alias("date"), "label")
              .agg(F.count(F.lit(1)).alias("_all"),
                   (F.count(F.lit(1)) - F.count("_missed")).alias("_held")))

    def on_board(total: str):
        rank = B.rank_within(["board", "date"], "label", total)
        return F.when((rank <= k) & (F.col(total) > 0), F.col(total))

    return (counts.select("board", "date", "label", on_board("_held").alias("stored_total"),
                          on_board("_all").alias("right_total"))
                  .where(~F.col("stored_total").eqNullSafe(F.col("right_total"))))
