"""Reports that say which of their keys are certain, from boards that were cut to the top ten.

A stored board lacks every key that missed a batch's top ten, so a report's totals are too low. How
far off they can be is known, though: on a full date, a key that isn't there occurred at most as
often as the least stored key (the date's floor). A key's total plus the floors of the full dates
that lack it is as much as it can have; a key that was never stored can have all floors. A key of
the report is certain if no other ten keys can have as much.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.operators.boards import BOARDS, Board
from buzzboard.operators.history import labelled
from buzzboard.operators.reports import ranked
from buzzboard.operators.series import anchored_sums


def with_floors(rows: DataFrame, k: int) -> DataFrame:
    """``(board, date, label, total, floor)`` of stored rows; a null label holds the date's floor.

    Exact repeats count once. Dates with fewer than ``k`` rows were not cut; their floor is 0.
    """
    once = rows.distinct()
    dates = once.groupBy("board", "date").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("total")).otherwise(F.lit(0)).alias("floor"))
    keys = (once.where("label IS NOT NULL").groupBy("board", "date", "label")
                .agg(F.sum("total").alias("total")))
    return keys.join(dates, ["board", "date"]).select(
        "board", "date", "label", "total", "floor").unionByName(dates.select(
            "board", "date", F.lit(None).cast("string").alias("label"),
            F.lit(0).cast("long").alias("total"), "floor"))


def certain_answers(valid: DataFrame, stored: dict[str, DataFrame],
                    boards: tuple[Board, ...] = BOARDS, k: int = 10) -> DataFrame:
    """Top ``k`` per valid request, each with ``certain``.

    ``valid`` holds ``request_id, board_name, anchor`` with no nulls, ``stored`` each board's
    rows. Requests with equal board and anchor share one computation. All windows below hold the keys
    of one report, of which a cut board has few.
    """
    rows = with_floors(reduce(DataFrame.unionByName, (labelled(b, stored[b.name]) for b in boards)), k)
    asked = valid.select("request_id", F.col("board_name").alias("board"), "anchor")
    sums = anchored_sums(asked, rows, {b.name: b.lookback for b in boards}, ("total", "floor"))
    report = Window.partitionBy("board", "anchor")
    hidden = F.max(F.when(F.col("label").isNull(), F.col("floor"))).over(report)
    limited = (sums.withColumn("hidden", hidden).where("label IS NOT NULL")
                   .withColumn("most", F.col("total") + F.col("hidden") - F.col("floor")))
    # The key itself is among those that can have its total; so k others need k + 1 keys.
    place = F.row_number().over(report.orderBy(F.col("most").desc()))
    rival = (limited.withColumn("_place", place)
                    .withColumn("_rival", F.max(F.when(F.col("_place") == k + 1, F.col("most")))
                                .over(report)))
    certain = ((F.col("total") > F.col("hidden"))
               & F.coalesce(F.col("_rival") < F.col("total"), F.lit(True)))
    answers = ranked(rival.withColumn("certain", certain), "label", "total", ["board", "anchor"], k)
    return asked.join(answers, ["board", "anchor"]).select("request_id", "rank", "label", "total",
                                                           "certain")
