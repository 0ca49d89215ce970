"""Many anchors at once: time series of reports and batches of report requests.

Answering one report per anchor in a loop would scan the board once per
anchor. Instead every stored row is sent to the anchors whose range holds it:

- on a regular grid of anchors (every hour, every midnight) a row dated ``d``
  belongs to the grid points ``h`` with ``d <= h <= d + lookback``, a short
  array that is exploded;
- for arbitrary anchors, time is cut into short cells, and ``WIDE`` of them make a wide
  one. Stored counts are summed per key and cell once, for all anchors; a range
  ``[a - L, a]`` is then made of whole cells, wide ones where they fit, and of single rows
  in the two cells at its ends. Only cells that some anchor needs are summed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.time import ceil_to
from buzzboard.operators.reports import ranked
from buzzboard.settings import REPORT_TOP_K


def _micros(td: timedelta) -> int:
    return int(td.total_seconds() * 1_000_000)


def grid_series(rows: DataFrame, key: str, total: str, grid_seconds: int,
                lookback: timedelta, k: int | None = REPORT_TOP_K,
                out_key: str | None = None) -> DataFrame:
    """Top ``k`` per grid anchor over ``[anchor - lookback, anchor]``.

    Returns ``(anchor, rank, <key>, total_global)``; an anchor appears only
    when its range holds at least one row.
    """
    d = F.col("date")
    last = F.timestamp_micros(F.unix_micros(d) + F.lit(_micros(lookback)))
    anchors = F.sequence(ceil_to(d, grid_seconds), last,
                         F.expr(f"INTERVAL {grid_seconds} SECONDS"))
    exploded = (rows.where(F.col(key).isNotNull())
                    .select(F.explode(anchors).alias("anchor"), key, total))
    totals = (exploded.groupBy("anchor", key)
                      .agg(F.sum(total).cast("bigint").alias("total_global")))
    out = ranked(totals, key, "total_global", "anchor", k)
    return out.select("anchor", "rank", F.col(key).alias(out_key or key), "total_global")


#: Short cells in a wide one, and wide cells in a lookback.
WIDE = 8
_ROWS, _SHORT, _WIDE = 0, 1, 2


def _cells(kind: int, numbers: Column) -> Column:
    return F.transform(numbers, lambda n: F.struct(F.lit(kind).alias("kind"), n.alias("cell")))


def _divided(value: Column, by: Column) -> Column:
    """The whole quotient, rounded down; exact for all 64-bit values."""
    return F.floor((value - F.pmod(value, by)) / by)


def anchored_sums(anchors: DataFrame, rows: DataFrame, lookbacks: dict[str, timedelta],
                  measures: Sequence[str]) -> DataFrame:
    """``measures`` summed per label over ``[anchor - lookback, anchor]``, per board and anchor.

    ``anchors`` holds ``(board, anchor)``, of which duplicates are answered once, and ``rows``
    has ``board, date, label`` and the measures. ``lookbacks`` has the lookback of each board.
    Returns ``board, anchor, label`` and the measures.
    """
    back = F.element_at(F.create_map(*[F.lit(x) for name, lookback in lookbacks.items()
                                       for x in (name, _micros(lookback))]), F.col("board"))
    length, wide = F.floor(back / F.lit(WIDE * WIDE)), F.lit(WIDE)
    asked = (anchors.where("board IS NOT NULL AND anchor IS NOT NULL")
                    .select("board", "anchor").distinct()
                    .withColumn("_to", F.unix_micros("anchor"))
                    .withColumn("_from", F.col("_to") - back)
                    .withColumn("_before", _divided(F.col("_from") - 1, length))
                    .withColumn("_last", _divided(F.col("_to"), length)))
    low, high = F.floor((F.col("_before") + wide) / wide), F.floor(F.col("_last") / wide)
    short = F.filter(F.sequence(F.col("_before") + 1, F.col("_last") - 1),
                     lambda n: (n < low * wide) | (n >= high * wide))
    needed = asked.select("board", "anchor", "_from", "_to", F.inline(F.concat(
        _cells(_ROWS, F.array("_before", "_last")), _cells(_SHORT, short),
        _cells(_WIDE, F.sequence(low, high - 1)))))
    own = F.col("_own")
    sums = (rows.withColumn("_own", _divided(F.unix_micros("date"), length))
                .select("board", "label", *measures, "date", F.inline(F.concat(
                    _cells(_ROWS, F.array(own)), _cells(_SHORT, F.array(own)),
                    _cells(_WIDE, F.array(F.floor(own / wide))))))
                .join(needed.select("board", "kind", "cell").distinct(),
                      ["board", "kind", "cell"], "left_semi")
                .groupBy("board", "kind", "cell", "label",
                         F.when(F.col("kind") == _ROWS, F.unix_micros("date")).alias("_date"))
                .agg(*[F.sum(m).alias(m) for m in measures]))
    return (needed.join(sums, ["board", "kind", "cell"])
                  .where("_date IS NULL OR _date BETWEEN _from AND _to")
                  .groupBy("board", "anchor", "label")
                  .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))


def anchored_reports(anchors: DataFrame, rows: DataFrame, lookbacks: dict[str, timedelta],
                     k: int = REPORT_TOP_K) -> DataFrame:
    """Top ``k`` labels of a board in ``[anchor - lookback, anchor]`` per board and anchor.

    ``rows`` are the stored counts of all boards, ``(board, date, label, total)``. Returns
    ``(board, anchor, rank, label, total)``.
    """
    totals = anchored_sums(anchors, rows.where("label IS NOT NULL"), lookbacks, ("total",))
    return ranked(totals, "label", "total", ["board", "anchor"], k).select(
        "board", "anchor", "rank", "label", "total")
