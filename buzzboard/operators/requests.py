"""Stored report requests: validation and batch answering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzboard.operators.boards import BOARDS, Board
from buzzboard.operators.history import labelled
from buzzboard.operators.series import anchored_reports

_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_TIME = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def _strip(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def validate(requests: DataFrame) -> DataFrame:
    """Each request with its board, its parsed UTC anchor, or why it is rejected.

    Nothing is guessed: swapped fields, ``HH:MM``, impossible dates, empty or
    null parts are rejected with reason ``anchor``; an unknown board with
    reason ``board``.
    """
    board = F.lower(_strip(F.col("board")))
    board_name = F.when(board.isin(*[b.name for b in BOARDS]), board)
    d = _strip(F.col("at_date"))
    t = _strip(F.col("at_time"))
    ok = d.rlike(_DATE) & t.rlike(_TIME)

    def part(c, pattern, i):
        return F.regexp_extract(c, pattern, i).cast("int")

    anchor = F.when(ok, F.try_make_timestamp(
        part(d, _DATE, 1), part(d, _DATE, 2), part(d, _DATE, 3),
        part(t, _TIME, 1), part(t, _TIME, 2), part(t, _TIME, 3).cast("decimal(16,6)"),
        F.lit("UTC")))
    out = requests.select("request_id", board_name.alias("board_name"), anchor.alias("anchor"))
    reason = (F.when(F.col("board_name").isNull(), F.lit("board"))
               .when(F.col("anchor").isNull(), F.lit("anchor")))
    return out.select("request_id", "board_name", "anchor", reason.alias("reason"))


def answer(valid: DataFrame, stored: dict[str, DataFrame], boards: tuple[Board, ...] = BOARDS,
           k: int = 10) -> DataFrame:
    """Top ``k`` per valid request over its board's trailing range.

    ``valid`` holds ``request_id, board_name, anchor`` with no nulls, ``stored`` each
    board's rows; requests with equal board and anchor share one computation.
    """
    rows = reduce(DataFrame.unionByName, (labelled(b, stored[b.name]) for b in boards))
    asked = valid.select("request_id", F.col("board_name").alias("board"), "anchor")
    answers = anchored_reports(asked, rows, {b.name: b.lookback for b in boards}, k)
    return asked.join(answers, ["board", "anchor"]).select("request_id", "rank", "label", "total")
