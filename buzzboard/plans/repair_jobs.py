"""Repair of the lanes' leaderboard tables after outages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.time import utc_day
from buzzboard.operators import boards as B
from buzzboard.operators import keys as K
from buzzboard.operators.repair import board_changes
from buzzboard.plans.history_jobs import lane_boards_sql, rewrite_days
from buzzboard.settings import FAST_LANE, LANES, SLOW_LANE, Lane
from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import (board_schema, read_existing, read_feed, read_watch_terms,
                                      table_path)

LANE_BOARDS = {FAST_LANE.name: (B.HASHTAGS, B.KEYWORDS), SLOW_LANE.name: (B.AUTHORS, B.WATCHLIST)}


def repair_lane_boards(spark: SparkSession, data_dir: str, table_paths: dict[str, str] | None = None
                       ) -> DataFrame:
    """Every leaderboard row to add, change or remove because a lane missed messages.

    Where ``table_paths`` names the boards' tables, partitioned by day, they are corrected, too.
    """
    feed = read_feed(spark, data_dir)
    commits = spark.read.parquet(table_path(data_dir, "lane_commits"))
    terms = K.load_terms(read_watch_terms(spark, data_dir))
    changes = reduce(DataFrame.unionByName, [
        board_changes(feed, commits.where(F.col("lane") == lane.name), lane,
                      LANE_BOARDS[lane.name], terms) for lane in LANES])
    if table_paths:
        changes = stored(changes, "changes")
        for name, path in table_paths.items():
            write_repaired_board(spark, changes, B.BOARDS_BY_NAME[name], path)
    return changes


def write_repaired_board(spark: SparkSession, changes: DataFrame, board: B.Board,
                         path: str) -> None:
    """Applies the changes of one board to its table at ``path``, a second time without effect.

    Only days with changes are read and written.
    """
    new = changes.where(F.col("board") == board.name).select(
        F.col("label").alias(board.key), "date", F.col("right_total").alias(board.total),
        utc_day("date").alias("day"))
    days = new.select("day").distinct()
    rows = new.where(F.col(board.total).isNotNull())
    existing = read_existing(spark, path, schema=board_schema(board.key, board.total)
                             .add("day", "date"))
    if existing is not None:
        kept = existing.join(days, "day", "left_semi").join(new, ["day", "date", board.key],
                                                            "left_anti")
        rows = rows.unionByName(kept)
    rewrite_days(rows, days, path)


# Reference SQL (DuckDB), used by the tests.
def _changes_sql(lane: Lane) -> str:
    recorded = f"""EXISTS (SELECT 1 FROM lane_commits c WHERE c.lane = '{lane.name}'
      AND c.shard = f.shard AND c.from_pos <= f.pos AND f.pos < c.until_pos)"""
    return f"""
SELECT board, date, label, held.total AS stored_total, complete.total AS right_total
FROM ({lane_boards_sql(lane, recorded)}) held
FULL JOIN ({lane_boards_sql(lane)}) complete USING (board, date, label)
WHERE held.total IS DISTINCT FROM complete.total"""


BOARD_CHANGES_SQL = f"{_changes_sql(FAST_LANE)} UNION ALL {_changes_sql(SLOW_LANE)}"
