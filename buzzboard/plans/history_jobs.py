"""Jobs that maintain stored leaderboard tables: dedup, compaction, merges, backfills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from buzzboard.functions.time import bucket_end, micros, ts_lit, utc_day
from buzzboard.operators import boards as B
from buzzboard.operators import history as H
from buzzboard.operators import intake as I
from buzzboard.operators import keys as K
from buzzboard.operators.decode import decode
from buzzboard.plans.report_jobs import stored_board
from buzzboard.settings import BOARD_TOP_K, FAST_LANE, SLOW_LANE, Lane
from buzzboard.sources import sinks
from buzzboard.sources.tables import board_schema, read_existing, read_feed, read_watch_terms
from buzzboard.plans.duckdb_sql import (DECODED_FEED_CTE, board_ctes, capped_feed_cte,
                                        occurrence_ctes)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the four stored boards, as ``(board, date, label, total)``."""
    return _union([H.labelled(b, H.distinct_rows(stored_board(spark, data_dir, b)))
                   for b in B.BOARDS])


def write_dedup_board_history(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write each cleaned board under its own column names, one folder per board."""
    for b in B.BOARDS:
        sinks.overwrite_table(H.distinct_rows(stored_board(spark, data_dir, b)),
                              f"{out_dir.rstrip('/')}/{b.history_table}")


def compact_board_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stored boards' rows, repeats kept, with their UTC ``day``."""
    return _union([H.with_day(H.labelled(b, stored_board(spark, data_dir, b)))
                   for b in B.BOARDS])


def write_compacted_boards(spark: SparkSession, data_dir: str, out_dir: str,
                           files_per_day: int = 1) -> None:
    """Rewrite each stored board partitioned by day, a few large files per day."""
    for b in B.BOARDS:
        rows = H.compacted(stored_board(spark, data_dir, b), files_per_day)
        sinks.overwrite_table(rows, f"{out_dir.rstrip('/')}/{b.history_table}", ["day"])


def upsert_leaderboard_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hashtag board with every batch the feed recomputes replaced."""
    new_rows = B.leaderboard(B.HASHTAGS, decode(read_feed(spark, data_dir)))
    return H.replace_batches(stored_board(spark, data_dir, B.HASHTAGS), new_rows)


def write_upserted_board(spark: SparkSession, data_dir: str, table_path: str) -> None:
    """Merge the hashtag rows recomputed from the feed into the board at ``table_path``.

    The table is partitioned by day, as ``write_compacted_boards`` leaves it. Every stored
    batch date present among the new rows is replaced; only the days of these dates are
    read and written. The merged days are checkpointed before they overwrite the stored
    ones, so the job never reads files it is replacing. Running it again gives the same table.
    """
    new = H.with_day(B.leaderboard(B.HASHTAGS, decode(read_feed(spark, data_dir)))
                     ).checkpoint(eager=True)
    days = [r["day"] for r in new.select("day").distinct().collect()]
    schema = board_schema(B.HASHTAGS.key, B.HASHTAGS.total).add("day", DateType())
    stored = spark.read.schema(schema).parquet(table_path).where(F.col("day").isin(days))
    merged = H.replace_batches(stored, new).repartition("day").checkpoint(eager=True)
    sinks.replace_partitions(merged, table_path, ["day"])


def lane_rows(feed: DataFrame, lane: Lane, boards: tuple[B.Board, ...], terms=None,
              lo: datetime | str | None = None, hi: datetime | str | None = None) -> DataFrame:
    """A lane's leaderboard rows in the shared ``(board, date, label, total)`` layout.

    The lane's cap is applied first, then each board's per-batch top 10.
    Optional bounds keep the batch dates in ``[lo, hi]``; whole cap windows
    are read so that the cap sees every row of the windows it decides.
    """
    if lo is not None or hi is not None:
        feed = feed.where(whole_windows(lane, lo, hi))
    posts = decode(I.admitted_in_one_pass(feed, lane))
    occurrences = K.labelled_occurrences(posts, tuple(b.name for b in boards), terms or ())
    counts = (occurrences.groupBy(F.col("analytic").alias("board"),
                                  bucket_end("ts", lane.batch_seconds).alias("date"), "label")
                         .agg(F.count(F.lit(1)).alias("total")))
    rows = (counts.withColumn("_rank", B.rank_within(["board", "date"], "label", "total"))
                  .where(F.col("_rank") <= BOARD_TOP_K).drop("_rank"))
    if lo is not None:
        rows = rows.where(F.col("date") >= ts_lit(lo))
    if hi is not None:
        rows = rows.where(F.col("date") <= ts_lit(hi))
    return rows


def whole_windows(lane: Lane, lo: datetime | str | None, hi: datetime | str | None):
    """A ``ts`` filter keeping every cap window that holds a batch date in ``[lo, hi]``.

    A batch ending at ``d`` lies in the cap window ending at or after ``d``,
    so the windows needed start at the window of ``lo - batch`` and end with
    the window holding ``hi``. Whole windows are kept so the cap is exact.
    """
    w = lane.cap_window_seconds * 1_000_000
    cond = F.lit(True)
    if lo is not None:
        first = micros(lo) - lane.batch_seconds * 1_000_000
        cond = cond & (F.col("ts") >= F.timestamp_micros(F.lit(first - first % w)))
    if hi is not None:
        last = micros(hi)
        cond = cond & (F.col("ts") < F.timestamp_micros(F.lit(last - last % w + w)))
    return cond


def backfill_fast_lane(spark: SparkSession, data_dir: str, lo: datetime | str | None = None,
                       hi: datetime | str | None = None) -> DataFrame:
    """The fast lane's hashtag and keyword rows rebuilt from the stored feed."""
    return lane_rows(read_feed(spark, data_dir), FAST_LANE, (B.HASHTAGS, B.KEYWORDS),
                     lo=lo, hi=hi)


def backfill_slow_lane(spark: SparkSession, data_dir: str, lo: datetime | str | None = None,
                       hi: datetime | str | None = None) -> DataFrame:
    """The slow lane's author and watchlist rows rebuilt from the stored feed."""
    terms = K.load_terms(read_watch_terms(spark, data_dir))
    return lane_rows(read_feed(spark, data_dir), SLOW_LANE, (B.AUTHORS, B.WATCHLIST), terms,
                     lo=lo, hi=hi)


def replace_dates(spark: SparkSession, rows: DataFrame, board: B.Board, table_path: str,
                  lo: datetime | str | None, hi: datetime | str | None) -> None:
    """Replace the dates in ``[lo, hi]`` of a day-partitioned board table.

    Day partitions touched by the range are rewritten whole: their rows
    outside the range are kept, their rows inside it replaced by ``rows``.
    A day that is left without rows is overwritten with an empty file.
    A rerun writes the same table.
    """
    new = B.from_labelled(board, rows).withColumn("day", utc_day("date"))
    in_range = F.lit(True)
    if lo is not None:
        in_range = in_range & (F.col("date") >= ts_lit(lo))
    if hi is not None:
        in_range = in_range & (F.col("date") <= ts_lit(hi))
    existing = read_existing(spark, table_path, schema=board_schema(board.key, board.total))
    if existing is None:
        sinks.replace_partitions(new, table_path, ["day"])
        return
    existing = existing.withColumn("day", utc_day("date"))
    days = new.select("day").union(existing.where(in_range).select("day")).distinct()
    kept = existing.where(~in_range).join(days, "day", "left_semi")
    rewrite_days(kept.unionByName(new.select(*kept.columns)), days, table_path)


def rewrite_days(rows: DataFrame, days: DataFrame, table_path: str) -> None:
    """Make ``rows`` the whole content of ``days`` in a day-partitioned table.

    ``rows`` may be read from that table: they are checkpointed first.
    """
    merged = rows.checkpoint(eager=True)
    emptied = days.join(merged.select("day").distinct(), "day", "left_anti").collect()
    sinks.replace_partitions(merged, table_path, ["day"])
    for row in emptied:
        merged.drop("day").limit(0).write.mode("overwrite").parquet(
            f"{table_path.rstrip('/')}/day={row['day'].isoformat()}")


def write_backfill(spark: SparkSession, rows: DataFrame, boards: tuple[B.Board, ...],
                   table_paths: dict[str, str], lo=None, hi=None) -> None:
    """Write backfilled rows, each board to its own table under its own columns."""
    rows = rows.checkpoint(eager=True)
    for b in boards:
        replace_dates(spark, rows, b, table_paths[b.name], lo, hi)


# Reference SQL (DuckDB) of the jobs above, used by the tests.
_STORED_LABELLED = """
  SELECT 'hashtags' AS board, date, hashtag AS label, total_hashtag AS total FROM hashtag_history
  UNION ALL SELECT 'keywords', date, text, total_text FROM keyword_history
  UNION ALL SELECT 'authors', date, user_name, total_participant FROM author_history
  UNION ALL SELECT 'watchlist', date, words, total_word FROM watch_history"""

DISTINCT_STORED_ROWS_SQL = f"SELECT DISTINCT * FROM ({_STORED_LABELLED})"

STORED_ROWS_WITH_DAY_SQL = f"""
SELECT board, date, label, total, CAST(timezone('UTC', date) AS DATE) AS day
FROM ({_STORED_LABELLED})"""

MERGED_HASHTAG_BOARD_SQL = f"""WITH {DECODED_FEED_CTE},{occurrence_ctes()},{board_ctes()}
SELECT hashtag, date, total_hashtag FROM hashtag_history
WHERE date NOT IN (SELECT date FROM hashtag_board)
UNION ALL SELECT hashtag, date, total_hashtag FROM hashtag_board"""


_FAST_BOARDS = """
SELECT 'hashtags' AS board, date, hashtag AS label, total_hashtag AS total FROM hashtag_board
UNION ALL SELECT 'keywords', date, text, total_text FROM keyword_board"""

_SLOW_BOARDS = """
SELECT 'authors' AS board, date, user_name AS label, total_participant AS total FROM author_board
UNION ALL SELECT 'watchlist', date, words, total_word FROM watch_board"""


def lane_boards_sql(lane: Lane, counted: str = "true") -> str:
    """The lane's boards from those admitted messages ``f`` that ``counted`` holds for."""
    admitted = capped_feed_cte("admitted", lane.cap_window_seconds, lane.cap)
    decoded = DECODED_FEED_CTE.replace("FROM feed_messages f", f"FROM admitted f WHERE {counted}")
    boards = _FAST_BOARDS if lane is FAST_LANE else _SLOW_BOARDS
    return f"WITH {admitted},{decoded},{occurrence_ctes()},{board_ctes()}\n{boards}"


FAST_LANE_BOARDS_SQL = lane_boards_sql(FAST_LANE)
SLOW_LANE_BOARDS_SQL = lane_boards_sql(SLOW_LANE)
