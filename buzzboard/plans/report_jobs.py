"""Reports over the stored leaderboard tables, and the report-request jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.time import parse_anchor
from buzzboard.operators import reports as R
from buzzboard.operators import requests as Q
from buzzboard.operators.boards import AUTHORS, BOARDS, HASHTAGS, KEYWORDS, WATCHLIST, Board
from buzzboard.operators.certainty import certain_answers
from buzzboard.operators.reports import ranked
from buzzboard.settings import ALL_TIME_TOP_K, ALL_TIME_WATCHLIST_TOP_K
from buzzboard.sources import sinks
from buzzboard.sources.tables import read_board, read_report_requests, table_path
from buzzboard.plans.duckdb_sql import report_sql, ts_literal


def stored_board(spark: SparkSession, data_dir: str, board: Board) -> DataFrame:
    """A stored leaderboard table, read as stored."""
    return read_board(spark, table_path(data_dir, board.history_table), board.key, board.total)


def board_report(spark: SparkSession, data_dir: str, board: Board, at_time: str,
                 at_date: str, export_path: str | None = None) -> DataFrame:
    """Top 10 of ``board`` in its trailing range up to the typed anchor."""
    anchor = parse_anchor(at_time, at_date)
    out = R.report(board, stored_board(spark, data_dir, board), anchor)
    if export_path:
        sinks.export_chart(out, board.key, export_path)
    return out


def hashtag_report(spark: SparkSession, data_dir: str, at_time: str = "00:30:00",
                   at_date: str = "2026-03-05", export_path: str | None = None) -> DataFrame:
    """Top 10 hashtags in the hour up to the anchor, from the stored board."""
    return board_report(spark, data_dir, HASHTAGS, at_time, at_date, export_path)


def keyword_report(spark: SparkSession, data_dir: str, at_time: str = "00:30:00",
                   at_date: str = "2026-03-05", export_path: str | None = None) -> DataFrame:
    """Top 10 keywords in the hour up to the anchor, from the stored board."""
    return board_report(spark, data_dir, KEYWORDS, at_time, at_date, export_path)


def author_report(spark: SparkSession, data_dir: str, at_time: str = "12:00:00",
                  at_date: str = "2026-03-05", export_path: str | None = None) -> DataFrame:
    """Top 10 display names in the day up to the anchor, from the stored board."""
    return board_report(spark, data_dir, AUTHORS, at_time, at_date, export_path)


def watchlist_report(spark: SparkSession, data_dir: str, at_time: str = "12:00:00",
                     at_date: str = "2026-03-05", export_path: str | None = None) -> DataFrame:
    """Watchlist totals in the day up to the anchor, from the stored board as it is."""
    return board_report(spark, data_dir, WATCHLIST, at_time, at_date, export_path)


def all_time_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 hashtags over the whole stored history."""
    return R.all_time(HASHTAGS, stored_board(spark, data_dir, HASHTAGS), ALL_TIME_TOP_K)


def all_time_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 keywords over the whole stored history."""
    return R.all_time(KEYWORDS, stored_board(spark, data_dir, KEYWORDS), ALL_TIME_TOP_K)


def all_time_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 display names over the whole stored history."""
    return R.all_time(AUTHORS, stored_board(spark, data_dir, AUTHORS), ALL_TIME_TOP_K)


def all_time_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 watchlist terms over the whole stored history."""
    return R.all_time(WATCHLIST, stored_board(spark, data_dir, WATCHLIST),
                      ALL_TIME_WATCHLIST_TOP_K)


def hashtag_report_bounds(spark: SparkSession, data_dir: str,
                          anchor: datetime | str = "2026-03-05 00:30:00") -> DataFrame:
    """Lower and upper bounds of each hashtag's true count in the trailing hour."""
    return R.stored_bounds(HASHTAGS, stored_board(spark, data_dir, HASHTAGS), anchor)


def keyword_report_bounds(spark: SparkSession, data_dir: str,
                          anchor: datetime | str = "2026-03-05 00:30:00") -> DataFrame:
    """Lower and upper bounds of each keyword's true count in the trailing hour."""
    return R.stored_bounds(KEYWORDS, stored_board(spark, data_dir, KEYWORDS), anchor)


def four_board_snapshot(spark: SparkSession, data_dir: str,
                        anchor: datetime | str = "2026-03-05 00:30:00") -> DataFrame:
    """The four stored-board reports at one anchor, in one table."""
    out = None
    for b in BOARDS:
        rep = R.report(b, stored_board(spark, data_dir, b), anchor)
        part = ranked(rep, b.key, "total_global", [], k=None).select(
            F.lit(b.name).alias("board"), "rank", F.col(b.key).alias("label"),
            F.col("total_global").alias("total"))
        out = part if out is None else out.unionByName(part)
    return out


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored request with its parsed board and anchor, or the reason it fails."""
    return Q.validate(read_report_requests(spark, data_dir))


def write_request_rejects(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write rejected requests with their reason to a rejects table."""
    rejects = validate_report_requests(spark, data_dir).where(F.col("reason").isNotNull())
    sinks.overwrite_table(rejects, out_path)


def report_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid stored request answered with its board's top 10."""
    checked = validate_report_requests(spark, data_dir)
    valid = checked.where(F.col("reason").isNull())
    stored = {b.name: stored_board(spark, data_dir, b) for b in BOARDS}
    return Q.answer(valid, stored)


def certain_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid stored request answered, with the keys that are certain to belong there."""
    valid = validate_report_requests(spark, data_dir).where(F.col("reason").isNull())
    return certain_answers(valid, {b.name: stored_board(spark, data_dir, b) for b in BOARDS})


def write_request_answers(spark: SparkSession, data_dir: str, answers_path: str,
                          rejects_path: str) -> None:
    """Write the answers table and the rejected requests with their reasons."""
    sinks.overwrite_table(report_requests_batch(spark, data_dir), answers_path)
    write_request_rejects(spark, data_dir, rejects_path)


# Reference SQL (DuckDB) of the jobs above, used by the tests.
HASHTAGS_HOUR_TO_0030_SQL = report_sql("hashtag_history", "hashtag", "total_hashtag",
                                       ts_literal("2026-03-04 23:30:00"),
                                       ts_literal("2026-03-05 00:30:00"))
KEYWORDS_HOUR_TO_0030_SQL = report_sql("keyword_history", "text", "total_text",
                                       ts_literal("2026-03-04 23:30:00"),
                                       ts_literal("2026-03-05 00:30:00"))
AUTHORS_DAY_TO_NOON_SQL = report_sql("author_history", "user_name", "total_participant",
                                     ts_literal("2026-03-04 12:00:00"),
                                     ts_literal("2026-03-05 12:00:00"))
WATCHLIST_DAY_TO_NOON_SQL = report_sql("watch_history", "words", "total_word",
                                       ts_literal("2026-03-04 12:00:00"),
                                       ts_literal("2026-03-05 12:00:00"))


def _all_time_sql(table: str, key: str, total: str, k: int) -> str:
    return f"""
SELECT {key}, CAST(sum({total}) AS BIGINT) AS total_global FROM {table}
WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY total_global DESC, {key} LIMIT {k}"""


ALL_TIME_TOP5_HASHTAGS_SQL = _all_time_sql("hashtag_history", "hashtag", "total_hashtag", 5)
ALL_TIME_TOP5_KEYWORDS_SQL = _all_time_sql("keyword_history", "text", "total_text", 5)
ALL_TIME_TOP5_AUTHORS_SQL = _all_time_sql("author_history", "user_name", "total_participant", 5)
ALL_TIME_TOP10_WATCHLIST_SQL = _all_time_sql("watch_history", "words", "total_word", 10)


def _bounds_sql(table: str, key: str, total: str, lo: str, hi: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT * FROM {table} WHERE date BETWEEN {lo} AND {hi}),
     floors AS (SELECT date, CASE WHEN count(DISTINCT {key}) >= 10 THEN min({total})
                                  ELSE 0 END AS fl FROM r GROUP BY date),
     kept AS (SELECT {key}, date, sum({total}) AS stored FROM r
              WHERE {key} IS NOT NULL GROUP BY {key}, date),
     own AS (SELECT {key}, sum(stored) AS low_bound, sum(fl) AS own_fl
             FROM kept JOIN floors USING (date) GROUP BY {key})
SELECT {key}, CAST(low_bound AS BIGINT) AS low_bound,
       CAST(low_bound + (SELECT coalesce(sum(fl), 0) FROM floors) - own_fl AS BIGINT)
         AS high_bound
FROM own"""


HASHTAG_BOUNDS_HOUR_TO_0030_SQL = _bounds_sql("hashtag_history", "hashtag", "total_hashtag",
                                              ts_literal("2026-03-04 23:30:00"),
                                              ts_literal("2026-03-05 00:30:00"))
KEYWORD_BOUNDS_HOUR_TO_0030_SQL = _bounds_sql("keyword_history", "text", "total_text",
                                              ts_literal("2026-03-04 23:30:00"),
                                              ts_literal("2026-03-05 00:30:00"))

FOUR_BOARDS_AT_0030_SQL = f"""
SELECT board, CAST(row_number() OVER (PARTITION BY board ORDER BY total DESC, label)
                   AS INTEGER) AS rank, label, total
FROM (
  SELECT 'hashtags' AS board, hashtag AS label, total_global AS total FROM ({report_sql(
      "hashtag_history", "hashtag", "total_hashtag", ts_literal("2026-03-04 23:30:00"),
      ts_literal("2026-03-05 00:30:00"))})
  UNION ALL
  SELECT 'keywords', text, total_global FROM ({report_sql(
      "keyword_history", "text", "total_text", ts_literal("2026-03-04 23:30:00"),
      ts_literal("2026-03-05 00:30:00"))})
  UNION ALL
  SELECT 'authors', user_name, total_global FROM ({report_sql(
      "author_history", "user_name", "total_participant", ts_literal("2026-03-04 00:30:00"),
      ts_literal("2026-03-05 00:30:00"))})
  UNION ALL
  SELECT 'watchlist', words, total_global FROM ({report_sql(
      "watch_history", "words", "total_word", ts_literal("2026-03-04 00:30:00"),
      ts_literal("2026-03-05 00:30:00"))}))"""

_VALIDATED_REQUESTS_CTE = r"""
_parts AS (
  SELECT request_id,
         lower(regexp_replace(board, '^\s+|\s+$', '', 'g')) AS b,
         regexp_replace(at_date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(at_time, '^\s+|\s+$', '', 'g') AS t
  FROM report_requests
),
validated AS (
  SELECT request_id,
         CASE WHEN b IN ('hashtags', 'keywords', 'authors', 'watchlist') THEN b END AS board_name,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN timezone('UTC', try_strptime(d || ' ' || t, '%Y-%m-%d %H:%M:%S')) END AS anchor
  FROM _parts
)"""

VALIDATED_REQUESTS_SQL = f"""WITH {_VALIDATED_REQUESTS_CTE}
SELECT request_id, board_name, anchor,
       CASE WHEN board_name IS NULL THEN 'board' WHEN anchor IS NULL THEN 'anchor' END AS reason
FROM validated"""

_ASKED_BOARDS_CTE = f"""{_VALIDATED_REQUESTS_CTE},
stored AS (
  SELECT 'hashtags' AS board, hashtag AS label, date, total_hashtag AS total FROM hashtag_history
  UNION ALL SELECT 'keywords', text, date, total_text FROM keyword_history
  UNION ALL SELECT 'authors', user_name, date, total_participant FROM author_history
  UNION ALL SELECT 'watchlist', words, date, total_word FROM watch_history
),
ok AS (
  SELECT request_id, board_name, anchor,
         CASE WHEN board_name IN ('hashtags', 'keywords') THEN INTERVAL 1 HOUR
              ELSE INTERVAL 1 DAY END AS lookback
  FROM validated WHERE board_name IS NOT NULL AND anchor IS NOT NULL
)"""

REQUEST_ANSWERS_SQL = f"""WITH {_ASKED_BOARDS_CTE},
sums AS (
  SELECT request_id, label, CAST(sum(total) AS BIGINT) AS total
  FROM ok JOIN stored s ON s.board = ok.board_name
           AND s.date BETWEEN ok.anchor - ok.lookback AND ok.anchor
  WHERE label IS NOT NULL GROUP BY request_id, label
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, label, total FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total DESC, label) AS rank
  FROM sums) WHERE rank <= 10"""

CERTAIN_ANSWERS_SQL = f"""WITH {_ASKED_BOARDS_CTE},
once AS (SELECT DISTINCT * FROM stored),
dates AS (SELECT board, date, CASE WHEN count(*) >= 10 THEN min(total) ELSE 0 END AS low
          FROM once GROUP BY 1, 2),
keys AS (SELECT board, date, label, sum(total) AS total, any_value(low) AS low
         FROM once JOIN dates USING (board, date) WHERE label IS NOT NULL GROUP BY 1, 2, 3),
hiding AS (SELECT request_id, sum(low) AS hidden FROM ok JOIN dates d ON d.board = ok.board_name
           AND d.date BETWEEN ok.anchor - ok.lookback AND ok.anchor GROUP BY 1),
limits AS (
  SELECT request_id, label, sum(total) AS total, any_value(hidden) AS hidden,
         sum(total) + any_value(hidden) - sum(low) AS most
  FROM ok JOIN hiding USING (request_id) JOIN keys s ON s.board = ok.board_name
       AND s.date BETWEEN ok.anchor - ok.lookback AND ok.anchor
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total DESC, label) AS rank
           FROM limits)
SELECT r.request_id, CAST(r.rank AS INTEGER) AS rank, r.label, CAST(r.total AS BIGINT) AS total,
       r.total > r.hidden AND count(*) FILTER (o.label <> r.label AND o.most >= r.total) < 10
         AS certain
FROM ranked r JOIN limits o USING (request_id) WHERE r.rank <= 10
GROUP BY r.request_id, r.rank, r.label, r.total, r.hidden"""
