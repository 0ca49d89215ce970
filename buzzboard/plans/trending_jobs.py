"""Trending answers computed straight from the stored feed.

The "trailing" jobs reproduce what the lanes and the stored-board reports give
together (per-batch top 10, then summed over the range); the "exact" jobs
count every occurrence with no per-batch cut; the "loss" and "bounds" jobs
measure the difference. A raw ``ts`` filter implied by the range is applied
before decoding, so the Parquet reader skips row groups outside it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.time import in_trailing_range, scan_superset, to_utc, ts_lit, utc_day
from buzzboard.operators import boards as B
from buzzboard.operators import keys as K
from buzzboard.operators import reports as R
from buzzboard.operators import series as S
from buzzboard.operators import sketches as SK
from buzzboard.operators.decode import decode
from buzzboard.operators.ranking import global_row_number
from buzzboard.settings import DAY, HOUR, REPORT_TOP_K
from buzzboard.sources import sinks
from buzzboard.sources.tables import read_feed, read_watch_terms
from buzzboard.plans.duckdb_sql import feed_boards_sql, ts_literal

FEED_HOUR_ANCHOR = "2026-05-04 21:00:00"
FEED_DAY_ANCHOR = "2026-05-05 12:00:00"


def _posts(spark: SparkSession, data_dir: str, anchor=None, lookback: timedelta | None = None,
           batch_seconds: int = 10) -> DataFrame:
    feed = read_feed(spark, data_dir)
    if anchor is not None:
        feed = feed.where(scan_superset("ts", anchor, lookback, batch_seconds))
    return decode(feed)


def _terms(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return K.load_terms(read_watch_terms(spark, data_dir))


def trailing_from_feed(spark: SparkSession, data_dir: str, board: B.Board,
                       anchor: datetime | str, export_path: str | None = None) -> DataFrame:
    """Per-batch top 10 of ``board``, then the top 10 totals over its range."""
    terms = _terms(spark, data_dir) if board is B.WATCHLIST else None
    posts = _posts(spark, data_dir, anchor, board.lookback, board.batch_seconds)
    rows = B.leaderboard(board, posts, terms)
    out = R.report(board, rows, anchor)
    if export_path:
        sinks.export_chart(out, board.key, export_path)
    return out


def hashtags_trailing_hour(spark: SparkSession, data_dir: str,
                           anchor: datetime | str = FEED_HOUR_ANCHOR,
                           export_path: str | None = None) -> DataFrame:
    """Top 10 hashtags in the hour up to ``anchor``, as lane plus report give it."""
    return trailing_from_feed(spark, data_dir, B.HASHTAGS, anchor, export_path)


def keywords_trailing_hour(spark: SparkSession, data_dir: str,
                           anchor: datetime | str = FEED_HOUR_ANCHOR,
                           export_path: str | None = None) -> DataFrame:
    """Top 10 keywords in the hour up to ``anchor``, as lane plus report give it."""
    return trailing_from_feed(spark, data_dir, B.KEYWORDS, anchor, export_path)


def authors_trailing_day(spark: SparkSession, data_dir: str,
                         anchor: datetime | str = FEED_DAY_ANCHOR,
                         export_path: str | None = None) -> DataFrame:
    """Top 10 display names in the day up to ``anchor``, as lane plus report give it."""
    return trailing_from_feed(spark, data_dir, B.AUTHORS, anchor, export_path)


def watchlist_trailing_day(spark: SparkSession, data_dir: str,
                           anchor: datetime | str = FEED_DAY_ANCHOR,
                           export_path: str | None = None) -> DataFrame:
    """Watchlist totals in the day up to ``anchor``, each batch stored once."""
    return trailing_from_feed(spark, data_dir, B.WATCHLIST, anchor, export_path)


def exact_in_range(spark: SparkSession, data_dir: str, board: B.Board,
                   anchor: datetime | str) -> DataFrame:
    """Occurrences of ``board`` whose batch date lies in the range up to ``anchor``."""
    terms = _terms(spark, data_dir) if board is B.WATCHLIST else None
    posts = _posts(spark, data_dir, anchor, board.lookback, board.batch_seconds)
    occ = B.board_occurrences(board, posts, terms)
    return occ.where(in_trailing_range("date", anchor, board.lookback))


def exact_report(spark: SparkSession, data_dir: str, board: B.Board,
                 anchor: datetime | str, k: int = REPORT_TOP_K) -> DataFrame:
    occ = exact_in_range(spark, data_dir, board, anchor)
    totals = occ.groupBy(board.key).agg(F.count(F.lit(1)).alias("total_global"))
    return R.top_k(totals, board.key, k=k)


def exact_hashtag_report(spark: SparkSession, data_dir: str,
                         anchor: datetime | str = FEED_HOUR_ANCHOR) -> DataFrame:
    """Exact top 10 first hashtags in the hour up to ``anchor``."""
    return exact_report(spark, data_dir, B.HASHTAGS, anchor)


def exact_keyword_report(spark: SparkSession, data_dir: str,
                         anchor: datetime | str = FEED_HOUR_ANCHOR) -> DataFrame:
    """Exact top 10 keywords in the hour up to ``anchor``."""
    return exact_report(spark, data_dir, B.KEYWORDS, anchor)


def exact_author_report(spark: SparkSession, data_dir: str,
                        anchor: datetime | str = FEED_DAY_ANCHOR) -> DataFrame:
    """Exact top 10 display names in the day up to ``anchor``."""
    return exact_report(spark, data_dir, B.AUTHORS, anchor)


def truncation_loss(spark: SparkSession, data_dir: str, board: B.Board,
                    anchor: datetime | str) -> DataFrame:
    """Exact totals against what survives the per-batch top 10, per key.

    The exact counts are computed once; the kept counts are the rows of those
    counts that survive the per-date cut, so the feed is decoded once.
    """
    terms = _terms(spark, data_dir) if board is B.WATCHLIST else None
    posts = _posts(spark, data_dir, anchor, board.lookback, board.batch_seconds)
    counts = (B.count_per_batch(B.board_occurrences(board, posts, terms), board.key, board.total)
               .where(in_trailing_range("date", anchor, board.lookback)))
    kept_rows = B.top_k_per_batch(counts, board.key, board.total)
    exact = counts.groupBy(board.key).agg(F.sum(board.total).cast("bigint").alias("exact"))
    kept = kept_rows.groupBy(board.key).agg(F.sum(board.total).cast("bigint").alias("kept"))
    both = (exact.join(kept, board.key, "left")
                 .select(board.key, "exact", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))
    both = both.withColumn("lost", F.col("exact") - F.col("kept"))
    key = F.col(board.key).asc()
    both = global_row_number(both, [F.col("exact").desc(), key], "exact_rank")
    both = global_row_number(both, [F.col("kept").desc(), key], "kept_rank")
    return both.select(board.key, "exact", "kept", "lost", "exact_rank", "kept_rank")


def truncation_loss_report(spark: SparkSession, data_dir: str,
                           anchor: datetime | str = FEED_HOUR_ANCHOR) -> DataFrame:
    """Per hashtag in the trailing hour: exact total, kept total and the loss."""
    return truncation_loss(spark, data_dir, B.HASHTAGS, anchor)


def truncation_loss_keywords(spark: SparkSession, data_dir: str,
                             anchor: datetime | str = FEED_HOUR_ANCHOR) -> DataFrame:
    """Per keyword in the trailing hour: exact total, kept total and the loss."""
    return truncation_loss(spark, data_dir, B.KEYWORDS, anchor)


def board_series(spark: SparkSession, data_dir: str, board: B.Board,
                 grid_seconds: int) -> DataFrame:
    """Top 10 of the trailing range at every grid anchor of the feed."""
    terms = _terms(spark, data_dir) if board is B.WATCHLIST else None
    rows = B.leaderboard(board, _posts(spark, data_dir), terms)
    return S.grid_series(rows, board.key, board.total, grid_seconds, board.lookback)


def hourly_hashtag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every whole hour, the trailing-hour top 10 hashtags."""
    return board_series(spark, data_dir, B.HASHTAGS, 3_600)


def hourly_keyword_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every whole hour, the trailing-hour top 10 keywords."""
    return board_series(spark, data_dir, B.KEYWORDS, 3_600)


def daily_author_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every UTC midnight, the trailing-day top 10 display names."""
    return board_series(spark, data_dir, B.AUTHORS, 86_400)


def daily_watchlist_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every UTC midnight, the trailing-day watchlist totals."""
    return board_series(spark, data_dir, B.WATCHLIST, 86_400)


def daily_keyword_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every UTC midnight, the top 10 keywords of the trailing day.

    Built like the hourly keyword series (per-batch top 10 first, inclusive
    range, totals summed) with a one-day lookback, for day-level dashboards.
    """
    rows = B.leaderboard(B.KEYWORDS, _posts(spark, data_dir))
    return S.grid_series(rows, "text", "total_text", 86_400, DAY)


def daily_hashtag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every UTC midnight, the top 10 first hashtags of the trailing day.

    Per-batch top 10 first, inclusive one-day range, totals summed; the
    day-level companion of the hourly hashtag series.
    """
    rows = B.leaderboard(B.HASHTAGS, _posts(spark, data_dir))
    return S.grid_series(rows, "hashtag", "total_hashtag", 86_400, DAY)


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each first hashtag was first counted, and the batch where it peaked.

    Exact counts per 10-second batch (no cut); per hashtag: the first batch
    date, the batch date of its highest count (earliest on ties), that count,
    and its total over the feed. Every step is a partial aggregate, so a hot
    hashtag costs one row per task before the shuffle.
    """
    counts = B.uncut_counts(B.HASHTAGS, _posts(spark, data_dir))
    peak = F.struct(F.col("total_hashtag").alias("n"), (-F.unix_micros("date")).alias("t"),
                    F.col("date").alias("d"))
    return (counts.groupBy("hashtag")
                  .agg(F.min("date").alias("first_date"), F.max(peak).alias("_peak"),
                       F.sum("total_hashtag").cast("bigint").alias("total"))
                  .select("hashtag", "first_date", F.col("_peak.d").alias("peak_date"),
                          F.col("_peak.n").alias("peak_count"), "total"))


def author_share_of_voice(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the share of counted messages sent by the ``k`` busiest names.

    Messages count as for the author board (names of at least three code
    points, exactly as written, delete key or not). ``top_messages`` is the
    sum of the ``k`` highest per-name counts of the day (ties by name),
    ``messages`` all counted messages, ``share`` their ratio. The per-day cut
    is planned with a partial group limit, so a day with many names never
    gathers them in one task.
    """
    names = K.author_occurrences(_posts(spark, data_dir)).select(
        utc_day("ts").alias("day"), "user_name")
    per_name = names.groupBy("day", "user_name").agg(F.count(F.lit(1)).alias("n"))
    totals = per_name.groupBy("day").agg(F.sum("n").cast("bigint").alias("messages"))
    top = (R.ranked(per_name, "user_name", "n", "day", k)
             .groupBy("day").agg(F.sum("n").cast("bigint").alias("top_messages")))
    return (top.join(totals, "day")
               .select("day", "top_messages", "messages",
                       (F.col("top_messages") / F.col("messages")).alias("share")))


def hashtag_risers(spark: SparkSession, data_dir: str,
                   anchor: datetime | str = FEED_HOUR_ANCHOR, k: int = 10) -> DataFrame:
    """The hashtags whose exact count grew most from the prior hour to the last."""
    hi = to_utc(anchor)
    mid, lo = hi - HOUR, hi - 2 * HOUR
    posts = _posts(spark, data_dir, hi, 2 * HOUR, B.HASHTAGS.batch_seconds)
    occ = B.board_occurrences(B.HASHTAGS, posts)
    d = F.col("date")
    last = (d > ts_lit(mid)) & (d <= ts_lit(hi))
    prior = (d > ts_lit(lo)) & (d <= ts_lit(mid))
    counts = (occ.where(prior | last)
                 .groupBy("hashtag")
                 .agg(F.count(F.when(last, 1)).cast("bigint").alias("last_hour"),
                      F.count(F.when(prior, 1)).cast("bigint").alias("prior_hour")))
    growth = counts.withColumn("growth", F.col("last_hour") - F.col("prior_hour"))
    return (growth.where(F.col("last_hour") > 0)
                  .orderBy(F.col("growth").desc(), F.col("hashtag").asc()).limit(k))


def approx_top_hashtags_hour(spark: SparkSession, data_dir: str,
                             anchor: datetime | str = FEED_HOUR_ANCHOR) -> DataFrame:
    """Approximate top 10 first hashtags in the trailing hour, from a sketch."""
    occ = exact_in_range(spark, data_dir, B.HASHTAGS, anchor)
    return SK.approx_top(occ, "hashtag")


def approx_top_keywords_hour(spark: SparkSession, data_dir: str,
                             anchor: datetime | str = FEED_HOUR_ANCHOR) -> DataFrame:
    """Approximate top 10 keywords in the trailing hour, from a sketch."""
    occ = exact_in_range(spark, data_dir, B.KEYWORDS, anchor)
    return SK.approx_top(occ, "text")


def approx_distinct_authors_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct display names per UTC day."""
    names = (K.author_occurrences(_posts(spark, data_dir))
             .select(utc_day("ts").alias("day"), "user_name"))
    return SK.approx_distinct_per(names, "day", "user_name", "est_authors")


# Reference SQL (DuckDB) of the jobs above, used by the tests.
_HOUR_LO, _HOUR_HI = ts_literal("2026-05-04 20:00:00"), ts_literal("2026-05-04 21:00:00")
_DAY_LO, _DAY_HI = ts_literal("2026-05-04 12:00:00"), ts_literal("2026-05-05 12:00:00")


def _summed(source: str, key: str, total: str, lo: str, hi: str) -> str:
    return feed_boards_sql(f"""
SELECT {key}, CAST(sum({total}) AS BIGINT) AS total_global FROM {source}
WHERE date BETWEEN {lo} AND {hi} GROUP BY {key}
ORDER BY total_global DESC, {key} LIMIT 10""")


HASHTAGS_TRAILING_HOUR_SQL = _summed("hashtag_board", "hashtag", "total_hashtag",
                                     _HOUR_LO, _HOUR_HI)
KEYWORDS_TRAILING_HOUR_SQL = _summed("keyword_board", "text", "total_text", _HOUR_LO, _HOUR_HI)
AUTHORS_TRAILING_DAY_SQL = _summed("author_board", "user_name", "total_participant",
                                   _DAY_LO, _DAY_HI)
WATCHLIST_TRAILING_DAY_SQL = _summed("watch_board", "words", "total_word", _DAY_LO, _DAY_HI)
EXACT_HASHTAGS_HOUR_SQL = _summed("hashtag_counts", "hashtag", "total_hashtag",
                                  _HOUR_LO, _HOUR_HI)
EXACT_KEYWORDS_HOUR_SQL = _summed("keyword_counts", "text", "total_text", _HOUR_LO, _HOUR_HI)
EXACT_AUTHORS_DAY_SQL = _summed("author_counts", "user_name", "total_participant",
                                _DAY_LO, _DAY_HI)


def _loss_sql(counts: str, board: str, key: str, total: str) -> str:
    return feed_boards_sql(f"""
, ex AS (SELECT {key}, CAST(sum({total}) AS BIGINT) AS exact FROM {counts}
         WHERE date BETWEEN {_HOUR_LO} AND {_HOUR_HI} GROUP BY {key}),
  kp AS (SELECT {key}, CAST(sum({total}) AS BIGINT) AS kept FROM {board}
         WHERE date BETWEEN {_HOUR_LO} AND {_HOUR_HI} GROUP BY {key}),
  j AS (SELECT ex.{key}, exact, coalesce(kept, 0) AS kept FROM ex LEFT JOIN kp USING ({key}))
SELECT {key}, exact, kept, exact - kept AS lost,
       CAST(row_number() OVER (ORDER BY exact DESC, {key}) AS INTEGER) AS exact_rank,
       CAST(row_number() OVER (ORDER BY kept DESC, {key}) AS INTEGER) AS kept_rank
FROM j""")


HASHTAG_TRUNCATION_LOSS_SQL = _loss_sql("hashtag_counts", "hashtag_board", "hashtag",
                                        "total_hashtag")
KEYWORD_TRUNCATION_LOSS_SQL = _loss_sql("keyword_counts", "keyword_board", "text", "total_text")


def _series_sql(board: str, key: str, total: str, grid: str) -> str:
    step = "INTERVAL 1 HOUR" if grid == "hour" else "INTERVAL 1 DAY"
    return feed_boards_sql(f"""
SELECT anchor, CAST(rank AS INTEGER) AS rank, {key}, total_global FROM (
  SELECT anchor, {key}, total_global,
         row_number() OVER (PARTITION BY anchor ORDER BY total_global DESC, {key}) AS rank
  FROM (SELECT a.anchor, {key}, CAST(sum({total}) AS BIGINT) AS total_global
        FROM {board} b,
             (SELECT unnest(generate_series(
                 timezone('UTC', date_trunc('{grid}', timezone('UTC', min(date)))),
                 timezone('UTC', date_trunc('{grid}', timezone('UTC', max(date)))) + {step} * 2,
                 {step})) AS anchor FROM {board}) a
        WHERE b.date BETWEEN a.anchor - {step} AND a.anchor
        GROUP BY a.anchor, {key}))
WHERE rank <= 10""")


HOURLY_HASHTAG_TOP10_SQL = _series_sql("hashtag_board", "hashtag", "total_hashtag", "hour")
HOURLY_KEYWORD_TOP10_SQL = _series_sql("keyword_board", "text", "total_text", "hour")
DAILY_AUTHOR_TOP10_SQL = _series_sql("author_board", "user_name", "total_participant", "day")
DAILY_WATCHLIST_TOP10_SQL = _series_sql("watch_board", "words", "total_word", "day")

HASHTAG_RISERS_SQL = feed_boards_sql(f"""
SELECT hashtag, last_hour, prior_hour, last_hour - prior_hour AS growth FROM (
  SELECT hashtag,
         count(*) FILTER (WHERE date > {_HOUR_LO} AND date <= {_HOUR_HI}) AS last_hour,
         count(*) FILTER (WHERE date > {ts_literal("2026-05-04 19:00:00")}
                          AND date <= {_HOUR_LO}) AS prior_hour
  FROM hashtag_occ GROUP BY hashtag)
WHERE last_hour > 0 ORDER BY growth DESC, hashtag LIMIT 10""")

DAILY_KEYWORD_TOP10_SQL = _series_sql("keyword_board", "text", "total_text", "day")

DAILY_HASHTAG_TOP10_SQL = _series_sql("hashtag_board", "hashtag", "total_hashtag", "day")

HASHTAG_FIRST_SEEN_SQL = feed_boards_sql("""
SELECT hashtag, min(date) AS first_date,
       arg_max(date, total_hashtag * 1e12 - epoch(date)) AS peak_date,
       max(total_hashtag) AS peak_count, CAST(sum(total_hashtag) AS BIGINT) AS total
FROM hashtag_counts GROUP BY hashtag""")

AUTHOR_SHARE_OF_VOICE_SQL = feed_boards_sql("""
, per_name AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, user_name, count(*) AS n
               FROM author_occ GROUP BY ALL),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, user_name) AS r
             FROM per_name)
SELECT day, CAST(sum(n) FILTER (WHERE r <= 10) AS BIGINT) AS top_messages,
       CAST(sum(n) AS BIGINT) AS messages,
       sum(n) FILTER (WHERE r <= 10) / sum(n) AS share
FROM ranked GROUP BY day""")

DISTINCT_AUTHORS_PER_DAY_SQL = feed_boards_sql("""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT user_name) AS est_authors
FROM author_occ GROUP BY 1""")
