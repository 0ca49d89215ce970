"""Leaderboard jobs over the stored feed: per-batch top 10 and exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzboard.operators import boards as B
from buzzboard.operators import keys as K
from buzzboard.operators.decode import decode
from buzzboard.sources.tables import read_feed, read_watch_terms
from buzzboard.plans.duckdb_sql import feed_boards_sql, sql_bucket_end


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(read_feed(spark, data_dir))


def terms(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return K.load_terms(read_watch_terms(spark, data_dir))


def hashtag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second batch, the 10 most frequent first hashtags."""
    return B.leaderboard(B.HASHTAGS, posts(spark, data_dir))


def keyword_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second batch, the 10 most frequent keywords."""
    return B.leaderboard(B.KEYWORDS, posts(spark, data_dir))


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 240-second batch, the 10 display names that posted most."""
    return B.leaderboard(B.AUTHORS, posts(spark, data_dir))


def watchlist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 240-second batch, watchlist term counts, stored once per batch."""
    return B.leaderboard(B.WATCHLIST, posts(spark, data_dir), terms(spark, data_dir))


def hashtag_counts_uncut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every first hashtag per 10-second batch."""
    return B.uncut_counts(B.HASHTAGS, posts(spark, data_dir))


def keyword_counts_uncut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every keyword per 10-second batch."""
    return B.uncut_counts(B.KEYWORDS, posts(spark, data_dir))


def author_counts_uncut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact message count of every display name per 240-second batch."""
    return B.uncut_counts(B.AUTHORS, posts(spark, data_dir))


def watchlist_legacy_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist rows repeated once per post with text, as the legacy table holds them."""
    return B.legacy_watchlist_rows(posts(spark, data_dir), terms(spark, data_dir))


# Reference SQL (DuckDB) of the jobs above, used by the tests.
HASHTAG_TOP10_PER_BATCH_SQL = feed_boards_sql("SELECT * FROM hashtag_board")
KEYWORD_TOP10_PER_BATCH_SQL = feed_boards_sql("SELECT * FROM keyword_board")
AUTHOR_TOP10_PER_BATCH_SQL = feed_boards_sql("SELECT * FROM author_board")
WATCHLIST_TOP10_PER_BATCH_SQL = feed_boards_sql("SELECT * FROM watch_board")
HASHTAG_COUNTS_PER_BATCH_SQL = feed_boards_sql("SELECT * FROM hashtag_counts")
KEYWORD_COUNTS_PER_BATCH_SQL = feed_boards_sql("SELECT * FROM keyword_counts")
AUTHOR_COUNTS_PER_BATCH_SQL = feed_boards_sql("SELECT * FROM author_counts")
LEGACY_WATCHLIST_ROWS_SQL = feed_boards_sql(f"""
SELECT w.words, w.date, w.total_word
FROM watch_board w
JOIN (SELECT {sql_bucket_end('ts', 240)} AS date, count(*) AS n
      FROM posts WHERE text IS NOT NULL GROUP BY 1) c USING (date),
     range(c.n) r(i)""")
