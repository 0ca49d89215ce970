"""Per-batch counting and the stored top-k leaderboards.

A leaderboard keeps, for every batch time ``date``, the keys with the highest
counts, ties broken by key in ascending code-point order. The count is a
partial-then-final hash aggregate; the per-date cut is a ``row_number`` window
that Spark plans with a partial group limit before the shuffle, so only the
top candidates of each partition move.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.functions.time import bucket_end
from buzzboard.operators import keys as K
from buzzboard.settings import BOARD_TOP_K, DAY, FAST_LANE, HOUR, SLOW_LANE


@dataclass(frozen=True)
class Board:
    """One analytic: its stored table layout, batch length and report lookback."""

    name: str
    key: str
    total: str
    history_table: str
    batch_seconds: int
    lookback: timedelta


HASHTAGS = Board("hashtags", "hashtag", "total_hashtag", "hashtag_history",
                 FAST_LANE.batch_seconds, HOUR)
KEYWORDS = Board("keywords", "text", "total_text", "keyword_history",
                 FAST_LANE.batch_seconds, HOUR)
AUTHORS = Board("authors", "user_name", "total_participant", "author_history",
                SLOW_LANE.batch_seconds, DAY)
WATCHLIST = Board("watchlist", "words", "total_word", "watch_history",
                  SLOW_LANE.batch_seconds, DAY)
BOARDS = (HASHTAGS, KEYWORDS, AUTHORS, WATCHLIST)
BOARDS_BY_NAME = {b.name: b for b in BOARDS}


def count_per_batch(occurrences: DataFrame, key: str, total: str,
                    date: str = "date") -> DataFrame:
    """Occurrences counted per ``(date, key)``; repeats all count."""
    return (occurrences.groupBy(date, key).agg(F.count(F.lit(1)).alias(total))
                       .select(key, date, total))


def rank_within(partition: str | list[str], key: str, total: str) -> Column:
    """Rank by ``total`` descending, then ``key`` ascending, inside a partition."""
    parts = [partition] if isinstance(partition, str) else partition
    w = Window.partitionBy(*parts).orderBy(F.col(total).desc(), F.col(key).asc())
    return F.row_number().over(w)


def top_k_per_batch(counts: DataFrame, key: str, total: str, k: int | None = BOARD_TOP_K,
                    date: str = "date") -> DataFrame:
    """The ``k`` highest counts of every batch; ``k=None`` keeps every row."""
    if k is None:
        return counts
    return (counts.withColumn("_rank", rank_within(date, key, total))
                  .where(F.col("_rank") <= k).drop("_rank"))


def board_occurrences(board: Board, posts: DataFrame, terms: K.Terms | None = None,
                      batch_seconds: int | None = None) -> DataFrame:
    """The occurrences a board counts, as ``(seq, <key>, ts, date)``."""
    b = batch_seconds or board.batch_seconds
    if board.name == "hashtags":
        return K.first_hashtags(posts, b)
    if board.name == "keywords":
        return K.keyword_occurrences(posts, b)
    if board.name == "authors":
        return K.author_occurrences(posts, b)
    if terms is None:
        raise ValueError("the watchlist board needs its terms")
    return K.watchlist_occurrences(posts, terms, b)


def uncut_counts(board: Board, posts: DataFrame, terms: K.Terms | None = None) -> DataFrame:
    """Exact count of every key in every batch, with no top-k cut."""
    return count_per_batch(board_occurrences(board, posts, terms), board.key, board.total)


def leaderboard(board: Board, posts: DataFrame, terms: K.Terms | None = None,
                k: int | None = BOARD_TOP_K) -> DataFrame:
    """The stored leaderboard rows ``(<key>, date, <total>)`` of ``posts``."""
    return top_k_per_batch(uncut_counts(board, posts, terms), board.key, board.total, k)


def as_labelled(board: Board, rows: DataFrame) -> DataFrame:
    """Board rows in the shared ``(board, date, label, total)`` layout."""
    return rows.select(F.lit(board.name).alias("board"), "date",
                       F.col(board.key).alias("label"), F.col(board.total).alias("total"))


def from_labelled(board: Board, rows: DataFrame) -> DataFrame:
    """Shared-layout rows of one board back under the board's own column names."""
    return (rows.where(F.col("board") == board.name)
                .select(F.col("label").alias(board.key), "date",
                        F.col("total").alias(board.total)))


def legacy_watchlist_rows(posts: DataFrame, terms: K.Terms,
                          batch_seconds: int = SLOW_LANE.batch_seconds,
                          copies_per_task: int = 100_000) -> DataFrame:
    """Watchlist rows as an older writer stored them: once per post with text.

    Each batch's watchlist rows are repeated ``n`` times, where ``n`` is the
    number of messages with a text in that batch. Batches without a term hit
    give no rows. The copies are made in two steps so that a busy batch does
    not make one task emit all of them: each row is first split into chunks
    of at most ``copies_per_task`` copies, the chunks are spread over tasks,
    and each chunk is then exploded.
    """
    rows = leaderboard(WATCHLIST, posts, terms)
    with_text = (posts.groupBy(bucket_end("ts", batch_seconds).alias("date"))
                      .agg(F.count(F.col("text")).alias("_n"))
                      .where(F.col("_n") > 0))
    c = F.lit(int(copies_per_task))
    chunks = F.sequence(F.lit(0), ((F.col("_n") - 1) / c).cast("bigint"))
    chunked = (rows.join(with_text, "date")
                   .select("words", "date", "total_word", "_n", F.explode(chunks).alias("_chunk")))
    spread = chunked.repartition("words", "date", "_chunk")
    size = F.least(c, F.col("_n") - F.col("_chunk") * c)
    return (spread.select("words", "date", "total_word",
                          F.explode(F.sequence(F.lit(1), size)).alias("_copy"))
                  .drop("_copy"))
