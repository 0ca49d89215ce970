"""Properties over generated feeds: layout independence and truncation bounds.

The generated posts are made up for the test.
"""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buzzboard.operators import boards as B
from buzzboard.operators import reports as R
from buzzboard.operators.decode import decode
from buzzboard.sources.tables import FEED_SCHEMA
from tests.helpers import at, feed_rows, post

WORDS = ["swamp", "Drain", "apple", "The", "zebra", "#tag", "ok", "trump", "Trump,", "deep"]
TAGS = ["A", "a", "B", "C", "Ć"]
NAMES = ["Ana", "Al", "José", "  Lee", "Bo b"]


def _feed(seed: int, n: int):
    rnd = random.Random(seed)
    values, stamps = [], []
    for _ in range(n):
        text = " ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(0, 6)))
        tags = [rnd.choice(TAGS) for _ in range(rnd.randrange(0, 3))]
        values.append(rnd.choice([post(text, rnd.choice(NAMES), tags), post(text, None, None),
                                  '{"delete": {"id": 1}}', "{broken"]))
        stamps.append(at(rnd.randrange(0, 90)))
    return feed_rows(values, ts=stamps)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 7))
def test_boards_ignore_row_order_and_partitioning(spark, seed, parts):
    rows = _feed(seed, 80)
    shuffled = list(rows)
    random.Random(seed + 1).shuffle(shuffled)
    a = decode(spark.createDataFrame(rows, FEED_SCHEMA))
    b = decode(spark.createDataFrame(shuffled, FEED_SCHEMA).repartition(parts))
    for board in (B.HASHTAGS, B.KEYWORDS, B.AUTHORS):
        assert _rows(B.leaderboard(board, a, k=3)) == _rows(B.leaderboard(board, b, k=3))


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), k=st.integers(1, 4))
def test_truncated_totals_never_exceed_exact_ones(spark, seed, k):
    posts = decode(spark.createDataFrame(_feed(seed, 80), FEED_SCHEMA))
    for board in (B.HASHTAGS, B.KEYWORDS, B.AUTHORS):
        cut = R.sum_counts(B.leaderboard(board, posts, k=k), board.key, board.total)
        exact = R.sum_counts(B.leaderboard(board, posts, k=None), board.key, board.total)
        joined = cut.join(exact.withColumnRenamed("total_global", "exact"), board.key)
        assert joined.where(F.col("total_global") > F.col("exact")).count() == 0
        assert joined.count() == cut.count()
