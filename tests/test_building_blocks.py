"""Small building blocks: views, projections and the time buckets."""

from __future__ import annotations

from datetime import datetime

from buzzboard.functions.time import bucket_end, ceil_to, utc_day
from buzzboard.operators.decode import decode, drop_deletes, hashtag_lists, post_texts
from buzzboard.operators.sql_view import query_view
from buzzboard.sources.tables import FEED_SCHEMA
from tests.helpers import at, feed_rows, post


def test_projections(spark):
    values = [post("a b", "Ann", ["x", "y"]), '{"delete": {}, "text": "t"}', post("c", None, []),
              "{bad"]
    posts = decode(spark.createDataFrame(feed_rows(values, ts=at(3)), FEED_SCHEMA))
    assert sorted(r["seq"] for r in drop_deletes(posts).collect()) == [1, 3, 4]
    assert sorted(r["text"] for r in post_texts(posts).collect()) == ["a b", "c", "t"]
    assert [r["hashtags"] for r in hashtag_lists(posts).collect()] == [["x", "y"]]


def test_sql_over_a_view(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, n long")
    out = query_view(df, "counts_view", "SELECT k, sum(n) AS s FROM counts_view GROUP BY k")
    assert sorted((r["k"], r["s"]) for r in out.collect()) == [("a", 4), ("b", 2)]


def test_time_buckets_are_epoch_aligned(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 10),), (datetime(2024, 1, 1, 0, 3, 59),),
                                (datetime(2024, 1, 1, 23, 59, 59, 999999),)], "ts timestamp")
    rows = df.select(bucket_end("ts", 10).alias("b10"), bucket_end("ts", 240).alias("b240"),
                     ceil_to("ts", 3600).alias("h"), utc_day("ts").alias("d")).collect()
    assert rows[0]["b10"] == datetime(2024, 1, 1, 0, 0, 20)
    assert rows[1]["b240"] == datetime(2024, 1, 1, 0, 4)
    assert rows[0]["h"] == datetime(2024, 1, 1, 1)
    assert str(rows[2]["d"]) == "2024-01-01"


def test_global_row_number_matches_a_sorted_list(spark):
    import random

    from pyspark.sql import functions as F

    from buzzboard.operators.ranking import global_row_number
    rnd = random.Random(7)
    rows = [(f"k{i}", rnd.choice([1, 2, 3, 50])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, n long")
    out = global_row_number(df, [F.col("n").desc(), F.col("k").asc()], "r", partitions=7)
    got = sorted((r["r"], r["k"]) for r in out.collect())
    want = list(enumerate((k for k, n in sorted(rows, key=lambda x: (-x[1], x[0]))), start=1))
    assert got == want


def test_legacy_rows_spread_copies_in_chunks(spark):
    from buzzboard.operators.boards import legacy_watchlist_rows
    values = [post("SWAMP swamp", "Ann")] * 7 + [post("nothing here", "Bob")] * 3
    posts = decode(spark.createDataFrame(feed_rows(values, ts=at(5)), FEED_SCHEMA))
    rows = legacy_watchlist_rows(posts, ("SWAMP",), copies_per_task=4).collect()
    assert len(rows) == 10 and {(r["words"], r["total_word"]) for r in rows} == {("SWAMP", 14)}


def test_watchlist_tables_and_lists_give_the_same_hits(spark):
    from buzzboard.operators import keys as K
    from buzzboard.sources.tables import WATCH_TERMS_SCHEMA
    terms = spark.createDataFrame([(1, " swamp ", True, at(0)), (2, "DRAIN", True, at(0)),
                                   (3, "zoo", False, at(0))], WATCH_TERMS_SCHEMA)
    values = [post("the Swamp drain SWAMP ß", "Ann"), post("nothing", "Bob")]
    posts = decode(spark.createDataFrame(feed_rows(values, ts=at(5)), FEED_SCHEMA))
    inline, joined = ("DRAIN", "SWAMP"), K.load_terms(terms)
    assert sorted(r["term"] for r in joined.collect()) == ["DRAIN", "SWAMP"]

    def words(t):
        return sorted(r["words"] for r in K.watchlist_occurrences(posts, t).collect())

    assert words(inline) == words(joined) == ["DRAIN", "SWAMP", "SWAMP"]

    def labels(t):
        return sorted((r["analytic"], r["label"]) for r in
                      K.labelled_occurrences(posts, ("authors", "watchlist"), t).collect())

    assert labels(inline) == labels(joined)


def test_empty_inputs_give_empty_results(spark):
    from pyspark.sql import functions as F

    from buzzboard.operators import boards as B
    from buzzboard.operators import feed as FD
    from buzzboard.operators import reports as R
    from buzzboard.operators.intake import cap_per_interval
    from buzzboard.operators.ranking import global_row_number
    empty_feed = spark.createDataFrame([], FEED_SCHEMA)
    assert FD.late_messages(empty_feed).count() == 0
    assert cap_per_interval(empty_feed, 600, 5).count() == 0
    ranked = global_row_number(spark.createDataFrame([], "k string, n long"),
                               [F.col("n").desc(), F.col("k")], "r")
    assert ranked.count() == 0
    board = B.leaderboard(B.HASHTAGS, decode(empty_feed))
    assert R.report(B.HASHTAGS, board, "2024-01-01 00:00:00").count() == 0
