"""Jobs that look behind the counts: who carries a trend, when it bursts, what texts really say."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions import json as J
from buzzboard.operators import boards as B
from buzzboard.operators import keys as K
from buzzboard.operators.bursts import hashtag_bursts as bursts
from buzzboard.operators.decode import decode, post_texts
from buzzboard.operators.forecast import hashtag_forecasts
from buzzboard.operators.hashtag_forms import (merged_spellings, split_hashtags, tag_lists,
                                               text_words)
from buzzboard.operators.names import names_at
from buzzboard.operators.objects import first_tag, object_fields
from buzzboard.operators.phrases import known_phrases, phrase_counts
from buzzboard.operators.reach import accounts_in_ranges, hourly_accounts
from buzzboard.plans.duckdb_sql import DECODED_FEED_CTE
from buzzboard.plans.report_jobs import stored_board
from buzzboard.sources import sinks
from buzzboard.sources.scratch import shared_folder
from buzzboard.sources.tables import read_feed, read_watch_terms


def write_hourly_accounts(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Stores the accounts behind each hashtag and hour as sketches; a rerun replaces its days."""
    posts = object_fields(read_feed(spark, data_dir), hashtag=first_tag,
                          user_id=lambda doc: J.integer_at(doc, "$.user.id"))
    rows = hourly_accounts(posts.where("hashtag IS NOT NULL"))
    sinks.replace_partitions(rows.hint("rebalance", "day").sortWithinPartitions("hashtag"),
                             out_path, ["day"])


def hashtag_reach(spark: SparkSession, data_dir: str, summaries: str | None = None,
                  lengths: Sequence[int] = (1, 24)) -> DataFrame:
    """How many accounts used each hashtag in every range of 1 and of 24 hours.

    The ranges are answered from hourly summaries, which are stored in ``summaries``.
    """
    summaries = summaries or shared_folder(spark, "hourly-accounts")
    write_hourly_accounts(spark, data_dir, summaries)
    stored = spark.read.schema("hashtag string, hour timestamp, accounts binary, day date").parquet(
        summaries)
    return accounts_in_ranges(stored, lengths)


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag ran well above its usual rate, and how strongly."""
    return bursts(K.first_hashtags(decode(read_feed(spark, data_dir))))


def hashtag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag's expected posts in the coming hour, and past forecasts beside what came."""
    return hashtag_forecasts(K.first_hashtags(decode(read_feed(spark, data_dir))))


def watch_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per batch that name a watch term, or a known hashtag in plain words."""
    phrases = known_phrases(read_watch_terms(spark, data_dir),
                            stored_board(spark, data_dir, B.HASHTAGS))
    return phrase_counts(decode(read_feed(spark, data_dir)), phrases)


def delete_notice_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delete notice with the name that its account bore when the notice was sent."""
    feed = read_feed(spark, data_dir)
    notices = object_fields(feed, post_id=lambda doc: J.integer_at(doc, "$.delete.status.id"),
                            account_id=lambda doc: J.integer_at(doc, "$.delete.status.user_id"))
    names = object_fields(feed, account_id=lambda doc: J.integer_at(doc, "$.user.id"),
                          name=lambda doc: J.string_at(doc, "$.user.name"))
    return names_at(notices.where(F.col("post_id").isNotNull()),
                    names.where("account_id IS NOT NULL AND name IS NOT NULL"))


def merge_hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of the feed with its posts, and the main spelling of its variants."""
    return merged_spellings(tag_lists(decode(read_feed(spark, data_dir))))


def hashtag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of the feed split into words that the feed's texts use."""
    posts = decode(read_feed(spark, data_dir))
    return split_hashtags(tag_lists(posts).select(F.explode("tags").alias("hashtag")),
                          text_words(post_texts(posts)))


# Reference SQL (DuckDB), used by the tests.
def _integer(path: str) -> str:
    return (f"CASE WHEN json_type(value, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(value, '{path}') AS BIGINT) END")


NOTICE_AUTHORS_SQL = f"""WITH {DECODED_FEED_CTE},
objects AS MATERIALIZED (SELECT * FROM decoded WHERE is_obj),
names AS (SELECT seq, ts, {_integer('$.user.id')} AS id, user_name
          FROM objects WHERE user_name IS NOT NULL),
notices AS (SELECT seq, ts, {_integer('$.delete.status.id')} AS post_id,
                   {_integer('$.delete.status.user_id')} AS account_id FROM objects)
SELECT n.seq, n.ts, n.post_id, n.account_id, last(a.user_name ORDER BY a.ts, a.seq) AS user_name
FROM notices n LEFT JOIN names a ON a.id = n.account_id AND a.ts <= n.ts
WHERE n.post_id IS NOT NULL GROUP BY 1, 2, 3, 4"""

HASHTAG_ACCOUNTS_SQL = f"""WITH {DECODED_FEED_CTE},
used AS (SELECT first_hashtag AS hashtag, ts, {_integer('$.user.id')} AS id
         FROM posts WHERE first_hashtag IS NOT NULL)
SELECT hashtag, time_bucket(INTERVAL 1 HOUR, ts) + to_hours(CAST(k AS INTEGER)) AS ended, hours,
       count(DISTINCT id) AS accounts
FROM used, (VALUES (1), (24)) l(hours), range(1, 25) r(k)
WHERE id IS NOT NULL AND k <= hours GROUP BY 1, 2, 3"""
