"""Jobs over the raw feed: decoding, quarantine, dedup, health and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzboard.operators import decode as D
from buzzboard.operators import feed as FD
from buzzboard.operators import keys as K
from buzzboard.sources import sinks
from buzzboard.sources.tables import read_feed, read_watch_terms
from buzzboard.plans.duckdb_sql import (DECODED_FEED_CTE, feed_boards_sql, full_upper,
                                        sql_bucket_end)


def decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed posts table: one row per feed message, corrupt rows flagged."""
    return D.typed_posts(read_feed(spark, data_dir))


def write_posts_table(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the typed posts table; bad messages are flagged, never fatal."""
    sinks.overwrite_table(decode_feed(spark, data_dir), out_path)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not one JSON object, with the reason."""
    return D.quarantine(read_feed(spark, data_dir))


def write_quarantine(spark: SparkSession, data_dir: str, out_path: str) -> None:
    sinks.overwrite_table(quarantine_bad_messages(spark, data_dir), out_path)


def dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with redelivered copies removed, each ``(shard, pos)`` once."""
    return FD.dedup_feed(read_feed(spark, data_dir))


def write_dedup_feed(spark: SparkSession, data_dir: str, out_path: str) -> None:
    sinks.overwrite_table(dedup_feed(spark, data_dir), out_path)


def dedup_posts_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post id once, at its first arrival."""
    return FD.dedup_posts(read_feed(spark, data_dir))


def write_dedup_posts(spark: SparkSession, data_dir: str, out_path: str) -> None:
    sinks.overwrite_table(dedup_posts_by_id(spark, data_dir), out_path)


def feed_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second batch: messages by kind, as a lane health view."""
    return FD.batch_stats(read_feed(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than 10 s behind the latest timestamp seen before them."""
    return FD.late_messages(read_feed(spark, data_dir))


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without the posts that delete notices name."""
    return FD.purge_deleted(read_feed(spark, data_dir))


def write_purged_feed(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the purged feed as a table of its own."""
    sinks.overwrite_table(purge_deleted_posts(spark, data_dir), out_path)


def publish_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON messages re-encoded as keyless ASCII-only records."""
    return FD.published_records(read_feed(spark, data_dir))


def write_published(records: DataFrame, out_path: str) -> None:
    """Write records without a key, one JSON document per line, to a lane folder."""
    records.select("value").write.mode("append").text(out_path)


def publish_to_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish records without a key to a Kafka topic (needs the Kafka connector)."""
    (records.select("value").write.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated token of every post text, with its position."""
    return K.tokenize(D.decode(read_feed(spark, data_dir)))


def key_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``(analytic, label)`` occurrences of all four boards, decoded once."""
    terms = K.load_terms(read_watch_terms(spark, data_dir))
    return K.key_occurrences(D.decode(read_feed(spark, data_dir)), terms)


def first_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per countable post with its first hashtag and batch time."""
    return K.first_hashtags(D.decode(read_feed(spark, data_dir)))


# Reference SQL (DuckDB) of the jobs above, used by the tests.
DECODED_POSTS_SQL = f"""WITH {DECODED_FEED_CTE}
SELECT seq, ts, post_id, text, user_name, hashtags, is_delete, is_corrupt FROM posts"""

QUARANTINED_MESSAGES_SQL = f"""WITH {DECODED_FEED_CTE}
SELECT seq, shard, pos, ts, value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = ''
              THEN 'blank'
            WHEN NOT is_json THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM posts WHERE is_corrupt"""

FIRST_ARRIVALS_SQL = """
SELECT seq, shard, pos, ts, msg_key, value FROM feed_messages
QUALIFY row_number() OVER (PARTITION BY shard, pos ORDER BY seq) = 1"""

FIRST_POSTS_BY_ID_SQL = f"""WITH {DECODED_FEED_CTE}
SELECT seq, ts, post_id, value FROM posts
WHERE NOT is_corrupt AND NOT is_delete AND post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq) = 1"""

BATCH_MESSAGE_KINDS_SQL = f"""WITH {DECODED_FEED_CTE}
SELECT {sql_bucket_end('ts', 10)} AS date,
       count(*) AS messages,
       count(*) FILTER (WHERE NOT is_corrupt AND NOT is_delete AND text IS NOT NULL) AS posts,
       count(*) FILTER (WHERE NOT is_corrupt AND is_delete) AS deletes,
       count(*) FILTER (WHERE is_corrupt) AS corrupt,
       count(*) FILTER (WHERE NOT is_corrupt AND NOT is_delete AND text IS NULL) AS other
FROM posts GROUP BY 1"""

LATE_ARRIVALS_SQL = """
SELECT seq, ts, max_seen, (epoch_us(max_seen) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                    AND 1 PRECEDING) AS max_seen
      FROM feed_messages)
WHERE (epoch_us(max_seen) - epoch_us(ts)) / 1e6 > 10"""

FEED_WITHOUT_DELETED_POSTS_SQL = f"""WITH {DECODED_FEED_CTE},
named AS (
  SELECT CASE WHEN is_obj AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(value, '$.delete.status.id') AS BIGINT) END AS id
  FROM decoded)
SELECT seq, shard, pos, ts, msg_key, value FROM posts
WHERE post_id IS NULL OR post_id NOT IN (SELECT id FROM named WHERE id IS NOT NULL)"""

POST_TOKENS_SQL = f"""WITH {DECODED_FEED_CTE},
_split AS (SELECT seq, string_split(text, ' ') AS toks FROM posts WHERE text IS NOT NULL)
SELECT seq, CAST(unnest(range(len(toks))) AS INTEGER) AS token_pos,
       unnest(toks) AS token, {full_upper('unnest(toks)')} AS token_upper
FROM _split"""

KEY_OCCURRENCES_SQL = feed_boards_sql(f"""
SELECT seq, analytic, label, {sql_bucket_end('ts', 10)} AS fast_date,
       {sql_bucket_end('ts', 240)} AS slow_date
FROM (SELECT seq, 'hashtags' AS analytic, hashtag AS label, ts FROM hashtag_occ
      UNION ALL SELECT seq, 'keywords', text, ts FROM keyword_occ
      UNION ALL SELECT seq, 'authors', user_name, ts FROM author_occ
      UNION ALL SELECT seq, 'watchlist', words, ts FROM watch_occ)""")

FIRST_HASHTAGS_SQL = feed_boards_sql("SELECT seq, hashtag, ts, date FROM hashtag_occ")
