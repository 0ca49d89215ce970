"""Jobs about the stories behind the boards: related hashtags, episodes, influence, questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzboard.operators import boards as B
from buzzboard.operators import keys as K
from buzzboard.operators import stories as S
from buzzboard.operators.decode import decode
from buzzboard.operators.sql_view import query_view
from buzzboard.plans.duckdb_sql import DECODED_FEED_CTE
from buzzboard.plans.report_jobs import stored_board
from buzzboard.sources.tables import read_feed

AUTHORS_PER_HASHTAG = """SELECT hashtag, count(*) AS posts, count(DISTINCT user_name) AS authors
FROM tagged_posts GROUP BY hashtag"""


def sql_over_posts(spark: SparkSession, data_dir: str, sql: str = AUTHORS_PER_HASHTAG) -> DataFrame:
    """The answer to a caller's SQL over the view ``tagged_posts``.

    The view has ``seq, hashtag, ts, user_name, date``, one row per post with a first
    hashtag. SQL that doesn't parse or names unknown columns raises.
    """
    return query_view(K.tagged_posts(decode(read_feed(spark, data_dir))), "tagged_posts", sql)


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often hashtags occur together in posts, and how similar their posts are."""
    return S.related_hashtags(decode(read_feed(spark, data_dir)))


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag trended, for how long and how strongly."""
    return S.trend_episodes(stored_board(spark, data_dir, B.HASHTAGS))


def repost_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by how far their posts are passed on."""
    return S.influence(S.repost_links(read_feed(spark, data_dir)))


# Reference SQL (DuckDB) of the jobs above, used by the tests.
AUTHORS_PER_HASHTAG_SQL = f"""WITH {DECODED_FEED_CTE}
SELECT first_hashtag AS hashtag, count(*) AS posts, count(DISTINCT user_name) AS authors
FROM posts WHERE first_hashtag IS NOT NULL GROUP BY 1"""

HASHTAG_PAIRS_SQL = f"""WITH {DECODED_FEED_CTE},
lists AS MATERIALIZED (
  SELECT row_number() OVER () AS post, list_distinct(hashtags) AS tags
  FROM posts WHERE NOT is_delete AND hashtags IS NOT NULL
),
used AS MATERIALIZED (SELECT post, unnest(tags) AS tag FROM lists),
counts AS (SELECT tag, count(*) AS n FROM used GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
          FROM used a JOIN used b ON a.post = b.post AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, a.n AS posts_a, b.n AS posts_b, p.n AS posts_both,
       p.n / (a.n + b.n - p.n) AS similarity
FROM pairs p JOIN counts a ON a.tag = tag_a JOIN counts b ON b.tag = tag_b"""

HASHTAG_EPISODES_SQL = """
WITH counts AS (
  SELECT hashtag, date, CAST(sum(total_hashtag) AS BIGINT) AS n
  FROM (SELECT DISTINCT hashtag, date, total_hashtag FROM hashtag_history
        WHERE hashtag IS NOT NULL)
  GROUP BY 1, 2),
steps AS (
  SELECT *, CASE WHEN date > lag(date) OVER w + INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fresh
  FROM counts WINDOW w AS (PARTITION BY hashtag ORDER BY date)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY hashtag ORDER BY date) AS episode FROM steps)
SELECT hashtag, min(date) AS started, max(date) AS ended, count(*) AS batches,
       CAST(sum(n) AS BIGINT) AS total, max(n) AS peak,
       first(date ORDER BY n DESC, date) AS peak_date
FROM numbered GROUP BY hashtag, episode"""
