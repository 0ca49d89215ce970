"""Shared fragments of the DuckDB reference SQL that tests compare jobs with.

The reference SQL of each job sits beside the job as a constant named for
what it computes; these fragments state the decoding and bucketing rules
once. Tables are DuckDB views named like the Parquet datasets.
"""

from __future__ import annotations

from buzzboard.settings import STOP_PREFIXES

EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"


def sql_bucket_end(ts: str, seconds: int) -> str:
    """End of the epoch-aligned window of ``seconds`` holding ``ts``."""
    us = seconds * 1_000_000
    return f"({EPOCH} + to_microseconds(epoch_us({ts}) // {us} * {us} + {us}))"


def ts_literal(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def full_upper(text: str) -> str:
    """Upper case with the multi-letter mappings of sharp s and the fi ligature."""
    return f"upper(replace(replace({text}, 'ß', 'SS'), 'ﬁ', 'FI'))"


# Every feed row with its flags and typed post fields. Nested CASEs keep the
# JSON functions away from rows that are not valid objects.
DECODED_FEED_CTE = """
_checked AS (
  SELECT f.*,
         coalesce(json_valid(value), false) AS is_json,
         CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT'
              ELSE false END AS is_obj
  FROM feed_messages f
),
decoded AS (
  SELECT c.*,
         NOT is_obj AS is_corrupt,
         CASE WHEN is_obj THEN json_exists(value, '$.delete') ELSE false END AS is_delete,
         CASE WHEN is_obj THEN CASE WHEN json_type(value, '$.text') = 'VARCHAR'
              THEN json_extract_string(value, '$.text') END END AS text,
         CASE WHEN is_obj THEN CASE WHEN json_type(value, '$.user.name') = 'VARCHAR'
              THEN json_extract_string(value, '$.user.name') END END AS user_name,
         CASE WHEN is_obj THEN CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END END AS post_id,
         CASE WHEN is_obj THEN CASE WHEN json_type(value, '$.entities.hashtags') = 'ARRAY'
              THEN list_transform(json_extract(value, '$.entities.hashtags[*]'),
                     lambda e: CASE WHEN json_type(e, '$.text') = 'VARCHAR'
                               THEN json_extract_string(e, '$.text') END) END END AS hashtags
  FROM _checked c
),
posts AS (
  SELECT d.*,
         CASE WHEN is_delete OR hashtags IS NULL OR len(hashtags) = 0 THEN NULL
              ELSE hashtags[1] END AS first_hashtag
  FROM decoded d
)"""

STOP_PREFIX_TEST = "(" + " OR ".join(
    "starts_with(tok, '{}')".format(p.replace("'", "''")) for p in STOP_PREFIXES) + ")"


def occurrence_ctes(fast: int = 10, slow: int = 240, source: str = "posts") -> str:
    """CTEs ``hashtag_occ``, ``keyword_occ``, ``author_occ``, ``watch_occ`` over ``source``."""
    return f"""
terms AS (
  SELECT DISTINCT upper(regexp_replace(term, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS term
  FROM watch_terms WHERE active
),
hashtag_occ AS (
  SELECT seq, first_hashtag AS hashtag, ts, {sql_bucket_end('ts', fast)} AS date
  FROM {source} WHERE first_hashtag IS NOT NULL
),
_tokens AS (
  SELECT seq, ts, unnest(string_split(text, ' ')) AS tok
  FROM {source} WHERE text IS NOT NULL
),
keyword_occ AS (
  SELECT seq, tok AS text, ts, {sql_bucket_end('ts', fast)} AS date
  FROM _tokens WHERE NOT {STOP_PREFIX_TEST} AND length(tok) >= 3
),
author_occ AS (
  SELECT seq, user_name, ts, {sql_bucket_end('ts', slow)} AS date
  FROM {source} WHERE user_name IS NOT NULL AND length(user_name) >= 3
),
_utokens AS (
  SELECT seq, ts, unnest(string_split({full_upper('text')}, ' ')) AS tok
  FROM {source} WHERE text IS NOT NULL
),
watch_occ AS (
  SELECT seq, tok AS words, ts, {sql_bucket_end('ts', slow)} AS date
  FROM _utokens WHERE tok IN (SELECT term FROM terms)
)"""


def board_ctes(k: str = "10") -> str:
    """Uncut counts and top-k leaderboards of the four boards (needs occurrence CTEs)."""
    return f"""
hashtag_counts AS (
  SELECT hashtag, date, count(*) AS total_hashtag FROM hashtag_occ GROUP BY ALL
),
keyword_counts AS (
  SELECT text, date, count(*) AS total_text FROM keyword_occ GROUP BY ALL
),
author_counts AS (
  SELECT user_name, date, count(*) AS total_participant FROM author_occ GROUP BY ALL
),
watch_counts AS (
  SELECT words, date, count(*) AS total_word FROM watch_occ GROUP BY ALL
),
hashtag_board AS (
  SELECT hashtag, date, total_hashtag FROM hashtag_counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY total_hashtag DESC, hashtag) <= {k}
),
keyword_board AS (
  SELECT text, date, total_text FROM keyword_counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY total_text DESC, text) <= {k}
),
author_board AS (
  SELECT user_name, date, total_participant FROM author_counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY total_participant DESC, user_name) <= {k}
),
watch_board AS (
  SELECT words, date, total_word FROM watch_counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY total_word DESC, words) <= {k}
)"""


def feed_boards_sql(select: str) -> str:
    """A full query over the decoded feed with every board CTE available."""
    return f"WITH {DECODED_FEED_CTE},{occurrence_ctes()},{board_ctes()}\n{select}"


def capped_feed_cte(name: str, window_seconds: int, cap: int, order: str = "ts, seq") -> str:
    return f"""
{name} AS (
  SELECT f.*, {sql_bucket_end('ts', window_seconds)} AS window_end
  FROM feed_messages f
  QUALIFY row_number() OVER (PARTITION BY {sql_bucket_end('ts', window_seconds)}
                             ORDER BY {order}) <= {cap}
)"""


def report_sql(table: str, key: str, total: str, lo: str, hi: str, k: int = 10) -> str:
    """Top ``k`` of a stored board between two inclusive timestamp literals."""
    return f"""
SELECT {key}, CAST(sum({total}) AS BIGINT) AS total_global
FROM {table}
WHERE date BETWEEN {lo} AND {hi} AND {key} IS NOT NULL
GROUP BY {key}
ORDER BY total_global DESC, {key}
LIMIT {k}"""
