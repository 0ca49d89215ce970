"""From raw feed messages to typed posts, and the audit views on decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzboard.functions import json as J

POST_COLUMNS = ("seq", "ts", "post_id", "text", "user_name", "hashtags", "is_delete",
                "is_corrupt")


def decode(feed: DataFrame) -> DataFrame:
    """Decode every feed row; one output row per input row.

    Adds the typed post fields and the flags. Columns that later steps do not
    use are pruned by the optimizer, so callers may take only what they need:

    - ``is_json``: the body parses as some JSON value;
    - ``is_corrupt``: the body is not one JSON object (null, blank, invalid,
      array or scalar); such rows carry no post fields and no delete flag;
    - ``is_delete``: the object has a top-level ``delete`` key, even a null one;
    - ``text``, ``user_name``: JSON strings only; ``post_id``: JSON integers only;
    - ``hashtags``: ``entities.hashtags[*].text``; ``first_hashtag`` the first.
    """
    parsed = (feed.withColumn("_doc", J.parse("value"))
                  .withColumn("_obj", J.is_object("value", F.col("_doc"))))
    doc = F.col("_doc")
    obj = F.col("_obj")

    def field(c):
        return F.when(obj, c)

    return parsed.select(
        *[F.col(c) for c in feed.columns],
        J.is_valid_json(doc).alias("is_json"),
        (~obj).alias("is_corrupt"),
        (obj & J.has_key(doc, "delete")).alias("is_delete"),
        field(J.integer_at(doc, "$.id")).alias("post_id"),
        field(J.string_at(doc, "$.text")).alias("text"),
        field(J.string_at(doc, "$.user.name")).alias("user_name"),
        field(J.string_list_at(doc, "$.entities.hashtags", "text")).alias("hashtags"),
        field(J.first_string_in_list(doc, "$.entities.hashtags", "text")).alias("first_hashtag"),
    )


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of a decoded frame for which ``condition`` holds.

    A plain filter on decoded fields would be pushed below the decoding
    projection by the optimizer, which substitutes the field expressions and
    so repeats the JSON parse inside the filter (and ahead of any shuffle that
    spreads the work). Emitting each kept row through a generator of zero or
    one element keeps the condition above the single parse.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.select("*", keep.alias("_keep")).drop("_keep")


def typed_posts(feed: DataFrame) -> DataFrame:
    """The typed posts table: one row per feed row, keyed by ``seq``."""
    return decode(feed).select(*POST_COLUMNS)


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows whose body is not one JSON object, with the reason.

    ``null``: no body; ``blank``: empty or white space; ``not_json``: does not
    parse; ``not_object``: parses to an array, string, number, boolean or null.
    """
    d = decode(feed)
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
               .when(F.trim(F.col("value"), F.lit(" \t\r\n\f\u000b")) == "", F.lit("blank"))
               .when(~F.col("is_json"), F.lit("not_json"))
               .otherwise(F.lit("not_object")))
    return (rows_where(d, F.col("is_corrupt"))
            .select("seq", "shard", "pos", "ts", "value", reason.alias("reason")))


def drop_deletes(posts: DataFrame) -> DataFrame:
    """Decoded rows without a top-level ``delete`` key."""
    return rows_where(posts, ~F.col("is_delete"))


def post_texts(posts: DataFrame) -> DataFrame:
    """``(seq, ts, text)`` of the messages whose text is a JSON string."""
    return rows_where(posts, F.col("text").isNotNull()).select("seq", "ts", "text")


def hashtag_lists(posts: DataFrame) -> DataFrame:
    """``(seq, ts, hashtags)`` of the messages with a non-empty hashtag list."""
    return rows_where(posts, F.size(F.col("hashtags")) > 0).select("seq", "ts", "hashtags")
