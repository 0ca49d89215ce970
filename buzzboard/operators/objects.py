"""Fields of feed messages that are JSON objects, for jobs that read others than a post's."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzboard.functions import json as J


def object_fields(feed: DataFrame, **fields: Callable[[Column], Column]) -> DataFrame:
    """``seq, ts`` and the given fields of every message whose body is one JSON object.

    Each field is a function of the parsed message. Filters on the result stay above the parsing.
    """
    parsed = feed.withColumn("_doc", J.parse("value"))
    read = F.struct(*[field(F.col("_doc")).alias(name) for name, field in fields.items()])
    found = F.explode(F.when(J.is_object("value", F.col("_doc")), F.array(read)))
    return parsed.select("seq", "ts", found.alias("_fields")).select("seq", "ts", "_fields.*")


def first_tag(doc: Column) -> Column:
    """The hashtag that a post counts for: its first, unless it has a ``delete`` key."""
    return F.when(~J.has_key(doc, "delete"),
                  J.first_string_in_list(doc, "$.entities.hashtags", "text"))
