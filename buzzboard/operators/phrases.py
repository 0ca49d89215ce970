"""Phrases of several words, found whatever punctuation surrounds them.

A text's words are its runs of letters, digits and combining marks, in upper case; everything
else only parts them. All sequences of as many words as some phrase has are looked up among the
phrases at once, so the work does not grow with the number of phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.time import bucket_end
from buzzboard.settings import SLOW_LANE
from buzzboard.sources.scratch import stored

_WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"


def upper_words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.upper)


def spelled_out(hashtag: Column) -> Column:
    """A hashtag with a blank wherever a capital follows a small letter."""
    return F.regexp_replace(hashtag, "(?<=[a-z])(?=[A-Z])", " ")


def known_phrases(watch_terms: DataFrame, hashtags: DataFrame) -> DataFrame:
    """``(phrase, size)``: active watch terms and ``hashtags`` in plain words, each once."""
    texts = watch_terms.where("active").select(F.col("term").alias("text")).unionByName(
        hashtags.select(spelled_out(F.col("hashtag")).alias("text")).distinct())
    return (texts.select(upper_words(F.col("text")).alias("words")).where(F.size("words") > 0)
                 .select(F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"))
                 .distinct())


def phrase_counts(posts: DataFrame, phrases: DataFrame,
                  batch_seconds: int = SLOW_LANE.batch_seconds) -> DataFrame:
    """``(date, phrase, posts)``: messages that mention a phrase, each once, per batch.

    ``posts`` is a decoded feed. A sequence that a message repeats is looked up once.
    """
    phrases = stored(phrases, "phrases")
    # One row per different length.
    sizes = sorted(r["size"] for r in phrases.select("size").distinct().collect())
    if not sizes:
        sizes = [1]

    def sequences(size: int) -> Column:
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1)) \
                  .otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice("words", at, size), " "))

    texts = posts.select("ts", F.explode(F.when(F.col("text").isNotNull(), F.array(
        upper_words(F.col("text"))))).alias("words"))
    said = F.array_distinct(F.concat(*[sequences(size) for size in sizes]))
    return (texts.select(bucket_end("ts", batch_seconds).alias("date"), F.explode(said).alias("phrase"))
                 .join(phrases.select("phrase"), "phrase")
                 .groupBy("date", "phrase").agg(F.count(F.lit(1)).alias("posts")))
