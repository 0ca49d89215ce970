"""Bloom filters as tables of 64-bit words, made and tested with DataFrame functions.

A key sets three bits in one word. The number of words is fixed, so a filter can
always be broadcast; when it fills up, more rows pass it than need to, but never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64 million bits, a broadcast of at most 16 MB.
WORDS = 1 << 20


def with_bits(df: DataFrame, key: Column, words: int = WORDS) -> DataFrame:
    """Adds the filter word of ``key`` (``_word``) and the bits it sets there (``_bits``)."""
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(_hash, {s}) & 63 AS INT))"
                      for s in (40, 46, 52))
    return (df.withColumn("_hash", F.xxhash64(key))
              .withColumn("_word", F.expr(f"pmod(_hash, {words}L)"))
              .withColumn("_bits", F.expr(bits)).drop("_hash"))


def filter_of(cells: DataFrame) -> DataFrame:
    """The filter ``(_word, _filter)`` of rows with ``_word`` and ``_bits``."""
    return cells.groupBy("_word").agg(F.bit_or("_bits").alias("_filter"))


def split(df: DataFrame, key: Column, bloom: DataFrame, words: int = WORDS
          ) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is not in the filter for certain, and the rest."""
    found = with_bits(df, key, words).join(F.broadcast(bloom), "_word", "left")
    held = F.coalesce(F.col("_filter").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    helpers = ("_word", "_bits", "_filter")
    return found.where(~held).drop(*helpers), found.where(held).drop(*helpers)
