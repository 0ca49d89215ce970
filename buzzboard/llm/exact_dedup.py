"""Exact deduplication in two passes over a Bloom filter.

The first pass stores one digest per document and marks, in a Bloom filter of
fixed size, the digests that may occur more than once. In the second pass
documents outside the filter go straight to the output; only the others are
shuffled, grouped by digest and resolved. Once some ten million different texts are repeated
the filter fills up; more rows then take the shuffled way, with the same result.

Defined results: a null text counts as empty, and all empty texts are equal to
each other; of equal texts the one with the smallest id stays (null ids come
last), and of repeated rows with the same id exactly one stays. Other columns
are never looked at; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.llm import bloom
from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import table_path

#: One row per document: the document that stays, the size of its group, and the digest.
EXACT_GROUPS_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS h
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, h AS text_sha256
FROM d WINDOW w AS (PARTITION BY h)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of ASCII white space turned into one space."""
    normal = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(normal.cast("binary"), 256))


def repeat_filter(digests: DataFrame, words: int = bloom.WORDS) -> DataFrame:
    """The Bloom filter of digests that may occur more than once.

    Rows are counted by filter word and bit pattern, 16 bytes each after partial
    aggregation; patterns met twice are set in the filter.
    """
    met = bloom.with_bits(digests, F.col("_digest"), words).groupBy("_word", "_bits").count()
    return bloom.filter_of(met.where("count > 1"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 filter_words: int = bloom.WORDS) -> DataFrame:
    """Per row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    digests = stored(docs.select(F.col(id_col).alias("_id"),
                                 text_digest(F.col(text_col)).alias("_digest"),
                                 F.monotonically_increasing_id().alias("_row")), "digests")
    repeats = stored(repeat_filter(digests, filter_words), "repeats")
    alone, maybe = bloom.split(digests, F.col("_digest"), repeats, filter_words)
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"),
                           F.col("_row").alias("row")))
    # Stored, so that the join below shuffles both sides and can split a hot digest.
    groups = stored(maybe.groupBy("_digest").agg(first.alias("_first"),
                                                 F.count(F.lit(1)).alias("_size")), "groups")
    once = alone.select("_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long")
                        .alias("group_size"), F.lit(True).alias("kept"), "_digest")
    shared = maybe.join(groups, "_digest").select(
        "_id", F.col("_first.id").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_first.row")).alias("kept"), "_digest")
    return once.unionByName(shared).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      filter_words: int = bloom.WORDS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, in the same columns.

    Whole rows are shuffled only where the filter holds their digest.
    """
    keyed = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"),
                        text_digest(F.col(text_col)).alias("_digest"))
    digests = stored(keyed.select("_digest", "_id"), "digests")
    repeats = stored(repeat_filter(digests, filter_words), "repeats")
    alone, maybe = bloom.split(keyed, F.col("_digest"), repeats, filter_words)
    _, narrow = bloom.split(digests, F.col("_digest"), repeats, filter_words)
    groups = stored(narrow.groupBy("_digest").agg(F.min("_id").alias("_keep")), "groups")
    # Only rows with the kept id go on; of repeated rows with that id one is taken.
    kept = (maybe.join(groups, "_digest")
                 .where(F.col("_id").eqNullSafe(F.col("_keep")))
                 .dropDuplicates(["_digest"]))
    return alone.select("_row.*").unionByName(kept.select("_row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_groups(spark.read.parquet(table_path(data_dir, "documents")))
