"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept;
its result is written as Parquet and read back. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzboard.llm import byte_bpe, exact_dedup, mixing, ngram_join, quality
from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality model rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    score = quality.quality_score(quality.trained_model(docs, labels), docs["text"])
    return docs.where(score >= quality.PASS_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group linked by 80 per cent of their five-word sequences."""
    return ngram_join.drop_near_copies(docs, 5, 80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents of each source as often as its share of the mix asks for."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts the token ids of each text, checked by decoding them, in its place."""
    return byte_bpe.encoded_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages one after the other to ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs
