"""Readers for the feed, the watchlist, the stored leaderboards and requests.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

FEED_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("shard", IntegerType()),
    StructField("pos", LongType()),
    StructField("ts", TimestampType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
])

WATCH_TERMS_SCHEMA = StructType([
    StructField("term_id", LongType()),
    StructField("term", StringType()),
    StructField("active", BooleanType()),
    StructField("added_at", TimestampType()),
])

REPORT_REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("board", StringType()),
    StructField("at_time", StringType()),
    StructField("at_date", StringType()),
    StructField("requested_at", TimestampType()),
])


def board_schema(key: str, total: str) -> StructType:
    """Schema of a stored leaderboard: key, batch time ``date`` and count."""
    return StructType([
        StructField(key, StringType()),
        StructField("date", TimestampType()),
        StructField(total, LongType()),
    ])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message feed, one row per delivered message.

    Decoding takes one task per row group. For a feed stored as a few large row groups,
    the session setting ``spark.buzzboard.feed.tasks`` spreads the messages over that many tasks,
    at the price of a shuffle; it is unset by default.
    """
    feed = spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "feed_messages"))
    tasks = spark.conf.get("spark.buzzboard.feed.tasks", None)
    return feed.repartition(int(tasks), "seq") if tasks else feed


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """The feed as a stream of Parquet files arriving in ``path``.

    Files are taken oldest first, so a feed written in arrival order is read
    in arrival order.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_feed_topic(spark: SparkSession, servers: str, topic: str,
                    starting_offsets: str = "earliest",
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream from a Kafka topic, in the feed's columns.

    ``shard`` is the topic partition and ``pos`` the offset; ``ts`` is the
    record timestamp and ``msg_key``/``value`` the key and value as text.
    ``seq`` is ``offset * 1024 + partition``: unique for topics of up to 1,024
    partitions and in arrival order within each partition. Needs the Kafka
    connector on the cluster.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        (raw["offset"] * 1024 + raw["partition"]).cast("bigint").alias("seq"),
        raw["partition"].cast("int").alias("shard"),
        raw["offset"].cast("bigint").alias("pos"),
        raw["timestamp"].alias("ts"),
        raw["key"].cast("string").alias("msg_key"),
        raw["value"].cast("string").alias("value"))


def read_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(WATCH_TERMS_SCHEMA).parquet(table_path(data_dir, "watch_terms"))


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REPORT_REQUESTS_SCHEMA).parquet(
        table_path(data_dir, "report_requests"))


def read_board(spark: SparkSession, path: str, key: str, total: str) -> DataFrame:
    """A stored leaderboard table at ``path``, as stored (repeats kept)."""
    return spark.read.schema(board_schema(key, total)).parquet(path)


def read_existing(spark: SparkSession, *paths: str, schema: StructType | str | None = None,
                  base: str | None = None) -> DataFrame | None:
    """The Parquet data at ``paths``, or None where there is none yet.

    Only a missing path or a folder without data files counts as "none yet"; any other
    failure to read is raised, so that a caller never takes stored rows for absent.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    try:
        return reader.parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, when set."""
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
                   lambda: spark.sparkContext.getCheckpointDir()):
        try:
            found = getter()
        except Exception:
            found = None
        if found:
            return str(found)
    return None
