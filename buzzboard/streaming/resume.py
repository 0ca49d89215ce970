"""Lanes that go on at the position they reached in every shard of the feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.sources import sinks
from buzzboard.sources.positions import publish_ends, read_feed_positions
from buzzboard.sources.tables import FEED_SCHEMA, read_existing, read_feed, table_path
from buzzboard.streaming import views as V


def reached_positions(commits: DataFrame) -> dict[str, dict[int, int]]:
    """Per lane, the highest position recorded for each shard; one number per lane and shard."""
    rows = commits.groupBy("lane", "shard").agg(F.max("until_pos").alias("until_pos")).collect()
    reached: dict[str, dict[int, int]] = {}
    for row in rows:
        reached.setdefault(row["lane"], {})[row["shard"]] = row["until_pos"]
    return reached


def hand_over(spark: SparkSession, feed: DataFrame, lane: str, root: str,
              trigger: dict | None = None):
    """Starts a stream that stores a lane's messages and its progress under ``root``.

    Of several copies of a message in a micro-batch, the one that arrived first is handed over.
    A repeated micro-batch replaces what it wrote before; progress is recorded last.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        others = [c for c in FEED_SCHEMA.names if c not in ("shard", "pos")]
        first = batch.groupBy("shard", "pos").agg(F.min_by(F.struct(*others), "seq").alias("_m"))
        messages = f"{root}/messages/batch_id={batch_id}"
        sinks.overwrite_table(first.select("shard", "pos", "_m.*"), messages)
        stored = spark.read.schema(FEED_SCHEMA).parquet(messages)
        progress = stored.groupBy(F.lit(lane).alias("lane"), F.col("shard").cast("long")).agg(
            F.min("pos").alias("from_pos"), (F.max("pos") + 1).alias("until_pos"))
        sinks.overwrite_table(progress.coalesce(1), f"{root}/progress/batch_id={batch_id}")

    return V.run_view(feed, process, f"{root}/checkpoint", trigger)


def resume_lanes_by_position(spark: SparkSession, data_dir: str, work_dir: str | None = None
                             ) -> DataFrame:
    """The messages that each lane has yet to deal with, as ``(lane, shard, pos, ...)``.

    A lane starts after the highest position that ``lane_commits`` records for it in each shard.
    Run again with the same ``work_dir``, it goes on where it stopped and takes what was added.
    """
    root = work_dir or V.work_folder(spark, "resumed-lanes")
    publish_ends(read_feed(spark, data_dir), f"{root}/ends")
    commits = spark.read.parquet(table_path(data_dir, "lane_commits"))
    starts = reached_positions(commits)
    queries = [hand_over(spark, read_feed_positions(
        spark, table_path(data_dir, "feed_messages"), f"{root}/ends", start), lane,
        f"{root}/{lane}") for lane, start in starts.items()]
    try:
        for query in queries:
            query.awaitTermination()
    finally:  # One failed lane ends the run for all.
        for query in queries:
            query.stop()
    columns = ("shard", "pos", "seq", "ts", "msg_key", "value")
    parts = [spark.createDataFrame([], FEED_SCHEMA).select(F.lit("").alias("lane"), *columns)]
    for lane in starts:
        rows = read_existing(spark, f"{root}/{lane}/messages", schema=FEED_SCHEMA)
        if rows is not None:
            parts.append(rows.select(F.lit(lane).alias("lane"), *columns))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB), used by the tests.
MESSAGES_AFTER_PROGRESS_SQL = """
WITH reached AS (SELECT lane, shard, max(until_pos) AS start FROM lane_commits GROUP BY ALL)
SELECT l.lane, f.shard, f.pos, f.seq, f.ts, f.msg_key, f.value
FROM (SELECT DISTINCT lane FROM lane_commits) l CROSS JOIN feed_messages f
LEFT JOIN reached r ON r.lane = l.lane AND r.shard = f.shard
WHERE f.pos >= coalesce(r.start, 0)
QUALIFY row_number() OVER (PARTITION BY l.lane, f.shard, f.pos ORDER BY f.seq) = 1"""
