"""Streaming jobs over the feed folder, each run until the input is consumed.

Every job keeps its tables and checkpoint in one work folder (under the
shared ``spark.checkpoint.dir`` unless a folder is given). Run again with the
same folder, a job resumes from its checkpoint. The functions with a
``trigger`` argument run continuously when given a processing-time trigger.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.json import ascii_json, parse
from buzzboard.functions.time import bucket_end, ceil_to
from buzzboard.operators import boards as B
from buzzboard.operators import keys as K
from buzzboard.operators.decode import decode, typed_posts
from buzzboard.operators.reports import ranked
from buzzboard.settings import FAST_LANE, SLOW_LANE, Lane
from buzzboard.sources import sinks
from buzzboard.sources.tables import read_existing, read_feed_stream, read_watch_terms
from buzzboard.streaming import lanes as L
from buzzboard.streaming import views as V
from buzzboard.streaming.intake import cap_handler
from buzzboard.streaming.unit_store import UnitStore
from buzzboard.plans.feed_jobs import publish_to_topic
from buzzboard.plans.duckdb_sql import capped_feed_cte, feed_boards_sql


def feed_source(data_dir: str) -> str:
    """The stream source path of the feed dataset in a data folder.

    A glob, so that a feed stored as one file or as a folder of files is read
    the same way; new files appearing there are picked up by the stream.
    """
    return f"{data_dir.rstrip('/')}/{{feed_messages.parquet}}"


def _feed_stream(spark: SparkSession, data_dir: str, source: str | None,
                 max_files: int | None) -> DataFrame:
    return read_feed_stream(spark, source or feed_source(data_dir), max_files)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- decoding ---------------------------------------------------------------

def run_decode_stream(spark: SparkSession, feed: DataFrame, root: str, trigger=None):
    """Append typed posts to ``<root>/posts`` through the exactly-once file sink."""
    return (typed_posts(feed).writeStream.format("parquet")
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start(f"{root}/posts"))


def decode_feed_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Decode the feed as a stream into the typed posts table; returns the table."""
    root = work_dir or V.work_folder(spark, "posts")
    _await(run_decode_stream(spark, _feed_stream(spark, data_dir, source, max_files), root))
    return spark.read.parquet(f"{root}/posts")


# -- lanes ------------------------------------------------------------------

def _terms_for(spark: SparkSession, data_dir: str, job: L.LaneJob):
    if any(b is B.WATCHLIST for b in job.boards):
        return K.load_terms(read_watch_terms(spark, data_dir))
    return None


def run_lane(spark: SparkSession, data_dir: str, job: L.LaneJob, work_dir: str | None = None,
             source: str | None = None, max_files: int | None = None, trigger=None,
             after_write: Callable[[int, str], None] | None = None) -> tuple[str, object]:
    """Start a lane over the feed stream; returns its folder and query."""
    root = work_dir or V.work_folder(spark, f"lane-{job.name}")
    feed = _feed_stream(spark, data_dir, source, max_files)
    query = L.start_lane(spark, feed, job, root, _terms_for(spark, data_dir, job), trigger,
                         after_write)
    return root, query


def lane_result(spark: SparkSession, data_dir: str, job: L.LaneJob,
                work_dir: str | None = None, source: str | None = None,
                max_files: int | None = None) -> DataFrame:
    root, query = run_lane(spark, data_dir, job, work_dir, source, max_files)
    _await(query)
    return L.read_lane(spark, job, root)


def fast_lane_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Fast lane end to end: capped feed, then hashtag and keyword leaderboards."""
    return lane_result(spark, data_dir, L.FAST_LANE_JOB, work_dir, source, max_files)


def slow_lane_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Slow lane end to end: capped feed, then author and watchlist leaderboards."""
    return lane_result(spark, data_dir, L.SLOW_LANE_JOB, work_dir, source, max_files)


def fast_lane_consumer(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Fast-lane consumer of an already-capped topic: both boards, no further cap."""
    return lane_result(spark, data_dir, L.uncapped(L.FAST_LANE_JOB), work_dir, source,
                       max_files)


def slow_lane_consumer(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Slow-lane consumer of an already-capped topic: both boards, no further cap."""
    return lane_result(spark, data_dir, L.uncapped(L.SLOW_LANE_JOB), work_dir, source,
                       max_files)


# -- intake on a stream -------------------------------------------------------

def run_capped_stream(spark: SparkSession, feed: DataFrame, lane: Lane, root: str,
                      publish: bool, trigger=None, topic: tuple[str, str] | None = None):
    """Forward a lane's admitted rows (or its published records).

    Records go to ``<root>/out`` as Parquet, or, when ``topic`` gives
    ``(bootstrap servers, topic name)``, to that Kafka topic as keyless
    values (this needs the Kafka connector on the cluster).
    """
    def write(admitted: DataFrame, batch_id: int) -> None:
        if publish:
            admitted = (admitted.where(parse("value").isNotNull())
                        .select("seq", "ts", ascii_json("value").alias("value"), "window_end"))
        if topic:
            publish_to_topic(admitted, *topic)
        else:
            sinks.replace_partitions(admitted.withColumn("batch_id", F.lit(batch_id)),
                                     f"{root}/out", ["batch_id"])

    handler = cap_handler(spark, lane.cap_window_seconds, lane.cap, f"{root}/quota", write)
    return V.run_view(feed, handler, f"{root}/checkpoint", trigger)


def read_admitted(spark: SparkSession, root: str, publish: bool = False) -> DataFrame:
    """What ``run_capped_stream`` has written under ``root`` so far."""
    columns = ("seq bigint, ts timestamp, value string" if publish else
               "seq bigint, shard int, pos bigint, ts timestamp, msg_key string, value string")
    return _read_or_empty(spark, f"{root}/out", f"{columns}, window_end timestamp").drop("batch_id")


def _capped(spark, data_dir, lane, publish, work_dir, source, max_files) -> DataFrame:
    root = work_dir or V.work_folder(spark, f"{lane.name}-{'producer' if publish else 'cap'}")
    _await(run_capped_stream(spark, _feed_stream(spark, data_dir, source, max_files), lane,
                             root, publish))
    return read_admitted(spark, root, publish)


def cap_fast_lane_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Fast-lane intake on the feed stream: each window's first 20,000 arrivals."""
    return _capped(spark, data_dir, FAST_LANE, False, work_dir, source, max_files)


def fast_lane_producer(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Fast-lane producer: capped arrivals published as keyless ASCII JSON records."""
    return _capped(spark, data_dir, FAST_LANE, True, work_dir, source, max_files)


def slow_lane_producer(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Slow-lane producer: capped arrivals published as keyless ASCII JSON records."""
    return _capped(spark, data_dir, SLOW_LANE, True, work_dir, source, max_files)


# -- rolling hashtag reports ----------------------------------------------------

SLIDE_SECONDS = 600
WINDOW_SECONDS = 3_600


def _hashtag_partials(tags: DataFrame, unit: F.Column, *extra: F.Column) -> DataFrame:
    return (tags.groupBy(unit.alias("unit"), *extra, "hashtag")
                .agg(F.count(F.lit(1)).alias("n")))


def sliding_handler(spark: SparkSession, root: str, k: int = 10):
    """``foreachBatch`` of the sliding one-hour hashtag windows.

    Units are 10-minute slices of ``ts``; a slice belongs to the six windows
    ending 10 to 60 minutes after its start. A touched slice re-opens those
    six windows, which are recomputed from their slices' stored counts.
    """
    table = f"{root}/windows"
    per_window = WINDOW_SECONDS // SLIDE_SECONDS

    def process(batch: DataFrame, batch_id: int) -> None:
        store = UnitStore(spark, f"{root}/store", batch_id)
        start = F.unix_seconds(bucket_end("ts", SLIDE_SECONDS)) - F.lit(SLIDE_SECONDS)
        tags = K.first_hashtags(decode(batch)).persist()
        try:
            slices = V.touched_units(tags, start)
            if not slices:
                store.commit()
                return
            store.add(_hashtag_partials(tags, start), slices)
        finally:
            tags.unpersist()
        ends = sorted({s + SLIDE_SECONDS * j for s in slices for j in range(1, per_window + 1)})
        needed = sorted({e - SLIDE_SECONDS * j for e in ends for j in range(1, per_window + 1)})
        stored = store.read(needed)
        offsets = F.array(*[F.lit(SLIDE_SECONDS * j) for j in range(1, per_window + 1)])
        windows = (stored.select(F.explode(F.transform(offsets, lambda o: F.col("unit") + o))
                                 .alias("unit"), "hashtag", "n")
                         .where(F.col("unit").isin(ends)))
        totals = windows.groupBy("unit", "hashtag").agg(F.sum("n").cast("bigint").alias("total"))
        top = ranked(totals, "hashtag", "total", "unit", k)
        V.replace_units(spark, {table: top.select(
            "unit", F.timestamp_seconds("unit").alias("window_end"), "rank", "hashtag",
            "total")}, ends)
        store.commit()

    return process


def sliding_hour_hashtags(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          source: str | None = None, max_files: int | None = None,
                          trigger=None) -> DataFrame:
    """Top 10 first hashtags per one-hour window sliding every 10 minutes."""
    root = work_dir or V.work_folder(spark, "sliding-hashtags")
    feed = _feed_stream(spark, data_dir, source, max_files)
    _await(V.run_view(feed, sliding_handler(spark, root), f"{root}/checkpoint", trigger))
    return _read_or_empty(spark, f"{root}/windows",
                          "window_end timestamp, rank int, hashtag string, total bigint") \
        .select("window_end", "rank", "hashtag", "total")


def hourly_handler(spark: SparkSession, root: str, k: int = 10):
    """``foreachBatch`` of the trailing-hour hashtag report at every whole hour.

    Units are hours of batch dates: unit ``u`` holds dates in ``(u - 1h, u]``.
    The report at ``h`` reads dates in ``[h - 1h, h]``, so a touched unit
    ``u`` re-opens the reports at ``u`` and ``u + 1h``.
    """
    table = f"{root}/hours"
    hour = 3_600

    def process(batch: DataFrame, batch_id: int) -> None:
        store = UnitStore(spark, f"{root}/store", batch_id)
        date = bucket_end("ts", B.HASHTAGS.batch_seconds)
        unit = F.unix_seconds(ceil_to(date, hour))
        tags = K.first_hashtags(decode(batch)).persist()
        try:
            units = V.touched_units(tags, unit)
            if not units:
                store.commit()
                return
            store.add(_hashtag_partials(tags, unit, date.alias("date")), units)
        finally:
            tags.unpersist()
        anchors = sorted({u + d for u in units for d in (0, hour)})
        needed = sorted({a - d for a in anchors for d in (0, hour)})
        stored = store.read(needed)
        counts = stored.groupBy("date", "hashtag").agg(F.sum("n").alias("total_hashtag"))
        board = B.top_k_per_batch(counts, "hashtag", "total_hashtag")
        d = F.col("date")
        ceil = F.unix_seconds(ceil_to(d, hour))
        hits = F.when(F.unix_seconds(d) == ceil, F.array(ceil, ceil + F.lit(hour))) \
                .otherwise(F.array(ceil))
        per_anchor = (board.select(F.explode(hits).alias("unit"), "hashtag", "total_hashtag")
                           .where(F.col("unit").isin(anchors)))
        totals = (per_anchor.groupBy("unit", "hashtag")
                            .agg(F.sum("total_hashtag").cast("bigint").alias("total_global")))
        top = ranked(totals, "hashtag", "total_global", "unit", k)
        V.replace_units(spark, {table: top.select(
            "unit", F.timestamp_seconds("unit").alias("anchor"), "rank", "hashtag",
            "total_global")}, anchors)
        store.commit()

    return process


def hourly_hashtags_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           source: str | None = None, max_files: int | None = None,
                           trigger=None) -> DataFrame:
    """The trailing-hour top 10 hashtags at every whole hour, kept from a stream."""
    root = work_dir or V.work_folder(spark, "hourly-hashtags")
    feed = _feed_stream(spark, data_dir, source, max_files)
    _await(V.run_view(feed, hourly_handler(spark, root), f"{root}/checkpoint", trigger))
    return _read_or_empty(spark, f"{root}/hours",
                          "anchor timestamp, rank int, hashtag string, total_global bigint") \
        .select("anchor", "rank", "hashtag", "total_global")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = read_existing(spark, path)
    return spark.createDataFrame([], schema) if rows is None else rows


# Reference SQL (DuckDB) of the final tables of the streams above, used by the tests.
FAST_CONSUMER_BOARDS_SQL = feed_boards_sql("""
SELECT 'hashtags' AS board, date, hashtag AS label, total_hashtag AS total FROM hashtag_board
UNION ALL SELECT 'keywords', date, text, total_text FROM keyword_board""")

SLOW_CONSUMER_BOARDS_SQL = feed_boards_sql("""
SELECT 'authors' AS board, date, user_name AS label, total_participant AS total FROM author_board
UNION ALL SELECT 'watchlist', date, words, total_word FROM watch_board""")

ARRIVAL_ORDER_FAST_INTAKE_SQL = f"""WITH {capped_feed_cte('admitted', 600, 20_000, order='seq')}
SELECT seq, shard, pos, ts, msg_key, value, window_end FROM admitted"""

SLIDING_HOUR_HASHTAG_TOP10_SQL = feed_boards_sql("""
, slid AS (
  SELECT hashtag, TIMESTAMPTZ '1970-01-01 00:00:00+00'
           + to_microseconds((epoch_us(ts) // 600000000 + k) * 600000000) AS window_end
  FROM hashtag_occ, range(1, 7) r(k)
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, hashtag, total FROM (
  SELECT window_end, hashtag, count(*) AS total,
         row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, hashtag) AS rank
  FROM slid GROUP BY window_end, hashtag)
WHERE rank <= 10""")
