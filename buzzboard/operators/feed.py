"""Feed hygiene: redelivery removal, post dedup, batch health and late arrivals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.functions import json as J
from buzzboard.functions.time import bucket_end
from buzzboard.operators.decode import decode, rows_where
from buzzboard.settings import FAST_LANE
from buzzboard.sources.scratch import stored

# A broadcast side is accepted only below this many rows.
MAX_BROADCAST_ROWS = 2_000_000


def first_by_seq(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key, the row with the smallest ``seq``.

    ``min_by`` is a partial aggregate, so each key's candidates are reduced
    before the shuffle; a key repeated many times costs one row per task.
    """
    keep = [c for c in columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*keep), F.col("seq")).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in keep]) \
                 .select(*columns)


def dedup_feed(feed: DataFrame) -> DataFrame:
    """Each source message ``(shard, pos)`` once, at its first arrival."""
    return first_by_seq(feed, ["shard", "pos"], feed.columns)


def dedup_posts(feed: DataFrame) -> DataFrame:
    """Each post id once: the post row with the smallest ``seq``.

    Posts are objects with an integer ``id`` and no ``delete`` key.
    """
    d = decode(feed)
    posts = rows_where(d, ~F.col("is_corrupt") & ~F.col("is_delete")
                       & F.col("post_id").isNotNull()).select("seq", "ts", "post_id", "value")
    return first_by_seq(posts, ["post_id"], ["seq", "ts", "post_id", "value"])


def purge_deleted(feed: DataFrame) -> DataFrame:
    """The feed without posts that a delete notice names, whenever either arrived."""
    doc = F.col("_doc")
    ids = F.explode(F.array(F.struct(
        F.when(J.is_object("value", doc), J.integer_at(doc, "$.id")).alias("own"),
        F.when(J.is_object("value", doc), J.integer_at(doc, "$.delete.status.id")).alias("named"))))
    read = feed.withColumn("_doc", J.parse("value")).select(*feed.columns, ids.alias("_ids"))
    named = stored(read.select(F.col("_ids.named").alias("_named"))
                       .where(F.col("_named").isNotNull()).distinct(), "deleted")
    return read.join(named, F.col("_ids.own") == F.col("_named"), "left_anti").select(*feed.columns)


def batch_stats(feed: DataFrame, batch_seconds: int = FAST_LANE.batch_seconds) -> DataFrame:
    """Per batch: messages, posts, delete notices, corrupt and other messages."""
    d = decode(feed).select(
        bucket_end("ts", batch_seconds).alias("date"), "is_corrupt", "is_delete",
        F.col("text").isNotNull().alias("has_text"))
    corrupt = F.col("is_corrupt")
    delete = ~corrupt & F.col("is_delete")
    post = ~corrupt & ~F.col("is_delete") & F.col("has_text")

    def n(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    agg = d.groupBy("date").agg(F.count(F.lit(1)).alias("messages"), n(post).alias("posts"),
                                n(delete).alias("deletes"), n(corrupt).alias("corrupt"))
    return agg.select("date", "messages", "posts", "deletes", "corrupt",
                      (F.col("messages") - F.col("posts") - F.col("deletes")
                       - F.col("corrupt")).alias("other"))


def late_messages(feed: DataFrame, lateness_seconds: float = 10.0,
                  rows_per_block: int = 1_000_000) -> DataFrame:
    """Rows more than ``lateness_seconds`` behind the latest ``ts`` seen before them.

    ``max_seen`` is a running maximum over the whole feed in ``seq`` order. It
    is computed without sending the feed through one task: the ``seq`` range
    is cut into blocks of about ``rows_per_block`` rows; each block's maximum
    is a small aggregate whose prefix maximum (over earlier blocks) is joined
    back, and only the running maximum inside each block is a window.
    """
    bounds = feed.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    if bounds is None or bounds["n"] == 0:
        return feed.sparkSession.createDataFrame(
            [], "seq bigint, ts timestamp, max_seen timestamp, behind_seconds double")
    blocks = max(1, math.ceil(bounds["n"] / rows_per_block))
    width = max(1, math.ceil((bounds["hi"] - bounds["lo"] + 1) / blocks))
    rows = feed.select("seq", "ts",
                       ((F.col("seq") - F.lit(bounds["lo"])) / F.lit(width)).cast("bigint")
                       .alias("_block"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = (rows.groupBy("_block").agg(F.max("ts").alias("_bmax"))
                     .select("_block", F.max("_bmax").over(before).alias("_prior")))
    if blocks <= MAX_BROADCAST_ROWS:
        block_max = F.broadcast(block_max)
    inside = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = (rows.join(block_max, "_block")
                .select("seq", "ts", F.greatest(F.col("_prior"), F.max("ts").over(inside))
                        .alias("max_seen")))
    behind = (F.unix_micros("max_seen") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (seen.select("seq", "ts", "max_seen", behind.alias("behind_seconds"))
                .where(F.col("behind_seconds") > F.lit(float(lateness_seconds))))


def published_records(feed: DataFrame) -> DataFrame:
    """Messages that parse as JSON, re-encoded as ASCII-only JSON records."""
    d = rows_where(decode(feed), F.col("is_json"))
    return d.select("seq", "ts", J.ascii_json("value").alias("value"))
