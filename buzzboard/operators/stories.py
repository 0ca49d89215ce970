"""What belongs together and who drives it: related hashtags, trend episodes, reposts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.functions import json as J
from buzzboard.settings import HOUR
from buzzboard.sources.scratch import stored

_HANDLE = "[A-Za-z0-9_]+"
#: Share of an account's influence that its reposts pass on.
DAMPING = 0.85


def related_hashtags(posts: DataFrame) -> DataFrame:
    """Pairs of hashtags used in one post, with how many posts have each and both.

    Pairs are made inside each post only, so their number grows with the posts.
    """
    tags = F.array_sort(F.array_distinct(F.array_compact("hashtags")))
    # Stored, since single tags and pairs are counted from the same decoded posts.
    lists = stored(posts.select(F.explode(F.when(
        ~F.col("is_delete") & F.col("hashtags").isNotNull(), F.array(tags))).alias("tags")), "tags")
    counts = stored(lists.select(F.explode("tags").alias("tag")).groupBy("tag")
                         .agg(F.count(F.lit(1)).alias("posts")), "tag-counts")
    pairs = (lists.select("tags", F.posexplode("tags").alias("_pos", "tag_a"))
                  .select("tag_a", F.explode(F.slice("tags", F.col("_pos") + 2, F.size("tags")))
                          .alias("tag_b"))
                  .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts_both")))
    named = lambda side: counts.select(F.col("tag").alias(f"tag_{side}"),
                                       F.col("posts").alias(f"posts_{side}"))
    either = F.col("posts_a") + F.col("posts_b") - F.col("posts_both")
    return (pairs.join(named("a"), "tag_a").join(named("b"), "tag_b")
                 .select("tag_a", "tag_b", "posts_a", "posts_b", "posts_both",
                         (F.col("posts_both") / either).alias("similarity")))


def trend_episodes(board: DataFrame, gap: timedelta = HOUR) -> DataFrame:
    """A stored hashtag board cut into episodes: spells without a pause longer than ``gap``."""
    counts = (board.where(F.col("hashtag").isNotNull()).distinct()
                   .groupBy("hashtag", "date").agg(F.sum("total_hashtag").alias("n")))
    in_time = Window.partitionBy("hashtag").orderBy("date")
    pause = F.unix_micros("date") - F.unix_micros(F.lag("date").over(in_time))
    fresh = (pause > int(gap.total_seconds() * 1_000_000)).cast("int")
    episodes = (counts.withColumn("_fresh", F.coalesce(fresh, F.lit(0)))
                      .withColumn("_episode", F.sum("_fresh").over(in_time)))
    best = F.min(F.struct((-F.col("n")).alias("n"), "date"))
    return (episodes.groupBy("hashtag", "_episode")
                    .agg(F.min("date").alias("started"), F.max("date").alias("ended"),
                         F.count(F.lit(1)).alias("batches"), F.sum("n").alias("total"),
                         best.alias("_best"))
                    .select("hashtag", "started", "ended", "batches", "total",
                            (-F.col("_best.n")).alias("peak"),
                            F.col("_best.date").alias("peak_date")))


def repost_links(feed: DataFrame) -> DataFrame:
    """``(account, source)``: who passed on whose posts, each pair once, in lower case."""
    doc = feed.select("value", J.parse("value").alias("_doc"))
    named = doc.select(F.explode(F.when(J.is_object("value", F.col("_doc")), F.array(F.struct(
        J.string_at(F.col("_doc"), "$.user.screen_name").alias("account"),
        J.string_at(F.col("_doc"), "$.text").alias("text"))))).alias("_p")).select("_p.*")
    return (named.where(F.col("account").rlike(rf"\A{_HANDLE}\z")
                        & F.col("text").rlike(rf"\ART @{_HANDLE}"))
                 .select(F.lower("account").alias("account"),
                         F.lower(F.regexp_extract("text", rf"\ART @({_HANDLE})", 1))
                         .alias("source"))
                 .where("account <> source").distinct())


def influence(links: DataFrame, damping: float = DAMPING, precision: float = 1e-10) -> DataFrame:
    """PageRank of every account on a link: ``(account, reposters, influence)``, summing to 1.

    Every account starts with one unit and passes ``damping`` of what it last received on to
    the accounts it reposts, until less than ``precision`` of all units is on its way. What
    accounts without links hold back would be spread evenly; that scales all values alike,
    so dividing by their sum at the end gives the same result.
    """
    links = stored(links, "links")
    fan = links.groupBy("account").agg(F.count(F.lit(1)).alias("_fan"))
    shares = stored(links.join(fan, "account")
                         .select("account", "source", (damping / F.col("_fan")).alias("share")),
                    "shares")
    accounts = stored(links.select("account").union(links.select("source")).distinct()
                           .withColumn("units", F.lit(1.0)), "accounts")
    limit = accounts.count() * precision
    moving, total = accounts, accounts
    while True:
        moving = stored(moving.join(shares, "account")
                              .groupBy(F.col("source").alias("account"))
                              .agg(F.sum(F.col("units") * F.col("share")).alias("units")), "moving")
        total = total.unionByName(moving)
        if (moving.agg(F.sum("units")).first()[0] or 0.0) <= limit:
            break
    scores = stored(total.groupBy("account").agg(F.sum("units").alias("units")), "influence")
    everything = scores.agg(F.sum("units")).first()[0] or 1.0
    fans = links.groupBy(F.col("source").alias("account")).agg(F.count(F.lit(1)).alias("n"))
    return scores.join(fans, "account", "left").select(
        "account", F.coalesce("n", F.lit(0)).cast("bigint").alias("reposters"),
        (F.col("units") / F.lit(everything)).alias("influence"))
