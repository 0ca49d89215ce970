"""Forecasts of each hashtag's posts in the coming hour.

Hourly counts of a single hashtag jump about, while its share of all hashtags changes slowly.
So a forecast is the hashtag's share of the last day, times the number of hashtags that the hour
is expected to bring in all, which follows the last two hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored

_HOUR = 3_600
SHARE_HOURS = 24
#: Weight of the last hour in the expected total; the hour before has the rest.
LAST_HOUR = 0.7


def hour_totals(counts: DataFrame) -> DataFrame:
    """``(hour, expected, day_total)`` for each hour of ``counts`` and the one after the last.

    There is one row per hour, 8,760 a year, so one task orders them all.
    """
    hours = counts.agg(F.sequence(F.min("hour"), F.max("hour") + 1).alias("hours")).select(
        F.explode("hours").alias("hour"))
    totals = counts.groupBy("hour").agg(F.sum("n").alias("total"))
    by_hour = Window.orderBy("hour")
    total = F.coalesce("total", F.lit(0))
    last = F.lag(total, 1).over(by_hour)
    expected = LAST_HOUR * last + (1 - LAST_HOUR) * F.coalesce(F.lag(total, 2).over(by_hour), last)
    day = F.sum(total).over(by_hour.rowsBetween(-SHARE_HOURS, -1))
    return hours.join(totals, "hour", "left").select(
        "hour", expected.alias("expected"), day.alias("day_total"))


def hashtag_forecasts(posts: DataFrame) -> DataFrame:
    """``(hour, hashtag, actual, forecast)`` from ``posts (hashtag, ts)``.

    Every hashtag has a row for each hour after its first one. The last hour is the one after
    the posts end: its ``actual`` is null. A forecast depends on posts before its hour alone.
    """
    hour = F.floor(F.unix_seconds("ts") / F.lit(_HOUR))
    # Stored, since it is read several times.
    counts = stored(posts.groupBy("hashtag", hour.alias("hour"))
                         .agg(F.count(F.lit(1)).alias("n")), "hourly-counts")
    last = counts.agg(F.max("hour")).first()[0]
    end = F.lit(last).cast("long") + 1
    rows = (counts.groupBy("hashtag").agg(F.min("hour").alias("first"))
                  .select("*", F.explode(F.sequence("first", end)).alias("hour"))
                  .join(counts, ["hashtag", "hour"], "left"))
    lately = Window.partitionBy("hashtag").orderBy("hour").rowsBetween(-SHARE_HOURS, -1)
    share = F.coalesce(F.sum("n").over(lately), F.lit(0)) / F.col("day_total")
    return (rows.join(F.broadcast(hour_totals(counts)), "hour")
                .withColumn("forecast", F.when(F.col("day_total") > 0, share * F.col("expected"))
                                         .otherwise(0.0))
                .where(F.col("hour") > F.col("first"))
                .select(F.timestamp_seconds(F.col("hour") * _HOUR).alias("hour"), "hashtag",
                        F.when(F.col("hour") < end, F.coalesce("n", F.lit(0)))
                         .alias("actual"), "forecast"))
