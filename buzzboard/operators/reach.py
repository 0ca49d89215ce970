"""How many accounts stand behind a hashtag, over any range of hours.

Different accounts can't be added up: one that posts in two hours would count twice. So each hashtag
and hour keeps a sketch of its accounts, a summary of bounded size. Sketches of several hours
make one for all of them, from which the number of different accounts is estimated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.time import bucket_start, utc_day

_HOUR = 3_600
#: Registers of a sketch, as a power of two: a standard error of 0.4%, at most 32 kB.
PRECISION = 16


def hourly_accounts(posts: DataFrame, precision: int = PRECISION) -> DataFrame:
    """``(hashtag, hour, accounts, day)``: a sketch of the accounts per hashtag and hour.

    ``posts`` holds ``hashtag, ts, user_id``; rows without an account are left out.
    """
    return (posts.where(F.col("user_id").isNotNull())
                 .groupBy("hashtag", bucket_start("ts", _HOUR).alias("hour"))
                 .agg(F.hll_sketch_agg("user_id", F.lit(precision)).alias("accounts"))
                 .withColumn("day", utc_day("hour")))


def accounts_in_ranges(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``(hashtag, ended, hours, accounts)`` for every range of ``lengths`` hours that has any.

    A range ends at each whole hour. Summaries that are stored in the order of hashtags are mostly
    merged before the shuffle.
    """
    ranges = F.array(*[F.struct(F.lit(n).alias("hours"), F.lit(after).alias("after"))
                       for n in lengths for after in range(1, n + 1)])
    ended = F.timestamp_seconds(F.unix_seconds("hour") + F.col("after") * F.lit(_HOUR))
    return (summaries.select("hashtag", "hour", "accounts", F.inline(ranges))
                     .groupBy("hashtag", ended.alias("ended"), "hours")
                     .agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double")
                          .alias("accounts")))
