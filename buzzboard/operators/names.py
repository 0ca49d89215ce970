"""Names that accounts bore at a time: accounts are told apart by id, and may be renamed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored

#: Time is cut into spans, so that no task holds all messages of a busy account.
_SPAN_SECONDS = 600


def names_at(events: DataFrame, names: DataFrame) -> DataFrame:
    """``events (seq, ts, account_id, ...)`` with ``user_name``, the account's name at that time.

    ``names`` holds ``seq, ts, account_id, name``. The latest row at or before the event's ``ts``
    counts; of several at one time, the one with the highest ``seq``. The name is null where
    there is none. Inside the event's span the rows are put in order; if none comes before the
    event there, the last name of an earlier span counts, of which each span keeps one.
    """
    span = F.floor(F.unix_micros("ts") / F.lit(_SPAN_SECONDS * 1_000_000))
    asked = stored(events.withColumn("_span", span), "events")
    accounts = stored(asked.select("account_id").where("account_id IS NOT NULL").distinct(),
                      "accounts")
    known = stored(names.join(accounts, "account_id").select(
        "account_id", "ts", "seq", "name", span.alias("_span")), "names")

    latest = known.groupBy("account_id", "_span").agg(
        F.max(F.struct("ts", "seq", "name"))["name"].alias("_name"))
    needed = asked.where("account_id IS NOT NULL").select("account_id", "_span").distinct()
    earlier = Window.partitionBy("account_id").orderBy("_span").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = (needed.join(latest, ["account_id", "_span"], "full")
                     .withColumn("_earlier", F.last("_name", ignorenulls=True).over(earlier))
                     .select("account_id", "_span", "_earlier"))

    here = (known.join(needed, ["account_id", "_span"], "left_semi")
                 .select("account_id", "_span", "ts", F.lit(0).alias("_event"), "seq", "name"))
    both = here.unionByName(asked.where("account_id IS NOT NULL").select(
        "account_id", "_span", "ts", F.lit(1).alias("_event"), "seq",
        F.lit(None).cast("string").alias("name")))
    order = Window.partitionBy("account_id", "_span").orderBy("ts", "_event", "seq")
    found = (both.withColumn("_here", F.last("name", ignorenulls=True).over(order))
                 .where("_event = 1").select("seq", "account_id", "_span", "_here").distinct())
    return (asked.join(found, ["seq", "account_id", "_span"], "left")
                 .join(carried, ["account_id", "_span"], "left")
                 .select(*events.columns, F.coalesce("_here", "_earlier").alias("user_name")))
