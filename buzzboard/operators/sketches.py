"""Small-summary answers: approximate heavy hitters and distinct counts.

Both use mergeable sketches that Spark aggregates partially on every task, so
the shuffle carries sketches, not keys:

- ``approx_top_k`` keeps a frequent-items summary; its estimates never fall
  below the true count and exceed it by at most about 3.5 / ``max_tracked`` of
  the total, within 0.001 of the total at the default 10,000;
- ``approx_count_distinct`` is HyperLogLog++; with a relative standard
  deviation of 0.005 the error stays well inside 2%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRACKED = 10_000


def approx_top(occurrences: DataFrame, key: str, k: int = 10,
               max_tracked: int = MAX_TRACKED) -> DataFrame:
    """Approximate top ``k`` keys with their estimated counts ``est``.

    The sketch returns every item it tracks; the final order (estimate
    descending, key ascending) and the cut to ``k`` are applied to them.
    """
    summary = occurrences.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {int(max_tracked)}, {int(max_tracked)})").alias("_top"))
    items = summary.select(F.explode("_top").alias("_i"))
    return (items.select(F.col("_i.item").alias(key), F.col("_i.count").cast("bigint").alias("est"))
                 .orderBy(F.col("est").desc(), F.col(key).asc()).limit(k))


def approx_distinct_per(rows: DataFrame, group: str, key: str, out: str,
                        rsd: float = 0.005) -> DataFrame:
    """Approximate number of distinct ``key`` values per ``group``."""
    return rows.groupBy(group).agg(F.approx_count_distinct(key, rsd).cast("bigint").alias(out))
