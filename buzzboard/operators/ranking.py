"""Row numbers over a total order of a large table, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned on the order (Spark samples the order to
balance the ranges), sorted inside each range, and numbered locally; each
range's offset is the number of rows in the ranges before it, a table of one
row per range that is broadcast back.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, 3 ... following ``order``, which must be total.

    ``monotonically_increasing_id`` holds the range number in its upper bits
    and the position inside the range in its lower 33 bits. The numbered rows
    are stored so that the range counts and the rows come from one evaluation.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ided = stored(ranged.withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    sizes = ided.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    return (ided.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
                .drop("_part", "_offset", "_mid"))
