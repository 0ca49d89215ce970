"""Mixing sources to target weights under a limit on repetitions.

The words of the mix are shared among the sources by weight. A source can give
at most ``max_epochs`` times its own words; what it can't give is shared among
the others by weight until no source is above its limit. Within a source every
document is taken as often as fits whole; what is left of the target goes, in a
seeded order, to one more repetition of single documents, the last of them in part.

Defined results: a null text has size 0; a null source is a source of its own,
last in the order; documents of size 0 take nothing, and neither does an empty
table. Repeated rows are documents of their own with the same place in the order.
Reruns agree, since the order is a hash of the id and the seed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 17
#: The seeded order is cut into 2 ** 12 slices; only the slice where a source's target is
#: reached is ordered row by row.
_SLICE_SHIFT = 52


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source: ``(source, source_size)``.

    ``weights`` are given to the sources in code-point order and repeat. Filling all
    sources to one level ``level * weight`` and clamping at the limits gives what
    repeated resharing ends in; with the sources ordered by limit / weight, the level is
    found where the first source is not clamped.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    listed = F.array(*[F.lit(float(w)) for w in weights])
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))).cast("int")
    sized = (sources.withColumn("_w", F.get(listed, place))
                    .withColumn("_most", F.col("source_size") * F.lit(float(max_epochs))))
    by_limit = Window.orderBy(F.col("_most") / F.col("_w"), F.col("source").isNull(), "source")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), \
        by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_w").over(rest)
    levels = sized.withColumn("_level", level)
    free = F.when(F.col("_most") >= F.col("_level") * F.col("_w"), F.col("_level"))
    found = levels.withColumn("_found", F.first(free, ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return found.select("source", "source_size", F.least(
        "_most", F.coalesce(F.col("_found") * F.col("_w"), F.col("_most"))).alias("target"))


def _order_key(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.col(id_col), F.lit(seed))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: target, whole repetitions, and where the extra ones end.

    ``sizes`` holds ``(source, size, _key)`` per document. Documents with a key below
    ``last_key`` are taken once more, and those at it by the share ``last_share``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.try_divide("target", "source_size")
    plan = stored(source_targets(sources, weights, max_epochs)
                  .withColumn("whole", F.coalesce(F.floor(rate + F.lit(1e-9)), F.lit(0)))
                  .withColumn("_extra", F.greatest(F.lit(0.0), F.col("target")
                                                   - F.col("whole") * F.col("source_size"))),
                  "plan")
    sliced = sizes.withColumn("_slice", F.shiftright("_key", _SLICE_SHIFT))
    slices = sliced.groupBy("source", "_slice").agg(F.sum("size").alias("_size"))
    run = Window.partitionBy("source").orderBy("_slice")
    reached = (slices.withColumn("_to", F.sum("_size").over(run))
               .withColumnRenamed("source", "_source")
               .join(plan.select(F.col("source").alias("_s"), "_extra"),
                     F.col("_source").eqNullSafe(F.col("_s")))
               .where((F.col("_to") > F.col("_extra"))
                      & (F.col("_to") - F.col("_size") <= F.col("_extra")) & (F.col("_size") > 0))
               .select("_source", F.col("_slice").alias("_at"), "_extra",
                       (F.col("_to") - F.col("_size")).alias("_start")))
    keys = (sliced.join(reached, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("_slice") == F.col("_at")))
                  .groupBy("_source", "_key", "_extra", "_start").agg(F.sum("size").alias("_size")))
    to = F.col("_start") + F.sum("_size").over(Window.partitionBy("_source").orderBy("_key"))
    last = (keys.withColumn("_to", to)
                .where((F.col("_to") > F.col("_extra"))
                       & (F.col("_to") - F.col("_size") <= F.col("_extra")) & (F.col("_size") > 0))
                .select("_source", F.col("_key").alias("last_key"),
                        F.try_divide(F.col("_extra") - F.col("_to") + F.col("_size"), "_size")
                        .alias("last_share")))
    return stored(plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
                      .select("source", "source_size", "target", "whole", "last_key",
                              "last_share"), "plan")


def _planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (with ``_source`` and ``_key``) beside the plan of their source."""
    extra = (F.when(F.col("last_key").isNull(), F.lit(0.0))
              .when(F.col("_key") < F.col("last_key"), F.lit(1.0))
              .when(F.col("_key") == F.col("last_key"), F.col("last_share"))
              .otherwise(F.lit(0.0)))
    named = plan.withColumnRenamed("source", "_plan_source")
    return (docs.join(named, F.col("_source").eqNullSafe(F.col("_plan_source")))
                .withColumn("_more", extra))


def mix_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              source_col: str = "source", weights: Sequence[float] = WEIGHTS,
              max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Per document: id, size, source_size, target and the words taken."""
    sizes = stored(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"),
                               _order_key(id_col, seed).alias("_key")), "sizes")
    rows = _planned(sizes.withColumnRenamed("source", "_source"),
                    mixing_plan(sizes, weights, max_epochs))
    taken = F.col("whole") * F.col("size") + F.round(F.col("_more") * F.col("size"))
    return rows.select(F.col("_id").alias(id_col), "size", "source_size", "target",
                       taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", weights: Sequence[float] = WEIGHTS,
                    max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of the mix in the columns of ``docs``, one for each repetition.

    No text is cut: the one partial repetition of a source counts as a whole one from
    one half on. Rows stay where they are; only the plan, one row per source, is joined.
    """
    keyed = docs.select(F.struct("*").alias("_row"), F.col(source_col).alias("_source"),
                        _order_key(id_col, seed).alias("_key"))
    sizes = stored(docs.select(F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"),
                               _order_key(id_col, seed).alias("_key")), "sizes")
    copies = (F.col("whole") + F.round("_more")).cast("int")
    planned = _planned(keyed, mixing_plan(sizes, weights, max_epochs).drop("source_size",
                                                                           "target"))
    repeated = (planned.withColumn("_copies", copies).where("_copies > 0")
                .withColumn("_copy", F.explode(F.expr("array_repeat(0, _copies)"))))
    return repeated.select("_row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sizes(spark.read.parquet(table_path(data_dir, "documents")))
