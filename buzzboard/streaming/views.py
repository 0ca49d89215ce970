"""Incrementally maintained views over a stream, safe under replays and late rows.

A view is maintained in two kinds of tables under one root folder:

- a store of what each micro-batch adds (see ``unit_store``);
- result tables partitioned by ``day``: for every unit a micro-batch
  touches, the result is recomputed from the whole store of that unit; the
  touched days are rewritten with their untouched units carried over. Day
  partitions keep the number of folders (and of partition commits per
  micro-batch) small even when a catch-up micro-batch touches many units.

A unit is a time span on which the result depends alone (an intake-cap
window, an hour). A late row only re-opens its own unit, so no watermark is
needed and nothing is dropped. The work per micro-batch is proportional to
the units it touches, not to the history.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.sources import sinks
from buzzboard.sources.scratch import shared_folder
from buzzboard.sources.tables import read_existing


def work_folder(spark: SparkSession, name: str, work_dir: str | None = None) -> str:
    """A fresh folder for a job's tables and checkpoints.

    Under ``work_dir`` when given, else under the cluster's shared checkpoint
    folder (``spark.checkpoint.dir``).
    """
    if not work_dir:
        return shared_folder(spark, f"buzzboard-{name}")
    return f"{work_dir.rstrip('/')}/buzzboard-{name}-{uuid.uuid4().hex[:12]}"


def _day(unit_col) -> F.Column:
    return F.date_from_unix_date(F.floor(unit_col / F.lit(86_400)).cast("int"))


def touched_units(df: DataFrame, unit: Column) -> list:
    """The distinct units of a (small, cached) micro-batch."""
    return sorted(r["unit"] for r in df.select(unit.alias("unit")).distinct().collect()
                  if r["unit"] is not None)


#: Tasks among which the messages that one task reads from files are dealt, at least.
_TASKS_PER_READER = 8


def task_count(batch: DataFrame) -> int:
    """How many tasks the rows of a micro-batch are dealt over; it grows with what is read.

    The session's shuffle partitions are enough for a small micro-batch; in a large one, each
    would grow with it.
    """
    return max(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               _TASKS_PER_READER * batch.rdd.getNumPartitions())


def spread(batch: DataFrame) -> DataFrame:
    """The messages of a micro-batch, dealt evenly over tasks whose number grows with it.

    One task reads at least a row group of a file, however large that is. Messages to be decoded
    or kept in memory are dealt anew, so that no task has to hold a whole file.
    """
    return batch.hint("rebalance", task_count(batch), "seq")


def _day_paths(spark: SparkSession, table: str, days: Sequence[date]) -> list[str]:
    """Folders of the given day partitions that exist."""
    folders = [f"{table.rstrip('/')}/day={d.isoformat()}" for d in days]
    return [f for f in folders if read_existing(spark, f, base=table) is not None]


def _read_days(spark: SparkSession, table: str, days: Sequence[date]) -> DataFrame | None:
    """The given day partitions of a table, listing only their folders."""
    paths = _day_paths(spark, table, days)
    if not paths:
        return None
    return spark.read.option("basePath", table).parquet(*paths)


def _date_of(day_number: int) -> date:
    return date(1970, 1, 1) + timedelta(days=int(day_number))


def replace_units(spark: SparkSession, results: dict[str, DataFrame], units: Sequence,
                  on_written: Callable[[str], None] | None = None) -> None:
    """Make each result the content of ``units`` in its day-partitioned table.

    ``results`` maps table paths to rows carrying a ``unit`` column; when
    there are several, their columns must have the same types in the same
    order (names may differ). The days holding the units are rewritten: their
    rows of other units are kept, their rows of the given units are replaced
    (a unit with no result rows ends up empty). All merged rows are
    checkpointed together to the reliable checkpoint folder before the
    overwrites, so no job reads files it is replacing. When the touched days
    hold no rows at all, nothing is written. ``on_written(path)`` is called
    after each table is written.
    """
    days = [_date_of(d) for d in sorted({u // 86_400 for u in units})]
    merged, names = None, []
    for i, (path, result) in enumerate(results.items()):
        new = result.withColumn("day", _day(F.col("unit")))
        names.append(new.columns)
        existing = _read_days(spark, path, days)
        if existing is not None:
            new = (existing.where(~F.col("unit").isin(list(units)))
                           .select(*new.columns).unionByName(new))
        tagged = new.select(F.lit(i).alias("_table"), *new.columns)
        merged = tagged if merged is None else merged.union(tagged)
    if merged is None:
        return
    merged = merged.repartition("day").checkpoint(eager=True)
    if merged.isEmpty():
        return
    for i, path in enumerate(results):
        rows = merged.where(F.col("_table") == i).drop("_table").toDF(*names[i])
        sinks.replace_partitions(rows, path, ["day"])
        if on_written:
            on_written(path)


def run_view(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
             trigger: dict | None = None, query_name: str | None = None):
    """Start a stream that hands every micro-batch to ``process``.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword set; the default
    processes what is available and stops.
    """
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
