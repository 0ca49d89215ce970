"""The feed as a stream that is read by shard and position.

The stream's offsets are one position per shard, as a topic's would be. So it can start at any
position of each shard, and a restart goes on at exactly those that were reached. How the feed is
cut into files, and in which order they are listed, plays no part.

Readers never see messages beyond the feed's ends, a small table with the next free position of
each shard. Whoever appends to the feed writes it afterwards, with ``publish_ends``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from buzzboard.sources.tables import FEED_SCHEMA

_ARROW = pa.schema([("seq", pa.int64()), ("shard", pa.int32()), ("pos", pa.int64()),
                    ("ts", pa.timestamp("us", "UTC")), ("msg_key", pa.string()),
                    ("value", pa.string())])
_TASK_BYTES = 128 << 20
_ROWS = 4_096


def publish_ends(feed: DataFrame, path: str) -> None:
    """Lets streams read the whole ``feed`` as it is now.

    Each call adds one small file to the folder ``path``, with all shards; the newest counts.
    """
    ends = feed.groupBy("shard").agg((F.max("pos") + 1).alias("until_pos"))
    ends.coalesce(1).write.mode("append").parquet(path)


@dataclass
class Slice(InputPartition):
    """Every ``of``-th row group of a file from number ``part``, and the positions wanted."""

    file: str
    part: int
    of: int
    wanted: dict[int, tuple[int, int]]


def _files(path: str) -> tuple[fs.FileSystem, list[fs.FileInfo]]:
    """The finished Parquet files at ``path``, an absolute path or URI of a file or folder."""
    system, root = fs.FileSystem.from_uri(path)
    info = system.get_file_info(root)
    found = ([info] if info.type == fs.FileType.File
             else system.get_file_info(fs.FileSelector(root, recursive=True)))
    below = len(info.path.rstrip("/"))
    return system, [f for f in found if f.type == fs.FileType.File
                    and not any(part.startswith(("_", ".")) for part in f.path[below:].split("/"))]


def _may_hold(group: pq.RowGroupMetaData, wanted: dict[int, tuple[int, int]]) -> bool:
    """Whether a row group's statistics allow for a wanted position."""
    columns = {group.column(i).path_in_schema: group.column(i).statistics
               for i in range(group.num_columns)}
    shard, pos = columns["shard"], columns["pos"]
    if not (shard and pos and shard.has_min_max and pos.has_min_max):
        return True
    return any(shard.min <= s <= shard.max and pos.min < until and pos.max >= start
               for s, (start, until) in wanted.items())


class PositionReader(DataSourceStreamReader):
    """Offsets are ``{shard: next position}``, with shards as text."""

    def __init__(self, options: dict[str, str]):
        self._path, self._ends = options["path"], options["ends"]
        self._start = json.loads(options.get("start", "{}"))

    def initialOffset(self) -> dict[str, int]:
        return self._start

    def latestOffset(self) -> dict[str, int]:
        """The ends last published, never behind the start."""
        offset = dict(self._start)
        system, files = _files(self._ends)
        if files:
            newest = max(files, key=lambda f: (f.mtime_ns, f.path))
            with system.open_input_file(newest.path) as source:
                for row in pq.read_table(source).to_pylist():
                    shard = str(row["shard"])
                    offset[shard] = max(offset.get(shard, 0), row["until_pos"])
        return offset

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> Sequence[InputPartition]:
        wanted = {int(shard): (start.get(shard, 0), until) for shard, until in end.items()
                  if start.get(shard, 0) < until}
        if not wanted:
            return []
        slices = []
        for file in _files(self._path)[1]:
            tasks = -(-file.size // _TASK_BYTES)
            slices += [Slice(file.path, part, tasks, wanted) for part in range(tasks)]
        return slices

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        """The wanted rows of a slice; row groups without any are skipped by their statistics."""
        system, _ = fs.FileSystem.from_uri(self._path)
        shards = pa.array(partition.wanted, pa.int32())
        starts, untils = (pa.array(side, pa.int64()) for side in zip(*partition.wanted.values()))
        with system.open_input_file(partition.file) as source:
            file = pq.ParquetFile(source)
            groups = [g for g in range(partition.part, file.num_row_groups, partition.of)
                      if _may_hold(file.metadata.row_group(g), partition.wanted)]
            for batch in file.iter_batches(_ROWS, groups, _ARROW.names):
                at, pos = pc.index_in(batch.column("shard"), shards), batch.column("pos")
                keep = pc.and_(pc.greater_equal(pos, starts.take(at)), pc.less(pos, untils.take(at)))
                found = batch.filter(keep)
                if found.num_rows:
                    yield found.select(_ARROW.names).cast(_ARROW)


class FeedPositions(DataSource):
    """``spark.readStream.format("feed_positions")``, see ``read_feed_positions``."""

    @classmethod
    def name(cls) -> str:
        return "feed_positions"

    def schema(self) -> StructType:
        return FEED_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return PositionReader(self.options)


def read_feed_positions(spark: SparkSession, path: str, ends: str,
                        start: dict[int, int] | None = None) -> DataFrame:
    """The feed at ``path`` as a stream from position ``start`` of each shard.

    Shards without a start are read from position 0. Copies of one message (equal ``shard`` and
    ``pos``) come in the same micro-batch, unless they are delivered after it was read.
    """
    spark.dataSource.register(FeedPositions)
    return (spark.readStream.format("feed_positions").option("ends", ends)
            .option("start", json.dumps({str(s): p for s, p in (start or {}).items()})).load(path))
