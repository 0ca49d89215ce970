"""What a stream's micro-batches add to time units, kept so that a unit is quick to read for ever.

A unit is a time span on which a result depends alone (an intake-cap window, an hour). Every
micro-batch writes its rows to one folder of its own. If that were all, a unit that 5,000
micro-batches touched would lie in 5,000 folders. So a micro-batch also takes in what earlier ones
have stored for the units it touches, in the manner of a binary counter: the second write of a
unit takes in the first, the fourth takes in the third and the second, and so on. After ``n``
writes a unit lies in at most ``log2(n) + 1`` folders, and each row has been copied as often at most.

Which folders hold a unit stands in a small table of states, one row per unit. It is written
last, to one of two places in turn. Until then the state of the micro-batch before is valid, with
all folders it names: a stop at any moment, also while folders are merged, leaves nothing lost or
counted twice, because Spark repeats the micro-batch, which then writes the same again. Folders that
were taken in are never read again; they stay until whoever owns the disk removes them by age.

A unit can be closed behind a place in ``(ts, seq)`` order. Rows behind it are neither stored nor
read from then on, and the next merge leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buzzboard.sources.tables import read_existing

_STATE = "unit long, writes long, folders array<long>, last_us long, last_seq long"


@dataclass(frozen=True)
class Unit:
    """How often a unit was written, which micro-batches' folders hold it, and where it is closed."""

    writes: int = 0
    folders: tuple[int, ...] = ()
    last: tuple[int, int] | None = None

    def taken_in(self) -> tuple[int, ...]:
        """The folders that the next write of this unit takes in."""
        ones = (self.writes ^ self.writes + 1).bit_length() - 1
        return self.folders[len(self.folders) - ones:]

    def written(self, folder: int) -> Unit:
        """The unit after a write to ``folder``."""
        kept = self.folders[:len(self.folders) - len(self.taken_in())]
        return replace(self, writes=self.writes + 1, folders=(*kept, folder))


def read_state(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The table of states that the micro-batch before ``batch_id`` left."""
    rows = None
    if batch_id > 0:
        rows = read_existing(spark, f"{path}/{(batch_id - 1) % 2}", schema=schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def write_state(rows: DataFrame, path: str, batch_id: int) -> None:
    """Makes ``rows`` the state after ``batch_id``; every micro-batch must write one."""
    rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/{batch_id % 2}")


class UnitStore:
    """The store as one micro-batch sees it; ``commit`` makes what it added last."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self._spark, self._path, self._batch_id = spark, path.rstrip("/"), batch_id
        self._before = read_state(spark, f"{self._path}/state", batch_id, _STATE)
        self._known: dict[int, Unit] = {}
        self._changed: set[int] = set()
        self._schema: StructType | None = None

    def _load(self, units: Iterable[int]) -> None:
        new = [u for u in units if u not in self._known]
        if not new:
            return
        self._known.update((u, Unit()) for u in new)
        for row in self._before.where(F.col("unit").isin(new)).collect():
            last = None if row["last_us"] is None else (row["last_us"], row["last_seq"])
            self._known[row["unit"]] = Unit(row["writes"], tuple(row["folders"]), last)

    def folders(self, unit: int) -> tuple[int, ...]:
        """The micro-batches whose folders hold a unit now."""
        self._load([unit])
        return self._known[unit].folders

    def until_closed(self, rows: DataFrame, units: Iterable[int]) -> DataFrame:
        """``rows`` without those behind the place where their unit is closed."""
        units = list(units)
        self._load(units)
        closed = [(u, *self._known[u].last) for u in units if self._known[u].last]
        if not closed:
            return rows
        places = self._spark.createDataFrame(closed, "unit long, _us long, _seq long")
        counted = (F.col("_us").isNull()
                   | (F.struct(F.unix_micros("ts"), "seq") <= F.struct("_us", "_seq")))
        return rows.join(F.broadcast(places), "unit", "left").where(counted).drop("_us", "_seq")

    def _stored(self, folders: dict[int, tuple[int, ...]]) -> DataFrame:
        """The rows of each unit in the given folders."""
        pairs = [(u, f) for u, some in folders.items() for f in some]
        if not pairs:
            return self._spark.createDataFrame([], self._schema)
        held = self._spark.createDataFrame(pairs, "unit long, _folder long")
        rows = self._spark.read.schema(self._schema).option("basePath", self._path).parquet(
            *[f"{self._path}/batch={f}" for f in sorted({f for _, f in pairs})])
        wanted = (rows["unit"] == held["unit"]) & (rows["batch"] == held["_folder"])
        found = (rows.where(F.col("unit").isin(list(folders)))
                     .join(F.broadcast(held), wanted, "left_semi").select(*self._schema.names))
        return self.until_closed(found, folders)

    def add(self, rows: DataFrame, units: Iterable[int], tasks: int | None = None) -> None:
        """Stores this micro-batch's rows of ``units``; ``rows`` has a column ``unit``.

        Rows of units that can be closed have ``ts`` and ``seq``, too. The units are dealt over
        ``tasks`` tasks, by default the session's shuffle partitions; Spark joins small ones.
        """
        units = list(units)
        self._load(units)
        self._schema = StructType([*rows.schema.fields])
        merged = {u: self._known[u].taken_in() for u in units}
        new = self.until_closed(rows, units).select(*self._schema.names)
        if any(merged.values()):
            new = new.unionByName(self._stored({u: some for u, some in merged.items() if some}))
        dealt = new.hint("rebalance", *([tasks] if tasks else []), "unit")
        (dealt.sortWithinPartitions("unit")
            .write.mode("overwrite").parquet(f"{self._path}/batch={self._batch_id}"))
        self._known.update((u, self._known[u].written(self._batch_id)) for u in units)
        self._changed.update(units)

    def read(self, units: Iterable[int], schema: str | None = None) -> DataFrame:
        """All stored rows of ``units``, with what this micro-batch has added.

        Before the first ``add``, ``schema`` names the columns.
        """
        units = list(units)
        if schema is not None:
            self._schema = StructType.fromDDL(schema)
        self._load(units)
        return self._stored({u: self._known[u].folders for u in units})

    def close(self, places: dict[int, tuple[int, int]]) -> None:
        """Closes units behind a place: the microseconds and ``seq`` of the last row that counts."""
        self._load(places)
        self._known.update((u, replace(self._known[u], last=last)) for u, last in places.items())
        self._changed.update(places)

    def commit(self) -> None:
        """Makes the micro-batch's additions valid for the next one."""
        new = [(u, self._known[u].writes, list(self._known[u].folders),
                *(self._known[u].last or (None, None))) for u in sorted(self._changed)]
        rows = self._before.where(~F.col("unit").isin(sorted(self._changed))) if new \
            else self._before
        write_state(rows.unionByName(self._spark.createDataFrame(new, _STATE)),
                    f"{self._path}/state", self._batch_id)
