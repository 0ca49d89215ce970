"""Exact top-k search among binary codes by incremental multi-index hashing.

A code has one bit per component of its vector, in words of 64. It is cut into segments, and the
codes of each partition are indexed by the value of every segment. For a query the segments are searched at growing radii: values
that differ in 0, 1, 2 ... bits. Codes at distance ``d`` agree with the query up to
``d // segments`` bits in some segment, so once radius ``r`` is searched everything nearer than
``segments * (r + 1)`` has been seen; the search ends when the k-th distance found is.
What the partitions find is merged by distance and id.

Defined results: neighbours are ordered by distance, ties by id, and never contain the query's
own row; with fewer than k other rows all are returned. A null id or vector leaves a row out; a
null component counts as not positive, and so do those that a shorter vector lacks. Rows that repeat
an id and code are one row. An empty table has no neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import table_path

K = 10
#: Words of different query codes that are sent to all tasks at a time (half a megabyte).
QUERY_BLOCK = 1 << 16
_BITS = 64
_CODE = "array<bigint>"


def sign_code(vector: Column) -> Column:
    """The code of a vector: bit ``i % 64`` of word ``i // 64`` tells if component i is positive."""
    def word(number: Column) -> Column:
        bits = F.transform(F.slice(vector, number * _BITS + 1, F.lit(_BITS)), lambda x, i: F.when(
            x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(
            F.lit(0).cast("long")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    words = F.sequence(F.lit(0), F.floor((F.size(vector) - 1) / _BITS).cast("int"))
    return F.when(F.size(vector) > 0, F.transform(words, word)).when(
        vector.isNotNull(), F.array().cast(_CODE))


def _matrix(codes: pa.Array, words: int) -> np.ndarray:
    """One row per code; codes with fewer words are filled up with zeros."""
    lengths = codes.value_lengths().to_numpy()
    matrix = np.zeros((len(codes), words), np.uint64)
    rows = np.repeat(np.arange(len(codes)), lengths)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[rows, np.arange(len(rows)) - first] = codes.flatten().to_numpy().view(np.uint64)
    return matrix


class SegmentIndex:
    """The different codes of one partition, indexed by the values of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        width = min(16, max(8, int(np.log2(max(2, len(codes))))))
        edges = np.linspace(0, _BITS, -(-_BITS // width) + 1).astype(int).tolist()
        self._parts = []
        for word in range(codes.shape[1]):
            for low, high in zip(edges, edges[1:]):
                values = self._value(codes[:, word], low, high)
                # A segment that is the same in all codes tells none of them apart.
                if self._parts and values.min() == values.max():
                    continue
                starts = np.concatenate([[0], np.cumsum(np.bincount(values,
                                                                    minlength=1 << high - low))])
                self._parts.append((word, low, high, np.argsort(values, kind="stable"), starts))
        self.segments = len(self._parts)
        self._flips: dict[tuple[int, int], np.ndarray] = {}

    @staticmethod
    def _value(words, low: int, high: int):
        return (words >> np.uint64(low) & np.uint64((1 << high - low) - 1)).astype(np.int64)

    def _masks(self, bits: int, radius: int) -> np.ndarray:
        if (bits, radius) not in self._flips:
            self._flips[bits, radius] = np.array(
                [sum(1 << b for b in some) for some in combinations(range(bits), radius)], np.int64)
        return self._flips[bits, radius]

    def nearest(self, query: np.ndarray, enough: int, counts: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the codes that hold the ``enough`` nearest rows.

        ``counts`` says how many rows have each code. All codes up to the last distance
        are included.
        """
        seen, found = np.zeros(len(self.codes), bool), []
        for radius in range(_BITS):
            for word, low, high, order, starts in self._parts:
                values = self._value(query[word], low, high) ^ self._masks(high - low, radius)
                begin, size = starts[values], starts[values + 1] - starts[values]
                shift = np.repeat(begin - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
                met = order[np.arange(len(shift)) + shift]
                met = met[~seen[met]]
                seen[met] = True
                found.append(met)
            places = np.concatenate(found)
            far = np.bitwise_count(self.codes[places] ^ query).sum(axis=1, dtype=np.int32)
            covered = self.segments * (radius + 1) - 1
            if counts[places[far <= covered]].sum() >= enough or seen.all():
                break
        order = np.argsort(far, kind="stable")
        places, far = places[order], far[order]
        last = far[min(len(far) - 1, int(np.searchsorted(np.cumsum(counts[places]), enough)))]
        return places[far <= last], far[far <= last]


def _partition_search(queries: list[list[int]], k: int):
    """A task that finds the k + 1 nearest rows of its partition for each query code."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts or not queries:
            return
        asked = pa.array(queries, pa.list_(pa.int64()))
        words = max(1, *(pc.max(c.value_lengths()).as_py()
                         for c in (asked, *(b.column(1) for b in parts))))
        ids = np.concatenate([b.column(0).to_numpy() for b in parts])
        codes = np.concatenate([_matrix(b.column(1), words) for b in parts])
        order = np.lexsort((ids, *codes.T))
        ids, codes = ids[order], codes[order]
        starts = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]).any(axis=1)]))
        counts = np.minimum(np.diff(np.concatenate([starts, [len(codes)]])), k + 1)
        index = SegmentIndex(codes[starts])
        for place, query in enumerate(_matrix(asked, words)):
            places, far = index.nearest(query, k + 1, counts)
            # Of equal codes the smallest ids come first, and no more than k + 1 can count.
            rows = np.concatenate([ids[starts[p]:starts[p] + counts[p]] for p in places])
            far = np.repeat(far, counts[places]).astype(np.int32)
            best = np.lexsort((rows, far))[:k + 1]
            yield pa.RecordBatch.from_arrays(
                [asked.take(pa.array([place] * len(best), pa.int64())), pa.array(far[best]),
                 pa.array(rows[best])], ["code", "distance", "id"])

    return search


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k nearest of ``rows`` for each of ``queries``; both have ``id`` and ``code``.

    Returns ``id``, ``neighbours`` and ``distances``. Queries with the same code are
    searched once, and their codes go to the tasks in blocks of fixed size.
    """
    complete = "id IS NOT NULL AND code IS NOT NULL"
    rows = stored(rows.where(complete).select("id", "code").distinct(), "codes")
    queries = queries.where(complete).select("id", "code").distinct()
    different = stored(queries.select("code").distinct(), "queries")
    found, block, words = None, [], 0

    def searched(codes: list[list[int]]) -> DataFrame:
        return rows.mapInArrow(_partition_search(codes, k),
                               f"code {_CODE}, distance int, id long")

    for row in different.toLocalIterator():
        block.append(row["code"])
        words += len(row["code"])
        if words >= QUERY_BLOCK:
            part, block, words = stored(searched(block), "found"), [], 0
            found = part if found is None else found.unionByName(part)
    last = searched(block)
    found = last if found is None else found.unionByName(last)
    order = Window.partitionBy("code").orderBy("distance", "id")
    best = (found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k + 1)
                 .groupBy("code").agg(F.array_sort(F.collect_list(F.struct("distance", "id")))
                                      .alias("_near")))
    joined = queries.join(stored(best, "nearest"), "code")
    others = F.slice(F.filter("_near", lambda n: n["id"] != F.col("id")), 1, k)
    return joined.select("id", others.alias("_near")).select(
        "id", F.col("_near.id").alias("neighbours"), F.col("_near.distance").alias("distances"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 100, its nearest others by binary code."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    rows = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(rows, rows.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
