"""Ranked search over bit-sliced Bloom signatures.

The index keeps documents in blocks. A block is a matrix of bits with one column per document: a
term of a document sets a bit in four rows that follow from the term's hash. The bitwise AND of a
term's rows then shows every document with the term, and a few others. A term met 2, 4, 8 ... times
sets further bits, so the index also bounds how often it occurs. Documents with about as many
terms share a block, whose number of rows fits them, so all blocks err equally rarely.

A query adds up the weights of its terms over these rows, which gives an upper bound for the score
of every document. The ``k`` documents with the highest bounds are scored from their texts; the
lowest of their scores is the bar. Every document whose bound reaches the bar is then scored, too,
so only documents that are proven to be too low are left out.

Defined results: a null text has no terms, and neither it nor a query without terms finds or is
found; equal scores are ordered by id, null last. Repeated rows are documents of their own. Rows
of queries that repeat an id are one query with the terms of all its different texts. Other
columns are never looked at. Empty tables give an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.llm.row_keys import text_row_key
from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import table_path

K = 20
#: Terms and queries that are sent to all tasks at a time.
QUERY_TERMS, QUERIES = 1 << 14, 1 << 10

#: ASCII letters in lower case and digits stay, other ASCII characters part terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BITS_PER_TERM = 12
_ROWS_PER_TERM = 4
#: Levels of frequency: a term met at least 1, 2, 4 ... times.
_LEVELS = 12
_BLOCK_DOCS = 1024
_BLOCK_CELLS = 1 << 25
#: Hashes whose numbers of documents are added up before they are handed on.
_HELD = 1 << 22
_MIX = np.uint64(0x9FB21C651E98DF25)
#: What each level adds to the hash of a term.
_LEVEL_SHIFT = np.arange(_LEVELS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)

_INDEX = ("height int, docs array<long>, text_keys array<long>, sizes array<long>, bits binary, "
          "term long, n long")


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _hashes(some: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, some), np.uint64, len(some))


def _bit_rows(hashes: np.ndarray, level: int, height: int) -> np.ndarray:
    """The rows that terms set at a level, one line per term."""
    key = (hashes + _LEVEL_SHIFT[level]) * _MIX
    key ^= key >> np.uint64(32)
    step = key >> np.uint64(17) | np.uint64(1)
    rows = key[:, None] + np.arange(_ROWS_PER_TERM, dtype=np.uint64) * step[:, None]
    return (rows & np.uint64(height - 1)).astype(np.int64)


def _block(height: int, members: list[tuple]) -> dict:
    """A row of the index for documents ``(doc, text_key, size, hashes, counts)``."""
    columns = np.repeat(np.arange(len(members)), [len(m[3]) for m in members])
    hashes, counts = (np.concatenate([m[i] for m in members]) for i in (3, 4))
    bits = np.zeros((height, len(members)), bool)
    for level in range(_LEVELS):
        often = counts >= 1 << level
        if not often.any():
            break
        bits[_bit_rows(hashes[often], level, height), columns[often, None]] = True
    return {"height": height, "docs": [m[0] for m in members], "text_keys": [m[1] for m in members],
            "sizes": [m[2] for m in members], "bits": np.packbits(bits, axis=1).tobytes()}


_ARROW_INDEX = pa.schema([
    ("height", pa.int32()), ("docs", pa.list_(pa.int64())), ("text_keys", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("term", pa.int64()),
    ("n", pa.int64())])


def _holders(hashes: list[np.ndarray]) -> pa.RecordBatch:
    """How many documents hold each term, given the different terms of each document."""
    held, n = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_counts=True)
    empty = [pa.nulls(len(held), field.type) for field in list(_ARROW_INDEX)[:5]]
    return pa.RecordBatch.from_arrays([*empty, pa.array(held.view(np.int64)), pa.array(n)],
                                      schema=_ARROW_INDEX)


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, held, n_held = defaultdict(list), [], 0

    def block(height: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([_block(height, waiting.pop(height))], _ARROW_INDEX)

    for batch in batches:
        for doc, key, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = Counter(terms(text))
            if not found:
                continue
            hashes, counts = _hashes(found), np.fromiter(found.values(), np.int64, len(found))
            bits = int(np.minimum(np.frexp(counts)[1], _LEVELS).sum()) * _BITS_PER_TERM
            height = 1 << max(6, (bits - 1).bit_length())
            waiting[height].append((doc, key, int(counts.sum()), hashes, counts))
            if len(waiting[height]) >= max(8, min(_BLOCK_DOCS, _BLOCK_CELLS // height)):
                yield block(height)
            held.append(hashes)
            n_held += len(hashes)
            if n_held > _HELD:
                yield _holders(held)
                held, n_held = [], 0
    for height in list(waiting):
        yield block(height)
    yield _holders(held)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The signatures of all documents, and how many documents hold each term.

    Rows have either a block of documents or the hash of a ``term`` with ``n``, a part of its
    documents.
    """
    return stored(docs.select(*text_row_key(id_col, text_col), F.col(text_col).alias("text"))
                      .mapInArrow(_index_rows, _INDEX), "signatures")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch.column(1).to_pylist()):
            found = Counter(terms(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([row] * len(found), pa.int32())),
                 pa.array(found.keys(), pa.binary()), pa.array(_hashes(found).view(np.int64)),
                 pa.array(found.values(), pa.int64())], ["item", "term", "hash", "times"])


def weighted_terms(index: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """``(item, term, weight)`` of queries ``(item, text)``: rare terms weigh more.

    The weight is that of one occurrence in the query times their number.
    """
    asked = stored(queries.distinct().mapInArrow(
        _query_terms, f"item {queries.schema['item'].dataType.simpleString()}, term binary, "
                      "hash long, times long").groupBy("item", "term", "hash").agg(
                          F.sum("times").alias("times")),
        "query-terms")
    # Stored, since the partial counts are joined to the few terms that are asked for.
    wanted = stored(asked.select("hash").distinct(), "terms")
    held = (index.where("term IS NOT NULL").join(wanted, F.col("term") == F.col("hash"))
                 .groupBy("hash").agg(F.sum("n").alias("df")))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.coalesce("df", F.lit(0)) + 1)))
    return asked.join(held, "hash", "left").select("item", "term",
                                                   (rarity * F.col("times")).alias("weight"))


def _length_factor(sizes, n_docs: int, n_terms: int):
    return 75 + 25 * sizes * n_docs // n_terms


def _term_score(times, factor):
    return 1_000_000_000 * times // (1000 * times + 12 * factor)


class _Queries:
    """Some weighted queries: their different terms, and which query has which."""

    def __init__(self, items: list[dict[bytes, int]], n_docs: int, n_terms: int):
        self.items, self.n_docs, self.n_terms = items, n_docs, n_terms
        different = sorted({term for item in items for term in item})
        number = {term: i for i, term in enumerate(different)}
        self._hashes = _hashes(different)
        # Sums of whole numbers are exact in these types as long as they stay below 2**24, 2**53.
        most = max(sum(item.values()) for item in items)
        self._weights = np.zeros((len(items), len(different)),
                                 np.float32 if most < 1 << 24 else np.float64)
        for i, item in enumerate(items):
            self._weights[i, [number[term] for term in item]] = list(item.values())

    def bounds(self, height: int, bits: bytes, sizes: np.ndarray) -> np.ndarray:
        """An upper bound for the score of each query (row) and document of a block (column)."""
        slices = np.frombuffer(bits, np.uint8).reshape(height, -1)
        factor = _length_factor(sizes, self.n_docs, self.n_terms)
        total = np.zeros((len(self.items), len(sizes)), np.int64)
        left = np.arange(len(self._hashes))
        held, below = np.full((len(left), slices.shape[1]), 255, np.uint8), 0
        for level in range(_LEVELS):
            for rows in _bit_rows(self._hashes[left], level, height).T:
                held &= slices[rows]
            some = held.any(axis=1)
            left, held = left[some], held[some]
            if not len(left):
                break
            # A term's share of the score stays below a million, however often it occurs.
            score = (_term_score((2 << level) - 1, factor) if level < _LEVELS - 1
                     else np.int64(1_000_000))
            present = np.unpackbits(held, axis=1, count=len(sizes)).astype(self._weights.dtype)
            total += (self._weights[:, left] @ present).astype(np.int64) * (score - below)
            below = score
        return total

    def score(self, found: Counter, size: int, item: int) -> int:
        factor = _length_factor(size, self.n_docs, self.n_terms)
        return sum(weight * _term_score(found[term], factor)
                   for term, weight in self.items[item].items() if term in found)


_CANDIDATES = "item int, doc long, text_key long, bound long"


def _bounded(queries: _Queries, k: int, bars: list[int] | None):
    """A task that finds documents by their bounds: the ``k`` highest, or all that reach the bar."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((4, 0), np.int64)
        for batch in batches:
            for block in range(batch.num_rows):
                height, docs, keys, sizes, bits = (c[block] for c in batch.columns)
                bound = queries.bounds(height.as_py(), bits.as_py(), sizes.values.to_numpy())
                if bars is None:
                    least = -np.partition(-bound, min(k, bound.shape[1]) - 1, axis=1)[
                        :, min(k, bound.shape[1]) - 1]
                else:
                    least = np.array(bars)
                item, place = np.nonzero((bound >= least[:, None]) & (bound > 0))
                some = np.stack([item, docs.values.to_numpy()[place], keys.values.to_numpy()[place],
                                 bound[item, place]])
                if bars is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(some[0].astype(np.int32)),
                                                      *map(pa.array, some[1:])],
                                                     ["item", "doc", "text_key", "bound"])
                    continue
                best = np.concatenate([best, some], axis=1)
                best = best[:, np.lexsort((best[1], -best[3], best[0]))]
                start = np.searchsorted(best[0], best[0])
                best = best[:, np.arange(best.shape[1]) - start < k]
        if bars is None:
            yield pa.RecordBatch.from_arrays([pa.array(best[0].astype(np.int32)),
                                              *map(pa.array, best[1:])],
                                             ["item", "doc", "text_key", "bound"])

    return rows


def _rescored(queries: _Queries):
    """A task that scores the texts of ``(doc, text, items)`` exactly."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, item, score = [], [], []
            for row, (text, items) in enumerate(zip(batch.column(1).to_pylist(),
                                                    batch.column(2).to_pylist())):
                found = Counter(terms(text))
                size = found.total()
                place += [row] * len(items)
                item += items
                score += [queries.score(found, size, i) for i in items]
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), batch.column(0).take(pa.array(place, pa.int32())),
                 pa.array(score, pa.int64())], ["item", "doc", "score"])

    return rows


def _best(scores: DataFrame, k: int, by: str) -> DataFrame:
    """The ``k`` best rows of each item, ranked."""
    order = Window.partitionBy("item").orderBy(F.col(by).desc(), "doc")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_some(index: DataFrame, texts: DataFrame, queries: _Queries, k: int) -> DataFrame:
    blocks = index.where("term IS NULL").select("height", "docs", "text_keys", "sizes", "bits")

    def scored(candidates: DataFrame) -> DataFrame:
        # Stored, so that Spark joins the texts by the measured number of candidates.
        wanted = stored(candidates.groupBy("doc", "text_key").agg(
            F.collect_set("item").alias("items")), "candidates")
        return stored(texts.join(wanted, ["doc", "text_key"]).select("doc", "text", "items")
                           .mapInArrow(_rescored(queries), "item int, doc long, score long")
                           .where("score > 0"), "scores")

    likely = blocks.mapInArrow(_bounded(queries, k, None), _CANDIDATES)
    first = scored(_best(likely, k, "bound"))
    bars = [1] * len(queries.items)
    for row in first.groupBy("item").agg(F.count(F.lit(1)).alias("n"),
                                         F.min("score").alias("bar")).collect():
        if row["n"] >= k:
            bars[row["item"]] = row["bar"]
    return _best(scored(blocks.mapInArrow(_bounded(queries, k, bars), _CANDIDATES)), k, "score")


def search(docs: DataFrame, index: DataFrame, queries: DataFrame, k: int = K,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each of ``queries (item, text)``: ``item, rank, doc, score``.

    ``index`` comes from ``build_index`` over the same ``docs``. Queries go to the tasks in blocks of
    about ``QUERY_TERMS`` terms, and ``QUERIES`` at most.
    """
    spark = docs.sparkSession
    size = index.where("term IS NULL").select(
        F.sum(F.size("docs")).alias("docs"),
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms")).first()
    kind = queries.schema["item"].dataType.simpleString()
    result = spark.createDataFrame([], f"item {kind}, rank int, doc long, score long")
    if not size["docs"]:
        return result
    weighted = stored(weighted_terms(index, queries, size["docs"]).groupBy("item").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms")), "weighted")
    texts = docs.select(*text_row_key(id_col, text_col), F.col(text_col).alias("text"))

    def answered(block: list) -> DataFrame:
        some = _Queries([{bytes(t["term"]): t["weight"] for t in row["terms"]} for row in block],
                        size["docs"], size["terms"])
        names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(block)],
                                      f"item int, _name {kind}")
        return _search_some(index, texts, some, k).join(F.broadcast(names), "item").select(
            F.col("_name").alias("item"), "rank", "doc", "score")

    block, held = [], 0
    for row in weighted.toLocalIterator():
        block.append(row)
        held += len(row["terms"])
        if held >= QUERY_TERMS or len(block) == QUERIES:
            result, block, held = result.unionByName(answered(block)), [], 0
    return result.unionByName(answered(block)) if block else result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item of ``benchmark``, the documents that match its terms best."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = search(docs, build_index(docs), items.select(F.col("item_id").alias("item"), "text"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
