"""Passages that repeat across documents, found by seeds that are extended both ways.

Of every ``MIN_WORDS`` consecutive words, winnowing picks the sequence of ``SEED_WORDS`` words with
the smallest hash. Equal passages pick equal seeds, so documents are joined on them, and no passage
over the length threshold is missed. A seed is first extended both ways over its whole stretch:
all words of the windows that picked it. Equal stretches are repeats as a whole. Where documents
share a seed but not the stretch, as at the edges of a passage, the windows of the stretch
are compared one by one. Repeats that touch are joined, so that what is returned is maximal.

Documents are never paired: each hash is reduced to the smallest document that has it, so a
passage in a third of all documents costs one row for each task before the shuffle.

Defined results: a null text has no words; a null id counts as larger than all others; rows that
repeat an id are one document, whose texts don't take words from each other; other columns
are carried along. Equal text within one document is no repeat. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.llm import bloom
from buzzboard.llm.row_keys import text_row_key
from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import table_path

MIN_WORDS = 50
SEED_WORDS = 8

#: Words that are worked on together, unless one document has more, and words remembered.
_WORDS_AT_ONCE = 1 << 18
_REMEMBERED = 1 << 20
#: Low bits of a sort value that hold a seed's place; the others hold its hash.
_PLACE_BITS = np.uint64(28)
_PLACE = np.uint64((1 << 28) - 1)
_FACTORS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA24BAED4963EE407))
_MIX = np.uint64(0x9FB21C651E98DF25)


class _WordHashes(dict):
    """64-bit hashes of words, remembered after their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


class _Ranges:
    """Hashes of ranges of words: two numbers each, from running sums."""

    def __init__(self, words: np.ndarray):
        self._sums = []
        for factor, values in zip(_FACTORS, (words, _mixed(words))):
            powers = np.multiply.accumulate(np.full(len(words), factor))
            back = np.multiply.accumulate(np.full(len(words),
                                                  np.uint64(pow(int(factor), -1, 1 << 64))))
            self._sums.append((np.concatenate([np.zeros(1, np.uint64),
                                               np.cumsum(values * powers)]), back))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        size = (ends - starts).astype(np.uint64)
        return [_mixed((sums[ends] - sums[starts]) * back[starts] + size).view(np.int64)
                for sums, back in self._sums]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def _word_blocks(texts: list[str | None], known: _WordHashes
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents in blocks: their places in ``texts``, where each ends, and all word hashes."""
    places, sizes, words = [], [], []
    for place, text in enumerate(texts):
        some = (text or "").encode("utf-8", "surrogatepass").split()
        places.append(place)
        sizes.append(len(some))
        words += some
        if len(words) >= _WORDS_AT_ONCE or place == len(texts) - 1:
            if len(known) > _REMEMBERED:
                known.clear()
            yield (np.array(places), np.cumsum(sizes),
                   np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            places, sizes, words = [], [], []


def _stretches(words: np.ndarray, ends: np.ndarray, least: int, seed: int):
    """``(document, start, end, seed hash)`` of the stretch of each picked seed in a block."""
    windows = len(words) - least + 1
    if windows <= 0:
        return None
    grams = np.zeros(len(words) - seed + 1, np.uint64)
    for i in range(seed):
        grams = grams * _FACTORS[0] + words[i:len(words) - seed + 1 + i]
    grams = _mixed(grams)
    order = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    picked = (_least(order, least - seed + 1) & _PLACE).astype(np.int64)
    first = np.arange(windows)
    document = np.searchsorted(ends, first, side="right")
    whole = first + least <= ends[document]
    first, picked, document = first[whole], picked[whole], document[whole]
    if not len(first):
        return None
    fresh = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
    final = np.concatenate([fresh[1:], [len(first)]]) - 1
    return document[fresh], first[fresh], first[final] + least, grams[picked[fresh]].view(np.int64)


def _seeded(least: int, seed: int):
    """A task that turns ``(doc, text_key, text)`` into stretches."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for places, ends, words in _word_blocks(batch.column(2).to_pylist(), known):
                found = _stretches(words, ends, least, seed)
                if found is None:
                    continue
                document, start, end, hashes = found
                one, two = _Ranges(words).hashes(start, end)
                begins = np.concatenate([[0], ends[:-1]])[document]
                doc, key = batch.select([0, 1]).take(pa.array(places[document])).columns
                yield pa.RecordBatch.from_arrays(
                    [doc, key, pa.array(start - begins), pa.array(end - begins), pa.array(hashes),
                     pa.array(one), pa.array(two)],
                    ["doc", "text_key", "start", "end", "seed", "one", "two"])

    return rows


def _windowed(least: int):
    """A task that turns ``(doc, text_key, text, open)`` into the windows of the open stretches."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            stretches = batch.column(3).to_pylist()
            for places, ends, words in _word_blocks(batch.column(2).to_pylist(), known):
                begins, row, start = np.concatenate([[0], ends[:-1]]), [], []
                for place, begin in zip(places.tolist(), begins.tolist()):
                    for stretch in stretches[place]:
                        some = np.arange(stretch["start"], stretch["end"] - least + 1)
                        start.append(some + begin)
                        row.append(np.full(len(some), place))
                start, row = np.concatenate(start), np.concatenate(row)
                one, two = _Ranges(words).hashes(start, start + least)
                doc, key = batch.select([0, 1]).take(pa.array(row)).columns
                yield pa.RecordBatch.from_arrays(
                    [doc, key, pa.array(start - begins[row - places[0]]), pa.array(one),
                     pa.array(two)], ["doc", "text_key", "start", "one", "two"])

    return rows


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The ``keys`` that several documents have, and the smallest of these documents."""
    return (rows.groupBy(*keys).agg(F.min("doc").alias("first"), F.max("doc").alias("_last"))
                .where("first < _last").drop("_last"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """``(doc, text_key, passages)``: where a text repeats one of a document with a smaller id.

    ``passages`` lists ``(start, end)`` in words, in order and apart from each other. Every word
    is in one of them that lies in ``min_words`` consecutive words which a smaller document has,
    too. Texts without any are left out.
    """
    texts = docs.select(*text_row_key(id_col, text_col), F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(_seeded(min_words, seed_words), "doc long, text_key long, "
                   "start long, end long, seed long, one long, two long"), "stretches")
    copies = stored(_shared(found, "one", "two"), "copies")
    judged = stored(found.join(copies, ["one", "two"], "left").select(
        "doc", "text_key", "start", "end", "seed",
        F.coalesce(F.col("first") < F.col("doc"), F.lit(False)).alias("copy")), "judged")
    others = judged.where("NOT copy")
    seeds = stored(_shared(others, "seed"), "seeds")
    unsure = stored(others.join(seeds, "seed").groupBy("doc", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("open")), "unsure")
    _, some = _split_texts(texts, unsure)
    windows = stored(some.join(unsure, ["doc", "text_key"]).select("doc", "text_key", "text", "open")
                          .mapInArrow(_windowed(min_words), "doc long, text_key long, start long, "
                                                            "one long, two long"), "windows")
    edges = (windows.join(stored(_shared(windows, "one", "two"), "edges"), ["one", "two"])
                    .where("first < doc")
                    .select("doc", "text_key", "start", (F.col("start") + min_words).alias("end")))
    return _joined(judged.where("copy").select("doc", "text_key", "start", "end").union(edges))


def _split_texts(texts: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` that are not among ``keys`` for certain, which need no shuffle, and the others."""
    key = F.xxhash64("doc", "text_key")
    held = stored(bloom.filter_of(bloom.with_bits(keys, key)), "filter")
    return bloom.split(texts, key, held)


def _joined(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or touch made one, as a list for each text."""
    text = Window.partitionBy("doc", "text_key").orderBy("start", "end")
    before = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_apart", apart).withColumn("_number", F.sum("_apart").over(text))
    return (numbered.groupBy("doc", "text_key", "_number")
                    .agg(F.min("start").alias("start"), F.max("end").alias("end"))
                    .groupBy("doc", "text_key")
                    .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages")))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, passages in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            total.append(len(words))
            for passage in reversed(passages or []):
                del words[passage["start"]:passage["end"]]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space."""
    passages = stored(repeated_passages(docs, id_col, text_col, min_words, seed_words), "passages")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *text_row_key(id_col, text_col))
    kind = docs.schema[id_col].dataType.simpleString()
    clean, others = _split_texts(rows, passages)
    none = F.lit(None).cast(passages.schema["passages"].dataType)
    cut = others.join(passages, ["doc", "text_key"], "left").select("id", "text", "passages")
    return (clean.select("id", "text", none.alias("passages")).unionByName(cut)
                .mapInArrow(_cut_out, f"id {kind}, n_words long, n_removed long, kept string")
                .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words counted, and a checksum of those that repeat no other."""
    kept = without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
