"""Token ids of a corpus as flat binary files that can be memory-mapped.

A set of token files is a folder with, for each shard,

- ``<name>.ids``: the ids of its documents one after the other, as unsigned little-endian
  integers of 2 bytes (vocabularies of up to 65,536 ids) or 4 bytes;
- ``<name>.offsets``: where each document begins in the shard, and where the last one
  ends, as unsigned 64-bit integers;
- ``<name>.docs``: the document ids, as signed 64-bit integers;

and a Parquet table ``shards`` with each shard's name, sizes and ``base``, the number of ids
in all shards before it. Documents are in ascending order of their ids within and across
shards, so ``base`` plus the offset is a document's place in the whole corpus.

A task writes files under a name of its own, and only the names of tasks that ended well
reach ``shards``: a task that is run again, or twice at a time, leaves nothing behind
that is ever read.

Defined results: a null text is an empty document, which still has its end id; a null
document id is left out of the files, since they have no place for it; repeated ids stay as
documents of their own, in any order; an empty table gives a set without shards.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buzzboard.sources.scratch import shared_folder
from buzzboard.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: Most words whose ids a task remembers, and texts whose new words are encoded together.
_REMEMBERED = 1 << 20
_TEXTS_AT_ONCE = 256
_CLOSING_MARKS = frozenset(".,;:!?")

_SHARD_ROWS = "shard int, name string, id_bytes int, n_docs long, n_ids long"


class WordEncoder:
    """A tokenizer that drops white space, with the ids of words met before remembered."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.id_bytes = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._code = "H" if self.id_bytes == 2 else "I"
        self._known: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str | None], end: int) -> Iterator[bytes]:
        """The ids of each text and then ``end``, as little-endian integers."""
        texts, last = iter(texts), array(self._code, [end]).tobytes()
        while some := list(islice(texts, _TEXTS_AT_ONCE)):
            # The vocabulary is lower case; for ASCII that can be done before looking up.
            cut = [(t.lower() if t.isascii() else t).replace("\n", " ").split(" ")
                   for t in (t or "" for t in some)]
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            new = set(chain.from_iterable(cut)).difference(self._known)
            # A mark after a letter is always encoded by itself. Letters from U+0130 on are left out,
            # since some of them are normalised to a letter and a mark.
            closed = [w for w in new if w[-1:] in _CLOSING_MARKS and w[-2:-1].isalpha()
                      and w[-2] < "\u0130"]
            bare = list(new.difference(closed).union((w[:-1] for w in closed), _CLOSING_MARKS)
                           .difference(self._known))
            found = self._tokenizer.encode_batch_fast(bare, add_special_tokens=False)
            self._known.update((w, array(self._code, e.ids).tobytes())
                               for w, e in zip(bare, found))
            self._known.update((w, self._known[w[:-1]] + self._known[w[-1]]) for w in closed)
            for words in cut:
                yield b"".join(map(self._known.__getitem__, words)) + last


@lru_cache(maxsize=2)
def encoder(folder: str | None = None, vocabulary: str = VOCABULARY) -> WordEncoder:
    """The encoder of a vocabulary file, built once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary))


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, on any store that pyarrow can reach."""
    where = fs.FileSystem.from_uri(path if "://" in path or path.startswith("/")
                                   else path.replace("file:", "", 1))
    return (fs.LocalFileSystem(use_mmap=True), where[1]) \
        if isinstance(where[0], fs.LocalFileSystem) else where


def write_token_files(docs: DataFrame, folder: str, tokenizer_dir: str | None = None,
                      end_id: int = END_ID, shards: int | None = None) -> None:
    """Encodes ``(doc_id, text)`` into a new set of token files in ``folder``.

    The ids, not the texts, are shuffled, by ranges of ``doc_id`` with about the same
    number of documents.
    """
    spark = docs.sparkSession
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id IS NOT NULL")
    cuts = named.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [1.0],
                                         10_000)).first()[0] or []
    bounds = np.unique(np.array(cuts[:n - 1], np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list(encoder(tokenizer_dir).encode_all(batch.column(1).to_pylist(),
                                                         end_id))
            shard = np.searchsorted(bounds, batch.column(0).to_numpy(), side="left")
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), batch.column(0), pa.array(ids, pa.binary())],
                ["shard", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        width, name, place = encoder(tokenizer_dir).id_bytes, uuid.uuid4().hex, None
        lengths: list[np.ndarray] = []
        ids = doc_ids = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if ids is None:
                place = batch.column(0)[0].as_py()
                ids = store.open_output_stream(f"{root}/{name}.ids")
                doc_ids = store.open_output_stream(f"{root}/{name}.docs")
            column = batch.column(2)
            for row in column:
                ids.write(row.as_buffer())
            doc_ids.write(batch.column(1).to_numpy().astype("<i8").tobytes())
            lengths.append(pa.compute.binary_length(column).to_numpy() // width)
        if ids is None:
            return
        ids.close()
        doc_ids.close()
        ends = np.cumsum(np.concatenate([[0], *lengths]), dtype=np.uint64)
        with store.open_output_stream(f"{root}/{name}.offsets") as offsets:
            offsets.write(ends.astype("<u8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "shard": place, "name": name, "id_bytes": width, "n_docs": len(ends) - 1,
            "n_ids": int(ends[-1])}], schema=pa.schema([
                ("shard", pa.int32()), ("name", pa.string()), ("id_bytes", pa.int32()),
                ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    _create_folder(folder)
    written = (named.mapInArrow(encode, "shard int, doc_id long, ids binary")
                    .repartitionById(len(bounds) + 1, F.col("shard"))
                    .sortWithinPartitions("doc_id")
                    .mapInArrow(write, _SHARD_ROWS))
    written.write.parquet(f"{folder}/written")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(_SHARD_ROWS).parquet(f"{folder}/written")
          .withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
          .write.parquet(f"{folder}/shards"))


def _create_folder(folder: str) -> None:
    store, root = _place(folder)
    store.create_dir(root, recursive=True)


def map_token_files(spark: SparkSession, folder: str, schema: str,
                    each: Callable[[np.ndarray, np.ndarray, np.ndarray, int],
                                   Iterator[pa.RecordBatch]]) -> DataFrame:
    """Applies ``each`` to every shard: its document ids, offsets, ids and base.

    The arrays are views of the mapped files. One task reads one shard.
    """
    shards = spark.read.schema(f"{_SHARD_ROWS}, base long").parquet(f"{folder}/shards")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        view = lambda name, kind: np.frombuffer(
            store.open_input_file(f"{root}/{name}").read_buffer(), kind)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            name = shard["name"]
            yield from each(view(f"{name}.docs", "<i8"), view(f"{name}.offsets", "<u8"),
                            view(f"{name}.ids", f"<u{shard['id_bytes']}"), shard["base"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks, "shard").mapInArrow(read, schema)


def document_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Per document in the files: its start, number of ids, and their CRC-32."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def checksums(docs, offsets, ids, base):
        for at in range(0, len(docs), 4096):
            ends = offsets[at:at + 4097].astype(np.int64)
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[at:at + 4096]), pa.array(ends[:-1] + base),
                 pa.array(np.diff(ends)), pa.array(sums, pa.int64())], names)

    return map_token_files(spark, folder, ", ".join(f"{n} long" for n in names), checksums)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table written as token files, and what they hold."""
    folder = shared_folder(spark, "tokens")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), folder)
    return document_checksums(spark, folder)
