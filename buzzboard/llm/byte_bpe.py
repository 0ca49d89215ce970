"""Byte-level BPE through a sentencepiece model built from the vocabulary.

Each byte stands for one character, each vocabulary entry becomes a piece scored by its
negative rank, and the text isn't normalised; so the model joins the same pairs in the
same order as byte-pair encoding by ranks. Texts are first cut by the split pattern,
and every cut piece is encoded separately. Decoding maps ids back to their bytes.

Defined results: null and empty texts have no ids. Every text can be encoded, and decoding
gives its UTF-8 bytes back.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from buzzboard.sources.tables import table_path

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Characters that stand for the bytes 0 to 255; none of them is white space or a control.
_BYTE_CHARS = "".join(chr(0x100 + b) for b in range(256))
#: Chunks of text whose ids a worker remembers; beyond that, it forgets those that came only once.
_REMEMBERED = 1 << 17
_TEXTS_AT_ONCE = 256
#: A space inside a run of white space, where a text can't be cut before every space.
_INNER_SPACE = re.compile(r"\s (?:\s|$)")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _spelled(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_CHARS)[0]


def sentencepiece_model(tokens: Iterable[bytes]) -> bytes:
    """A serialised BPE model whose piece ``i`` is the token of the i-th lowest rank."""
    model = model_pb2.ModelProto()
    for place, token in enumerate(tokens):
        model.pieces.add(piece=_spelled(token), score=-float(place))
    unknown = len(model.pieces)
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type = model_pb2.TrainerSpec.BPE
    spec.vocab_size, spec.unk_id = unknown + 1, unknown
    spec.bos_id = spec.eos_id = spec.pad_id = -1
    plain = model.normalizer_spec
    plain.name = "identity"
    plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        by_rank = sorted(ranks, key=ranks.__getitem__)
        self._ranks = ranks
        self._rank_of_piece = [ranks[t] for t in by_rank]
        #: By id: the bytes of the token, and the id in decimal digits.
        self._bytes = [b""] * (max(self._rank_of_piece, default=-1) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self.digits = list(map(str, range(len(self._bytes))))
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model(by_rank))
        self._pattern = regex.compile(pattern)
        self._cut_at_spaces = pattern == SPLIT_PATTERN
        self._first: dict[str, bytes] = {}
        self._spaced: dict[str, bytes] = {}
        self._again: tuple[set[str], set[str]] = set(), set()

    def _forget(self, known: dict[str, bytes], again: set[str]) -> None:
        """Keeps what came again since the last time, or nothing if that is too much as well."""
        kept = {c: known[c] for c in again} if 2 * len(again) < _REMEMBERED else {}
        known.clear()
        known.update(kept)
        again.clear()

    def _learn(self, known: dict[str, bytes], chunks: set[str], lead: str) -> None:
        """Adds the ids of chunks of text, as bytes, to ``known``."""
        new = chunks.difference(known)
        single = {c for c in new if c.isascii() and c.isalpha()}  # these the pattern can't cut
        cut = {c: self._pattern.findall(lead + c) for c in new.difference(single)}
        pieces = [lead + c for c in single]
        pieces += set(chain.from_iterable(cut.values())).difference(pieces)
        ids = dict(zip(pieces, self._merged(pieces)))
        known.update(zip(single, map(ids.__getitem__, pieces)))
        known.update((c, b"".join(map(ids.__getitem__, cut[c]))) for c in cut)

    def _merged(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of single pieces, as bytes; a piece that is a token is taken as it is."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        found = self._processor.encode(list(map(_spelled, raw)), num_threads=1) if raw else []
        rank, whole = self._rank_of_piece.__getitem__, self._ranks.get
        for piece, ids in zip(raw, found):
            yield array("I", map(rank, ids) if len(ids) > 1 and piece not in self._ranks
                        else (whole(piece),)).tobytes()

    def _chunks(self, text: str) -> tuple[list[str], list[str]]:
        """The text cut into chunks that can be encoded separately; the second have lost a
        space before them."""
        if not self._cut_at_spaces or _INNER_SPACE.search(text):
            return self._pattern.findall(text), []
        head, *rest = text.split(" ")  # No piece goes on after a space that ends a word.
        return [head], rest

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; what is new in some texts is encoded in one call."""
        texts = iter(texts)
        while some := list(islice(texts, _TEXTS_AT_ONCE)):
            cut = [self._chunks(t or "") for t in some]
            for place, (known, lead) in enumerate(((self._first, ""), (self._spaced, " "))):
                again = self._again[place]
                if len(known) > _REMEMBERED:
                    self._forget(known, again)
                chunks = set(chain.from_iterable(c[place] for c in cut))
                again |= chunks & known.keys()
                self._learn(known, chunks, lead)
            for first, rest in cut:
                yield np.frombuffer(b"".join(chain(map(self._first.__getitem__, first),
                                                   map(self._spaced.__getitem__, rest))),
                                    np.uint32)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text."""
        return next(self.encode_all([text]))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def coder(folder: str | None = None, vocabulary: str = VOCABULARY) -> ByteBpe:
    """The coder of a vocabulary file, built once in each worker process.

    ``folder`` defaults to the one that ``TOKENIZER_DIR`` names on the worker.
    """
    return ByteBpe(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary)))


def token_ids(text: Column, folder: str | None = None) -> Column:
    """The ids of each text as an array."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids.astype(np.int32) for ids in coder(folder).encode_all(texts)],
                         dtype=object)

    return encode(text)


def decoded_text(ids: Column, folder: str | None = None) -> Column:
    """The bytes that each array of ids stands for."""

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([coder(folder).decode(() if r is None else r.tolist()) for r in rows],
                         dtype=object)

    return decode(ids)


def round_trip_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: number of ids, digest of the ids, digest of the decoded bytes."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = coder(folder), []
        for ids in map(np.ndarray.tolist, bpe.encode_all(texts)):
            rows.append((len(ids), hashlib.sha256(",".join(map(bpe.digits.__getitem__, ids)).encode()).hexdigest(),
                         hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("_found")).select("doc_id", "_found.*")


def encoded_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with the ids of its texts instead of the texts.

    Every text is decoded again where it is encoded; one that doesn't come back raises. A
    worker holds the texts and ids of a few documents at a time, however many Spark hands it.
    """
    place = docs.columns.index("text")
    schema = StructType([StructField("token_ids", ArrayType(IntegerType())) if f.name == "text"
                         else f for f in docs.schema])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(folder)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                some = batch.slice(start, _TEXTS_AT_ONCE)
                texts = some.column(place).to_pylist()
                rows = []
                for text, ids in zip(texts, bpe.encode_all(texts)):
                    if bpe.decode(ids.tolist()) != (text or "").encode("utf-8", "surrogatepass"):
                        raise ValueError(
                            f"a text of {len(text or '')} characters isn't decoded as it was")
                    rows.append(ids)
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                found = pa.ListArray.from_arrays(ends, np.concatenate(rows).astype(np.int32))
                columns = [found if i == place else c for i, c in enumerate(some.columns)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(encode, schema)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return round_trip_digests(spark.read.parquet(table_path(data_dir, "documents")))
