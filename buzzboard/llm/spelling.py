"""Spelling variants: words that differ by one code point, and the word that each stands for.

Bigrams are ordered from rare to frequent over all different words. A word's prefix is its
three rarest bigrams, and its pivots are the two disjoint ones of them that are rarest together,
chosen by dynamic programming. One edit leaves one of two disjoint pivots whole, so of two near
words, the one whose prefix ends earlier in that order has a pivot that is also in the prefix of
the other. All pivots are therefore looked up among the prefixes of the other words.

Position limits keep what is found short. If the left pivot is whole and the edit lies right of
it, it stands equally far from the start in both words, and all text up to it is equal; likewise
for the right pivot and the end. Of the part that holds the edit, one half is equal too. Words
meet only where pivot, place, equal part and lengths agree; the edit distance is then verified.

Defined results: null words are left out, repeated rows count as occurrences, and other columns
are never looked at. Words shorter than ``MIN_LENGTH`` or met less than ``MIN_COUNT`` times are
left out, too. Of near words that are equally frequent, the first in code-point order is
taken. Words may have any length. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times more frequent a near word must be to count as a word's right form.
FORM_FACTOR = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bigrams are numbered by 16 bits, so that their counts always fit the driver.
_GRAMS = 1 << 16
_PREFIX = 3
#: Longest words whose rarest bigrams are looked up, and whose edit distance Spark calculates.
_SHORT = 255
#: Code points that are worked on together.
_CELLS = 1 << 18
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_MIX = np.uint64(0x9FB21C651E98DF25)


def word_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with one row per run of Latin letters in the text, lower-cased as ``word``.

    Only A-Z are lower-cased. Runs shorter than ``min_length`` are left out.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}+"), F.lit(0))
    lower = F.when(F.col("_run").rlike("[A-Z]"), F.translate("_run", _UPPER, _LOWER))
    others = [c for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*others, F.explode(runs).alias("_run")).select(
        *others, F.coalesce(lower, "_run").alias("word"))


def _matrices(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of similar length as rows of code points: their places, lengths and letters."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(order):
        # As many rows as fit when each is as wide as the longest among them.
        widths = sizes[order[at:at + _CELLS]]
        fit = max(1, int(np.searchsorted(widths * np.arange(1, len(widths) + 1), _CELLS,
                                         side="right")))
        rows, at = order[at:at + fit], at + fit
        width = sizes[rows]
        letters = np.zeros((len(rows), int(width[-1])), np.uint64)
        letters[np.arange(letters.shape[1]) < width[:, None]] = np.frombuffer(
            "".join(words[i] for i in rows).encode("utf-32-le"), "<u4")
        yield rows, width, letters


def _grams(letters: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each bigram, and which cells hold one."""
    pair = (letters[:, :-1] << np.uint64(32) | letters[:, 1:]) * _MIX
    return ((pair >> np.uint64(48)).astype(np.int64),
            np.arange(letters.shape[1] - 1) < (width - 1)[:, None])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_GRAMS, np.int64)
    for batch in batches:
        for _, width, letters in _matrices(batch.column(0).to_pylist()):
            grams, real = _grams(letters, width)
            counts += np.bincount(grams[real], minlength=_GRAMS)
    met = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["gram", "n"])


def _pivots(cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the two bigrams without a common letter that cost least together."""
    rows = len(cost)
    left, left_cost = np.zeros(rows, np.int64), np.full(rows, np.inf)
    best, first, second = np.full(rows, np.inf), np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    for place in range(2, cost.shape[1]):
        nearer = cost[:, place - 2] < left_cost
        left[nearer], left_cost[nearer] = place - 2, cost[nearer, place - 2]
        total = left_cost + cost[:, place]
        better = total < best
        best[better], first[better], second[better] = total[better], left[better], place
    return first, second


class _Parts:
    """Hashes of parts of words, for keys under which near words meet."""

    def __init__(self, letters: np.ndarray, width: np.ndarray):
        steps = np.multiply.accumulate(np.full(letters.shape[1] + 1, _STEP))
        self._back = np.multiply.accumulate(np.full(letters.shape[1] + 2, _BACK))
        mixed = (letters + np.uint64(1)) * _MIX
        mixed ^= mixed >> np.uint64(31)
        self._sums = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
        np.cumsum(mixed * steps[:-1], axis=1, out=self._sums[:, 1:])
        self._width = width

    def _hash(self, row, start, end):
        start, end = np.clip(start, 0, self._width[row]), np.clip(end, 0, self._width[row])
        return (self._sums[row, end] - self._sums[row, start]) * self._back[start]

    def keys(self, row: np.ndarray, place: np.ndarray, whole_left: bool, longer: int
             ) -> list[np.ndarray]:
        """Keys of words in ``row`` with a whole bigram at ``place``.

        ``whole_left`` says on which side the edit does not lie, ``longer`` by how much the near
        word is longer. There is one key for each half that may be equal. The halves are
        cut by the length of the near word, so that both words cut alike.
        """
        width = self._width[row]
        zero = np.zeros_like(place)
        if whole_left:
            start, end, fixed = place + 2, width, place
            half = (width + longer - start) // 2
            parts = [(zero, start + half, end, end),
                     (zero, start, start + half - longer, end)]
        else:
            fixed = width - place
            half = (place + longer) // 2
            parts = [(zero, zero, half - longer, width), (zero, half, place, width)]
        out = []
        for kind, (a, b, c, d) in enumerate(parts):
            key = (fixed * 4 + 2 * whole_left + kind).astype(np.uint64)
            for part in (self._hash(row, a, b), self._hash(row, c, d),
                         (width + longer).astype(np.uint64)):
                key = (key ^ part) * _MIX
                key ^= key >> np.uint64(29)
            out.append(key)
        return out


def _lookup_rows(rank: np.ndarray, counts: np.ndarray, pivots: bool):
    """A task that gives the keys of all pivots of each word, or of all its prefix.

    A very long word can repeat its rarest bigrams thousands of times. Next to such a word, the two
    bigrams in its middle serve as pivots, whatever they are.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for places, width, letters in _matrices(words):
                grams, real = _grams(letters, width)
                order = np.where(real, rank[grams], _GRAMS)
                last = np.partition(order, _PREFIX - 1, axis=1)[:, _PREFIX - 1]
                prefix = order <= last[:, None]
                parts, found = _Parts(letters, width), []
                every = np.arange(len(width))
                if pivots:
                    first, second = _pivots(np.where(prefix, counts[grams], np.inf))
                    for longer in (-1, 0, 1):
                        near = width + longer
                        far = near > _SHORT
                        bar = np.where(far, 0, last)
                        for whole_left, place in (
                                (True, np.where(far, near // 2 - 2, first)),
                                (False, np.where(far, width - (near - near // 2), second))):
                            found += [(every, bar, key)
                                      for key in parts.keys(every, place, whole_left, longer)]
                else:
                    far = width > _SHORT
                    row, place = np.nonzero(prefix & ~far[:, None])
                    middle = width[far] // 2
                    for whole_left in (True, False):
                        some = np.concatenate([row, every[far]])
                        at = np.concatenate([place, middle - 2 * whole_left])
                        found += [(some, last[some], key)
                                  for key in parts.keys(some, at, whole_left, 0)]
                row, bar, key = (np.concatenate(x) for x in zip(*found))
                chosen = batch.take(pa.array(places[row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(bar.astype(np.int32)), *chosen.columns],
                    ["key", "last", "word", "n"])

    return rows


def _one_apart(a: str, b: str) -> Column:
    """True when two different words differ by one code point inserted, deleted or replaced.

    Spark's own edit distance takes very long for long texts. They are compared from the first
    difference on.
    """
    wide, size = (F.length(a), F.length(b)), F.greatest(F.length(a), F.length(b))
    differs = F.array_position(F.zip_with(F.split(a, ""), F.split(b, ""),
                                          lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    rest = [F.substring(word, differs + (own >= other).cast("int"), size)
            for word, own, other in ((a, *wide), (b, *wide[::-1]))]
    return F.when(size <= _SHORT, F.levenshtein(a, b, 1) == 1).otherwise(rest[0] == rest[1])


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``(word, n)`` that differ by one code point.

    Each pair is there both ways. Words must be different and have four code points or more.
    """
    grams = counts.select("word").mapInArrow(_count_grams, "gram long, n long").groupBy("gram") \
                  .agg(F.sum("n").alias("n")).collect()
    met = np.zeros(_GRAMS, np.int64)
    for row in grams:
        met[row["gram"]] = row["n"]
    rank = np.empty(_GRAMS, np.int64)
    rank[np.argsort(met, kind="stable")] = np.arange(_GRAMS)
    schema = "key long, last int, word string, n long"
    seek, held = (counts.select("word", "n").mapInArrow(_lookup_rows(rank, met, side), schema)
                  .alias(name) for side, name in ((True, "a"), (False, "b")))
    pairs = seek.join(held, (F.col("a.key") == F.col("b.key"))
                      & (F.col("a.last") <= F.col("b.last"))
                      & (F.col("a.word") != F.col("b.word")) & _one_apart("a.word", "b.word"))
    return (pairs.select(F.inline(F.array(
                    *[F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"),
                               F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")])))
                 .repartition("word").distinct())


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms ``(word, form)`` lead in the end.

    Each form is many times more frequent than its word, so chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(roots.join(onward, "root", "left"), "roots")
        if further.where("_next IS NOT NULL").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      factor: int = FORM_FACTOR) -> DataFrame:
    """Per different ``word``: how often it occurs, its near words, its right form and root.

    ``words`` has one row per occurrence. ``form`` is the most frequent near word if it is at
    least ``factor`` times as frequent, else null; ``root`` is where forms lead in the end.
    Returns ``word, form, root, n, n_near, form_n``.
    """
    if min_length < 4:
        raise ValueError("words of less than four code points have no two disjoint pivots")
    counts = stored(words.where(F.length("word") >= min_length).groupBy("word")
                         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                  best.alias("_best"))
    right = -F.col("_best.n") >= factor * F.col("n")
    formed = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(right, F.col("_best.word")).alias("form"),
        F.when(right, -F.col("_best.n")).alias("form_n")), "forms")
    roots = _follow(formed.where("form IS NOT NULL").select("word", "form"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
