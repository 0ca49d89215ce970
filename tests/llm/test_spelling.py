"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from buzzboard.llm.spelling import spelling_variants, word_runs


def _one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _expected(words: list[str], factor: int = 10) -> set[tuple]:
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if v != w and _one_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= factor * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


def _found(spark, words: list[str | None]) -> list[tuple]:
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n int")
    return [tuple(r) for r in spelling_variants(rows).collect()]


def test_equals_comparing_all_pairs(spark):
    # Words made up for the test, from few letters so that many are near each other.
    rng = random.Random(3)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(6, 11)))
        words += [word] * rng.choice((1, 2, 3, 40, 500))
        for _ in range(6):
            at = rng.randrange(len(word))
            new = rng.choice((word[:at] + word[at + 1:], word[:at] + "b" + word[at:],
                              word[:at] + "c" + word[at + 1:]))
            words += [new] * rng.choice((1, 2, 2, 30))
    found = _found(spark, words)
    assert len(found) == len(set(found))
    assert set(found) == _expected(words)
    assert any(root not in (word, form) for word, form, root, *_ in found)


def test_words_around_the_longest_looked_up(spark):
    # Periodic and irregular words made up for the test, of 253 to 258 letters.
    rng = random.Random(4)
    words = []
    for base in ("ab" * 129, "".join(rng.choice("abcdefgh") for _ in range(258))):
        for size in range(253, 259):
            words += [base[:size]] * rng.choice((2, 30))
            at = rng.randrange(size)
            words += [base[:at] + "x" + base[at + 1:size]] * 2
            words += [base[:at] + base[at + 1:size]] * 2
    found = _found(spark, words)
    assert len(found) == len(set(found))
    assert set(found) == _expected(words)


def test_odd_words(spark):
    long = "ab" * 30_000
    words = ([None, "", "short"] + ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 30 + [long] * 2
             + [long + "x"] * 20 + ["\U0001f600aaaaaa"] * 2)
    assert set(_found(spark, words)) == {
        ("aaaaaaa", "aaaaaaaa", "aaaaaaaa", 3, 2, 30), ("aaaaaaaa", None, "aaaaaaaa", 30, 1, None),
        (long, long + "x", long + "x", 2, 1, 20), (long + "x", None, long + "x", 20, 1, None),
        ("\U0001f600aaaaaa", None, "\U0001f600aaaaaa", 2, 1, None)}
    assert _found(spark, []) == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), min_length=3)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éclairs-ABCDEFG9hijklmnop", "x"), (2, None, "y"), (3, "", "z")],
                                 "doc_id int, text string, word string")
    assert [tuple(r) for r in word_runs(docs).collect()] == [
        (1, "Éclairs"), (1, "abcdefg"), (1, "hijklmnop")]
