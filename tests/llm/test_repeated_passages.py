"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

from buzzboard.llm.repeated_passages import repeated_passages, without_repeats

_LEAST, _SEED = 12, 4


def _expected(docs: list[tuple]) -> list[tuple]:
    """Marks every window whose words start in a document with a smaller id."""
    last = float("inf")
    texts = [(last if i is None else i, i, (t or "").encode().split()) for i, t in docs]
    first: dict[tuple, float] = {}
    windows = [[tuple(w[a:a + _LEAST]) for a in range(len(w) - _LEAST + 1)] for _, _, w in texts]
    for (order, _, _), some in zip(texts, windows):
        for window in some:
            first[window] = min(first.get(window, last), order)
    out = []
    for (order, doc, words), some in zip(texts, windows):
        gone = {a + i for a, window in enumerate(some) if first[window] < order
                for i in range(_LEAST)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc, len(words), len(gone), kept))
    return sorted(out, key=str)


def _found(spark, docs: list[tuple]) -> list[tuple]:
    # A column that is named like one inside the operator.
    rows = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, start int")
    kept = without_repeats(rows.repartition(3), min_words=_LEAST, seed_words=_SEED)
    return sorted((tuple(r) for r in kept.collect()), key=str)


def test_equals_comparing_all_windows(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 2)
    passages = [[word() for _ in range(rng.randint(8, 40))] for _ in range(6)]
    docs = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [word() for _ in range(rng.randint(0, 15))]
            passage = rng.choice(passages)
            cut = rng.randint(0, 10)
            words += passage[cut:] if rng.random() < 0.5 else passage
        docs.append((i, rng.choice((" ", "\n", "  ")).join(words)))
    docs += [(100 + i, docs[i][1]) for i in range(20)]
    found = _found(spark, docs)
    assert found == _expected(docs)
    assert any(0 < removed < total for _, total, removed, _ in found)


def test_odd_documents(spark):
    text = " ".join(f"w{i}" for i in range(30))
    same = "again " * 40
    docs = [(1, text), (1, text), (1, "x " + text), (None, text), (2, None), (3, ""), (4, same),
            (5, same), (6, "one two"), (7, f"{text}\u00a0end"), (8, "z " * 300_000 + text)]
    found = _found(spark, docs)
    assert found == _expected(docs)
    assert _found(spark, []) == []


def test_passages_are_whole_and_apart(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, passage), (2, f"a b {passage} c {passage} {passage}")], "doc_id long, text string")
    row, = repeated_passages(docs, min_words=_LEAST, seed_words=_SEED).collect()
    assert [tuple(p) for p in row["passages"]] == [(2, 22), (23, 63)]
