"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from buzzboard.llm.ranked_search import build_index, search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text: str | None) -> Counter:
    return Counter(_TERM.findall((text or "").translate(_LOWER)))


def _expected(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counted = [(doc, _terms(text)) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, found in counted:
            score = 0
            for term, times in _terms(text).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                factor = 75 + 25 * found.total() * n_docs // n_terms
                score += times * weight * (10**9 * found[term] // (1000 * found[term] + 12 * factor))
            scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)
                if score < 0}
    return out


def _found(spark, docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, bits string")
    asked = spark.createDataFrame(items, "item long, text string")
    return [tuple(r) for r in search(table, build_index(table.repartition(3)), asked, k).collect()]


def test_equals_scoring_everything(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["Überall", "naïve", "x1"]
    text = lambda size: " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)]
                                 for _ in range(size))
    docs = [(i, text(rng.choice((1, 5, 40, 400)))) for i in range(300)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)]
    items = [(i, text(rng.randint(1, 30))) for i in range(12)]
    found = _found(spark, docs, items, 10)
    assert len(found) == len(set(found))
    assert set(found) == _expected(docs, items, 10)


def test_odd_texts(spark):
    docs = [(1, None), (2, ""), (3, "?!"), (4, "Apple-pie"), (5, "apple " * 9000), (6, "pie"), (6, "pie")]
    items = [(1, "APPLE pie"), (2, "unknown"), (3, None), (4, "pie"), (4, "pie")]
    found = _found(spark, docs, items, 20)
    assert set(found) == _expected(docs, [items[0], items[3]], 20)
    assert [row[1:3] for row in sorted(found) if row[0] == 4] == [(1, 4), (2, 6), (3, 6)]
    assert _found(spark, [], items, 5) == [] and _found(spark, docs, [], 5) == []
