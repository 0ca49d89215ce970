"""Spelling variants against comparing all pairs, and splits against trying all of them."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

from buzzboard.operators.hashtag_forms import likeliest_split, merged_spellings, split_hashtags


def _variants(a: str, b: str) -> bool:
    a, b = sorted((a.lower(), b.lower()), key=len)
    if a == b:
        return True
    if len(a) < 6 or len(b) - len(a) > 1 or re.sub(r"\D", "", a) != re.sub(r"\D", "", b):
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(lists: list[list[str]]) -> set[tuple]:
    tags = sorted({t for some in lists for t in some})
    group = {t: {t} for t in tags}
    for a, b in combinations(tags, 2):
        if _variants(a, b) and group[a] is not group[b]:
            group[a] |= group[b]
            for t in group[b]:
                group[t] = group[a]
    posts = {t: sum(t in some for some in lists) for t in tags}
    return {(t, posts[t], min(group[t], key=lambda v: (-posts[v], v)),
             sum(bool(group[t] & set(some)) for some in lists)) for t in tags}


def test_merged_spellings_equal_comparing_all_pairs(spark):
    # Hashtags made up for the test, with variants in one place and in case.
    rng = random.Random(6)
    tags = ["Vote2026", "vote2027", "Votes2026", "NightMarket", "tiny", "tinY", "tino", "日本語のタグ", "日本語のタク"]
    for _ in range(40):
        tag = "".join(rng.choice("abC") for _ in range(rng.randint(4, 9)))
        at = rng.randrange(len(tag))
        tags += [tag, tag.upper(), tag[:at] + "x" + tag[at + 1:], tag[:at] + tag[at + 1:], tag + "1"]
    lists = [rng.sample(sorted(set(tags)), rng.randint(0, 4)) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(lists)), "post long, tags array<string>")
    found = [tuple(r) for r in merged_spellings(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(lists)
    assert merged_spellings(rows.where("false")).count() == 0


def _all_splits(run: str):
    if not run:
        yield []
    for i in range(1, len(run) + 1):
        for rest in _all_splits(run[i:]):
            yield [run[:i], *rest]


def test_splits_equal_the_best_of_all():
    rng = random.Random(7)
    for _ in range(200):
        words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 4))): rng.randint(1, 5)
                 for _ in range(6)}
        run, total = "".join(rng.choice("ab") for _ in range(rng.randint(1, 8))), sum(words.values())
        found = [(i, len(w), n) for w, n in words.items() for i in range(len(run))
                 if run.startswith(w, i)]

        def value(split):
            share = Fraction(1)
            for word in split:
                share *= Fraction(words[word], total)
            return share, [len(word) for word in split]

        known = [s for s in _all_splits(run) if all(w in words for w in s)]
        best = " ".join(max(known, key=value)) if known else run
        assert likeliest_split(run, found, total) == best


def test_split_hashtags(spark):
    vocabulary = spark.createDataFrame([("night", 5), ("market", 3), ("nig", 1)], "word string, n long")
    tags = ["NightMarket2026", "NIGHTMARKET2026", "unknown_Night", "2026", "!?", "NightMarket2026"]
    rows = spark.createDataFrame([(t,) for t in tags], "hashtag string")
    assert {tuple(r) for r in split_hashtags(rows, vocabulary).collect()} == {
        ("NightMarket2026", "night market 2026"), ("NIGHTMARKET2026", "night market 2026"),
        ("unknown_Night", "unknown night"), ("2026", "2026"), ("!?", "")}
    assert {r["words"] for r in split_hashtags(rows, vocabulary.where("false")).collect()} == {
        "nightmarket 2026", "unknown night", "2026", ""}
