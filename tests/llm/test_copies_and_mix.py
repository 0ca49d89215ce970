"""Exact copies, near copies and the source mix against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from buzzboard.llm import exact_dedup, mixing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, rows, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], schema)


def _texts():
    """Made-up texts: copies in other white space, near copies, and odd rows."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    texts = [None, "", "", "  \n", "one", "ONE", "one two", "a b c d e", "x " * 3000]
    for _ in range(12):
        base = words(rng.randint(5, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            other = list(base)
            for _ in range(rng.randint(0, 2)):
                other[rng.randrange(len(other))] = rng.choice(("new", "other"))
            texts.append(rng.choice((" ", "\n", "\t ")).join(other))
    return [(i, t, rng.choice(("b", "a", "c", None))) for i, t in enumerate(texts)]


def test_exact_groups_and_kept_rows(spark):
    rows = _texts()
    digest = lambda t: hashlib.sha256(re.sub(r"[ \t-\r]+", " ", t or "").encode()).hexdigest()
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[digest(t)].append(i)
    want = sorted((i, min(groups[digest(t)]), len(groups[digest(t)]),
                   i == min(groups[digest(t)]), digest(t)) for i, t, _ in rows)
    docs = _docs(spark, rows)
    assert sorted(map(tuple, exact_dedup.exact_groups(docs).collect())) == want
    # A filter of one word is full: every row takes the shuffled way, with the same result.
    assert sorted(map(tuple, exact_dedup.exact_groups(docs, filter_words=1).collect())) == want
    clash = docs.withColumnRenamed("lang", "_digest").withColumnRenamed("n_chars", "keep_id")
    kept = exact_dedup.drop_exact_copies(clash)
    assert kept.columns == clash.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(min, groups.values()))


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = _docs(spark, [(1, "t", "a"), (1, "t", "a"), (None, "t", "a"), (None, "u", "a")])
    found = exact_dedup.exact_groups(docs).collect()
    assert sorted((r["text_sha256"][:4], r["kept"]) for r in found).count(
        (hashlib.sha256(b"t").hexdigest()[:4], True)) == 1
    assert exact_dedup.drop_exact_copies(docs).count() == 2


def _components(rows, n, percent):
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} \
            if words else set()
    part = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    part[i] = part[j] = min(part[i], part[j])
    return sorted((i, len(sets[i]), part[i]) for i in sets)


def test_targets_equal_repeated_resharing(spark):
    sizes = {"a": 10, "b": 500, "c": 40, "d": 0, None: 900}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, free, want = float(sum(sizes.values())), set(sizes), {}
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total > 3 * sizes[s]}
        if not over:
            want.update({s: left * weights[s] / total for s in free})
            break
        want.update({s: 3.0 * sizes[s] for s in over})
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(want)


def test_the_mix_reaches_its_targets_and_repeats_itself(spark):
    docs = _docs(spark, _texts() + [(1000, None, "z")])
    first, again = (sorted(map(tuple, mixing.mix_sizes(docs).collect())) for _ in range(2))
    assert first == again and len(first) == docs.count()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for doc_id, size, _, goal, words in first:
        assert 0 <= words <= 3 * size
        taken[source[doc_id]] += words
        target[source[doc_id]] = goal
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    clash = docs.withColumnRenamed("lang", "whole").withColumnRenamed("n_chars", "_key")
    assert mixing.mixed_documents(clash).columns == clash.columns
