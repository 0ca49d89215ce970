"""Blocks of pages and their labels: best sequence, deep pages, odd tables."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from buzzboard.llm import main_text
from buzzboard.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return main_text.train(labelled_pages(100))


def test_best_labels_of_all_sequences(model):
    rng = random.Random(4)
    tags = ("nav", "p", "div", "h1", "footer", "li", "article")
    for _ in range(60):
        page = "".join(f"<{t}>{'some words ' * rng.randint(0, 9)}{i}.</{t}>"
                       for i, t in enumerate(rng.choices(tags, k=rng.randint(1, 7))))
        blocks = main_text.leaf_blocks(page)
        score = lambda labels: (sum(model._score(b) for b, label in zip(blocks, labels) if label)
                                + sum(model.steps[a][b] for a, b in pairwise(labels)))
        best = max(score(labels) for labels in product((0, 1), repeat=len(blocks)))
        chosen = [b.text for b in model.main_blocks(blocks)]
        assert abs(score([int(b.text in chosen) for b in blocks]) - best) < 1e-9


def test_unclosed_elements():
    blocks = main_text.leaf_blocks("<nav><a>menu</nav><div class=x>" + "<span>a</i>" * 30_000
                                   + "<p>b<div>c" * 30_000)
    assert [len(b.text) for b in blocks[:3]] == [4, 30_000, 1] and len(blocks) == 60_002
    assert blocks[0].linked == 1 and blocks[1].linked == 0
    assert blocks[-1].above == ("<div>", "x", "<span>", "in div")


def test_pages_of_a_table(spark, model):
    article = "<article><h1>Title</h1><p>" + "A long sentence of the article follows. " * 8 + "</p>"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p></p>"), (4, article), (4, article)],
                                  "page_id long, html string")
    texts = pages.select("page_id", main_text.main_text(model, F.col("html")).alias("text"))
    found = sorted((r["page_id"], r["text"]) for r in texts.collect())
    assert found[:3] == [(1, ""), (2, ""), (3, "")] and found[3] == found[4]
    assert found[3][1].endswith("A long sentence of the article follows.")
    assert pages.limit(0).select(main_text.main_text(model, F.col("html"))).count() == 0
