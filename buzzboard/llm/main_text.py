"""The main text of web pages, by a linear-chain conditional random field.

A page is cut into its leaf blocks: runs of text between block elements. Each is described by the
tags and class names above it and by the shape of its text. The model labels the sequence
of blocks as article or not: weights of the features and of neighbouring labels are trained on
labelled pages by maximum likelihood, and the best sequence is found by Viterbi's algorithm.

Defined results: a null, empty or text-free page has an empty text; markup that is cut off or badly
nested is read as far as it goes; repeated rows are pages of their own. Blocks are whole,
whatever their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.llm.labelled_pages import labelled_pages
from buzzboard.sources.tables import table_path

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt"
    " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main"
    " menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN_TAGS = frozenset("head script style noscript template title textarea svg iframe".split())
#: An opening tag ends an open element of these, unless one of the second kind is in between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
         "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
         "option": ({"option"}, {"select"})}
_P_STAYS = frozenset("body button li option td th tr tbody thead tfoot".split())


class Block(NamedTuple):
    """A run of text, what is above it, its part inside links, and its label if known."""

    text: str
    above: tuple[str, ...]
    linked: float
    main: bool


class _Element(NamedTuple):
    """An open element, with what it and those around it say about the text inside."""

    tag: str
    above: tuple[str, ...]
    near: str
    main: bool


class _PageReader(HTMLParser):
    """Takes time in proportion to the page, however many elements are left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", (), "none", False)]
        #: Where in ``_open`` each tag stands, in ascending order.
        self._places: dict[str, list[int]] = {}
        self._text: list[str] = []
        self._linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            inner = self._open[-1]
            self.blocks.append(Block(text, (*inner.above, "in " + inner.near),
                                     min(1.0, self._linked / len(text)), inner.main))
        self._text, self._linked = [], 0

    def _last(self, tags: frozenset | set) -> int:
        """Place of the innermost open element with one of the tags, 0 if there is none."""
        return max((self._places[t][-1] for t in tags if self._places.get(t)), default=0)

    def _close(self, tags: frozenset | set, within: frozenset | set = frozenset()) -> None:
        place = self._last(tags)
        if place > self._last(within):
            for element in self._open[place:]:
                self._places[element.tag].pop()
            del self._open[place:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag not in _P_STAYS or tag == "li":
                self._close({"p"}, {"button", "td", "th", "table"})
        if tag == "br":
            self._text.append(" ")
        if tag in _ENDS:
            self._close(*_ENDS[tag])
        if tag == "body":
            self._close({"head"})
        if tag not in VOID_TAGS:
            given = dict(attrs)
            names = re.findall(r"[a-z]+", " ".join(
                given.get(a) or "" for a in ("class", "id", "role", "itemprop")).lower())
            tags = () if tag in ("html", "body") else (f"<{tag}>",)
            outer = self._open[-1]
            new = [f for f in dict.fromkeys((*tags, *names)) if f not in outer.above]
            self._places.setdefault(tag, []).append(len(self._open))
            self._open.append(_Element(tag, (*outer.above, *new) if new else outer.above,
                                       tag if tag in BLOCK_TAGS else outer.near,
                                       outer.main or "data-main" in given))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close({tag})

    def handle_data(self, data):
        if self._last(HIDDEN_TAGS):
            return
        self._text.append(data)
        if self._places.get("a"):
            self._linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in their order."""
    reader = _PageReader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    return reader.blocks


def _shape(block: Block) -> tuple[str, ...]:
    words = block.text.count(" ") + 1
    return (f"words {min(7, words.bit_length())}", f"linked {round(block.linked * 3)}",
            "ends as a sentence" if block.text[-1] in ".!?:\"'" else "ends otherwise",
            "copyright" if "©" in block.text else "no copyright")


@dataclass
class BlockLabeller:
    """Weights of features for "main text" against "other", and of neighbouring labels."""

    weights: dict[str, float]
    steps: np.ndarray  # [label of the last block, label of this one]
    _above: dict[tuple[str, ...], float] = field(default_factory=dict)

    def _score(self, block: Block) -> float:
        get = self.weights.get
        if block.above not in self._above:
            if len(self._above) > 100_000:
                self._above.clear()
            self._above[block.above] = sum(get(f, 0.0) for f in block.above)
        return get("", 0.0) + self._above[block.above] + sum(get(f, 0.0) for f in _shape(block))

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks labelled as main text in the best sequence of labels."""
        (oo, om), (mo, mm) = self.steps.tolist()
        other = main = 0.0
        back = []
        for place, block in enumerate(blocks):
            score = self._score(block)
            if place:
                from_other = (other + oo >= main + mo, other + om >= main + mm)
                other, main = (max(other + oo, main + mo), max(other + om, main + mm))
                back.append(from_other)
            main += score
        chosen, label = [], main > other
        for place in range(len(blocks) - 1, -1, -1):
            if label:
                chosen.append(blocks[place])
            if place:
                label = not back[place - 1][label]
        return chosen[::-1]

    def text(self, html: str | None) -> str:
        return "\n\n".join(b.text for b in self.main_blocks(leaf_blocks(html)))


def train(pages: Iterable[str], rounds: int = 200, penalty: float = 0.5) -> BlockLabeller:
    """Fits the field to pages whose main text is marked with ``data-main``.

    The likelihood's gradient is what the labels show less what the model expects, from the
    forward and backward sums over all pages at a time.
    """
    found = [b for b in map(leaf_blocks, pages) if b]
    names = {"": 0}
    rows = [[[0, *(names.setdefault(f, len(names)) for f in (*b.above, *_shape(b)))] for b in page]
            for page in found]
    longest = max(map(len, found))
    there = np.array([[i < len(p) for i in range(longest)] for p in found])
    features = np.zeros((len(found), longest, len(names)), np.float32)
    for i, page in enumerate(rows):
        for j, row in enumerate(page):
            features[i, j, row] = 1
    gold = np.array([[i < len(p) and p[i].main for i in range(longest)] for p in found], int)
    flat, pair = features.reshape(-1, len(names)), there[:, 1:]
    seen = np.array([[((gold[:, :-1] == a) & (gold[:, 1:] == b) & pair).sum() for b in (0, 1)]
                     for a in (0, 1)], float)
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    squares = [np.full(len(names), 1e-6), np.full((2, 2), 1e-6)]
    for _ in range(rounds):
        score = np.zeros((len(found), longest, 2))
        score[..., 1] = (flat @ weights.astype(np.float32)).reshape(len(found), longest)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + score[:, t]
            ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(steps + (score[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        main = np.exp(ahead + behind - total)[..., 1] * there
        both = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None]
                      - total[..., None]) * pair[..., None, None]
        slopes = (((gold - main).reshape(-1).astype(np.float32) @ flat) - penalty * weights,
                  seen - both.sum(axis=(0, 1)) - penalty * steps)
        for value, slope, square in zip((weights, steps), slopes, squares):
            square += slope ** 2
            value += 0.5 * slope / np.sqrt(square)
    return BlockLabeller({n: float(weights[i]) for n, i in names.items()}, steps)


def main_text(model: BlockLabeller, html: Column) -> Column:
    """The main text of each page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([model.text(p) for p in pages], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return pages.select("page_id", "url", main_text(train(labelled_pages()), F.col("html"))
                        .alias("text")).withColumn("n_chars", F.length("text").cast("long"))
