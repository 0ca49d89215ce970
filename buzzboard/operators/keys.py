"""Key occurrences: what each of the four analytics counts in a message.

- hashtags: the first hashtag of a post without a ``delete`` key;
- keywords: every space-separated token of the text that passes the keyword
  rule (no stop prefix, at least three code points);
- authors: the display name ``user.name`` of at least three code points;
- watchlist: every token of the upper-cased text equal to an active term.

Tokens are produced by ``explode`` and filtered or joined afterwards: no lambda
functions, so every step stays inside whole-stage code generation.
"""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.text import clean_term, is_keyword, long_enough, split_spaces
from buzzboard.functions.time import bucket_end
from buzzboard.settings import FAST_LANE, SLOW_LANE
from buzzboard.sources.scratch import stored

ALL_ANALYTICS = ("hashtags", "keywords", "authors", "watchlist")

#: The fields of decoded messages from which all occurrences are counted.
COUNTED_FIELDS = ("seq", "ts", "is_delete", "first_hashtag", "user_name", "text")


def active_terms(watch_terms: DataFrame) -> DataFrame:
    """Active watchlist terms, trimmed and upper-cased, one row each."""
    return (watch_terms.where(F.col("active"))
            .select(clean_term(F.col("term")).alias("term"))
            .where(F.col("term").isNotNull())
            .distinct())


Terms = Union[tuple[str, ...], DataFrame]


def load_terms(watch_terms: DataFrame) -> Terms:
    """The active terms, stored once so that Spark joins them by their measured size."""
    return stored(active_terms(watch_terms), "terms")


def is_term(token: Column, terms: Sequence[str]) -> Column:
    return token.isin(list(terms)) if terms else F.lit(False)


def countable_hashtag() -> Column:
    return F.when(~F.col("is_delete"), F.col("first_hashtag"))


def countable_author() -> Column:
    name = F.col("user_name")
    return F.when(long_enough(name), name)


def _each(value: Column) -> Column:
    """Zero or one row: ``value`` when it is not null.

    Keys are emitted through generators rather than filters, so that the
    optimizer cannot push a condition below the JSON decoding (see
    ``decode.rows_where``).
    """
    return F.explode(F.when(value.isNotNull(), F.array(value)))


def first_hashtags(posts: DataFrame, batch_seconds: int = FAST_LANE.batch_seconds) -> DataFrame:
    """One row per countable post: ``seq, hashtag, ts, date``."""
    return (posts.select("seq", "ts", _each(countable_hashtag()).alias("hashtag"))
                 .select("seq", "hashtag", "ts", bucket_end("ts", batch_seconds).alias("date")))


def tagged_posts(posts: DataFrame) -> DataFrame:
    """``first_hashtags`` with the display name of each post's author."""
    return (posts.select("seq", "ts", "user_name", _each(countable_hashtag()).alias("hashtag"))
                 .select("seq", "hashtag", "ts", "user_name",
                         bucket_end("ts", FAST_LANE.batch_seconds).alias("date")))


def _tokens(posts: DataFrame) -> DataFrame:
    return posts.select("seq", "ts", F.explode(split_spaces(F.col("text"))).alias("_tok"))


def keyword_occurrences(posts: DataFrame, batch_seconds: int = FAST_LANE.batch_seconds
                        ) -> DataFrame:
    """One row per keyword occurrence: ``seq, text, ts, date``."""
    return (_tokens(posts).where(is_keyword(F.col("_tok")))
            .select("seq", F.col("_tok").alias("text"), "ts",
                    bucket_end("ts", batch_seconds).alias("date")))


def author_occurrences(posts: DataFrame, batch_seconds: int = SLOW_LANE.batch_seconds
                       ) -> DataFrame:
    """One row per message with a countable display name: ``seq, user_name, ts, date``."""
    return (posts.select("seq", "ts", _each(countable_author()).alias("user_name"))
                 .select("seq", "user_name", "ts", bucket_end("ts", batch_seconds).alias("date")))


def watchlist_occurrences(posts: DataFrame, terms: Sequence[str],
                          batch_seconds: int = SLOW_LANE.batch_seconds) -> DataFrame:
    """One row per watchlist hit: ``seq, words, ts, date``.

    ``upper`` applies the full Unicode mapping (``ß`` becomes ``SS``). It never
    creates or removes a space, so upper-casing each token equals splitting
    the upper-cased text.
    """
    toks = _tokens(posts).select("seq", "ts", F.upper(F.col("_tok")).alias("words"))
    if isinstance(terms, DataFrame):
        hits = toks.join(terms.select(F.col("term").alias("words")), "words")
    else:
        hits = toks.where(is_term(F.col("words"), terms))
    return hits.select("seq", "words", "ts", bucket_end("ts", batch_seconds).alias("date"))


def labelled_occurrences(posts: DataFrame, analytics: Sequence[str] = ALL_ANALYTICS,
                         terms: Terms = ()) -> DataFrame:
    """``(seq, ts, analytic, label)`` for several analytics from one decode.

    Each message is exploded once with positions: position 0 holds its
    countable hashtag, position 1 its countable author, and the positions
    after them its text tokens. A token can count twice (as a keyword and as
    a watchlist term), so a second, two-element explode tags it both ways.
    Rows without a label are dropped. Watchlist terms given as a table are
    joined to the same tokens.
    """
    want = set(analytics)
    none = F.lit(None).cast("string")
    items = F.concat(
        F.array(countable_hashtag() if "hashtags" in want else none),
        F.array(countable_author() if "authors" in want else none),
        F.coalesce(split_spaces(F.col("text")), F.array().cast("array<string>")))
    exploded = posts.select("seq", "ts", F.posexplode(items).alias("_pos", "_item"))
    pos, item = F.col("_pos"), F.col("_item")
    hit = F.upper(item)
    if "watchlist" in want:
        if isinstance(terms, DataFrame):
            exploded = exploded.join(terms.select(F.col("term").alias("_term")),
                                     F.upper(item) == F.col("_term"), "left")
            hit = F.col("_term")
        else:
            hit = F.when(is_term(hit, terms), hit)
    token_kinds = []
    if "keywords" in want:
        token_kinds.append(F.struct(F.lit("keywords").alias("a"),
                                    F.when(is_keyword(item), item).alias("l")))
    if "watchlist" in want:
        token_kinds.append(F.struct(F.lit("watchlist").alias("a"), hit.alias("l")))
    single = F.array(F.struct(
        F.when(pos == 0, F.lit("hashtags")).otherwise(F.lit("authors")).alias("a"),
        item.alias("l")))
    no_kinds = F.array().cast("array<struct<a:string,l:string>>")
    kinds = F.when(pos < 2, single).otherwise(F.array(*token_kinds) if token_kinds else no_kinds)
    tagged = exploded.select("seq", "ts", F.explode(kinds).alias("_k"))
    return (tagged.where(F.col("_k.l").isNotNull())
                  .select("seq", "ts", F.col("_k.a").alias("analytic"),
                          F.col("_k.l").alias("label")))


def key_occurrences(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """The shared input of the four leaderboards, from one decode."""
    occ = labelled_occurrences(posts, ALL_ANALYTICS, terms)
    return occ.select("seq", "analytic", "label",
                      bucket_end("ts", FAST_LANE.batch_seconds).alias("fast_date"),
                      bucket_end("ts", SLOW_LANE.batch_seconds).alias("slow_date"))


def tokenize(posts: DataFrame) -> DataFrame:
    """Every space-separated token of every text, with its 0-based position.

    Includes texts of delete notices; empty tokens from runs of spaces are kept
    so that joining the tokens with single spaces gives the text back.
    """
    return (posts.select("seq", F.posexplode(split_spaces(F.col("text")))
                         .alias("token_pos", "token"))
                 .select("seq", F.col("token_pos").cast("int").alias("token_pos"), "token",
                         F.upper("token").alias("token_upper")))
