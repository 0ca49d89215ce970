"""Hashtags as people write them: spelling variants of one tag, and the words that a tag joins.

Spelling variants are found without comparing tags with each other: two forms that differ in one
place are equal once that place is left out, so forms meet under what remains of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.operators.components import connected_components
from buzzboard.sources.scratch import stored

#: Shorter hashtags are variants only if they differ in nothing but case.
MIN_LENGTH = 6


def tag_lists(posts: DataFrame) -> DataFrame:
    """``(post, tags)``: the different hashtags of every post of a decoded feed that may have some."""
    tags = F.array_distinct(F.array_compact("hashtags"))
    lists = posts.select(F.explode(F.when(
        ~F.col("is_delete") & F.col("hashtags").isNotNull(), F.array(tags))).alias("tags"))
    return lists.select(F.monotonically_increasing_id().alias("post"), "tags")


def near_forms(forms: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Links ``(a, b)`` that connect all ``form`` s one code point apart with the same digits.

    Forms that share a rest are linked to the first of them, never to each other.
    """
    long = forms.where(F.length("form") >= min_length).select(
        "form", F.regexp_replace("form", "[^0-9]", "").alias("digits"))
    at = F.col("_at")
    rests = stored(long.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("form")))).select(
        "form", "digits", "_at", F.concat(F.substring("form", F.lit(1), at - 1), F.substring(
            "form", at + 1, F.length("form"))).alias("rest")), "rests")
    first = rests.groupBy("digits", "_at", "rest").agg(
        F.min("form").alias("_first"), F.max("form").alias("_last")).where("_first < _last")
    replaced = (rests.join(first, ["digits", "_at", "rest"]).where("form <> _first")
                     .select(F.col("form").alias("a"), F.col("_first").alias("b")))
    shorter = long.select(F.col("form").alias("rest"), "digits")
    removed = rests.join(shorter, ["rest", "digits"]).select(F.col("form").alias("a"),
                                                             F.col("rest").alias("b"))
    return replaced.unionByName(removed).distinct()


def merged_spellings(lists: DataFrame) -> DataFrame:
    """``(hashtag, posts, main_spelling, group_posts)`` of all hashtags in ``lists (post, tags)``.

    A group holds a hashtag, its variants, and their variants. Its main spelling is the one in
    most posts, the first in code-point order on ties.
    """
    lists = stored(lists, "tag-lists")
    used = lists.select("post", F.explode("tags").alias("hashtag"))
    counts = stored(used.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))
                        .withColumn("form", F.lower("hashtag")), "tag-counts")
    groups = connected_components(near_forms(counts.select("form").distinct()))
    grouped = stored(counts.join(groups, counts["form"] == groups["node"], "left").select(
        "hashtag", "posts", F.coalesce("component", "form").alias("_group")), "tag-groups")
    main = grouped.groupBy("_group").agg(
        F.min(F.struct((-F.col("posts")).alias("n"), "hashtag"))["hashtag"].alias("main_spelling"))
    together = (used.join(grouped.select("hashtag", "_group"), "hashtag")
                    .select("post", "_group").distinct()
                    .groupBy("_group").agg(F.count(F.lit(1)).alias("group_posts")))
    return (grouped.join(main, "_group").join(together, "_group")
                   .select("hashtag", "posts", "main_spelling", "group_posts"))


def text_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: the lower-cased runs of letters in ``text``, without hashtags, names and links."""
    pieces = F.split(F.col("text"), r"(?U)\s+")
    plain = F.col("_piece")
    words = texts.select(F.explode(pieces).alias("_piece")).where(
        ~(plain.startswith("#") | plain.startswith("@") | plain.startswith("http")))
    return (words.select(F.explode(F.regexp_extract_all("_piece", F.lit(r"\p{L}+"), F.lit(0)))
                          .alias("word"))
                 .groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")))


def likeliest_split(run: str, found: list[tuple[int, int, int]], total: int) -> str:
    """``run`` as words, so that the product of their shares is highest.

    ``found`` lists the words inside it as ``(start, length, n)``, of ``total`` words in all. On ties
    the longer word wins where two splits first differ. Shares are compared exactly.
    """
    starting: dict[int, list[tuple[int, int]]] = {}
    for start, length, n in found:
        starting.setdefault(start, []).append((length, n))
    best: dict[int, tuple[Fraction, int]] = {len(run): (Fraction(1), 0)}
    for start in range(len(run) - 1, -1, -1):
        options = [(Fraction(n, total) * best[start + length][0], length)
                   for length, n in starting.get(start, ()) if start + length in best]
        if options:
            best[start] = max(options)
    if 0 not in best:
        return run
    words, at = [], 0
    while at < len(run):
        words.append(run[at:at + best[at][1]])
        at += best[at][1]
    return " ".join(words)


def split_hashtags(hashtags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(hashtag, words)``: each different ``hashtag`` split into words of ``vocabulary (word, n)``.

    Runs of letters are split once, however many hashtags have them; runs of digits stay whole.
    """
    vocabulary = stored(vocabulary, "vocabulary")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                          F.coalesce(F.max(F.length("word")), F.lit(0)).alias("longest")).first()
    runs = F.transform(F.regexp_extract_all("hashtag", F.lit(r"\p{L}+|[0-9]+"), F.lit(0)), F.lower)
    tags = stored(hashtags.select("hashtag").distinct().select("hashtag", runs.alias("runs")), "tags")
    parts = tags.select("hashtag", F.posexplode("runs").alias("at", "run"))
    letters = parts.select("run").where(~F.col("run").rlike("^[0-9]")).distinct()
    inside = (letters.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("run") - 1)))
                     .withColumn("length", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(
                         F.length("run") - F.col("start"), F.lit(size["longest"]))))))
                     .withColumn("word", F.substring("run", F.col("start") + 1, F.col("length"))))
    found = (inside.join(vocabulary, "word").groupBy("run")
                   .agg(F.collect_list(F.struct("start", "length", "n")).alias("found")))
    total = size["n"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [likeliest_split(run, [(f["start"], f["length"], f["n"]) for f in some], total)
                     for run, some in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.string())],
                                             ["run", "words"])

    known = stored(found.mapInArrow(split, "run string, words string"), "splits")
    joined = (parts.join(known, "run", "left").groupBy("hashtag").agg(F.array_sort(F.collect_list(
        F.struct("at", F.coalesce("words", "run").alias("words")))).alias("_parts")))
    return tags.select("hashtag").join(joined, "hashtag", "left").select(
        "hashtag", F.coalesce(F.array_join("_parts.words", " "), F.lit("")).alias("words"))
