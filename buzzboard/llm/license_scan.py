"""Finding license notices in documents.

Fixed phrases are found where their words stand one after the other. Notices in other
words are found by an exact set-similarity join of text blocks with license templates: a
block matches when it holds at least a given share of a template's different words. The
blocks are all runs of consecutive words, across line ends, that are as long as the
template and the words that may stand between its own. The words of each template are ordered
by how many documents of the corpus have them, rarest first. Texts are cut into overlapping
parts that together hold every block. A part with a matching block must have one of the first
few words (prefix filter), and enough of the first few for the rest to make up the share
(positional filter); only in parts that pass is each block compared. A document gets the labels
of all templates that match; only of the variants of one family does a block count for the
nearest alone.

Defined results: a null text counts as empty and has no words, places or labels; repeated rows
give repeated results; documents with the same id share the templates' labels.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import table_path

#: Phrases of consecutive words, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Notices as they are usually worded, with their labels.
TEMPLATES = (
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("you can redistribute it and or modify it under the terms of the gnu general public"
     " license as published by the free software foundation", "gpl"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this"
     " software and associated documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are"
     " permitted provided that the following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution 4 0 international license",
     "cc-by"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("all rights reserved", "reserved"),
)
#: Labels of one family, whose notices differ in a word or two.
VARIANTS = ("cc-by", "cc-by-nc", "cc-by-sa")
THRESHOLD = 0.8

# Listing what a word is made of is several times faster to match than the negation of ``_GAP``.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD + "+"), F.lit(0))


def _whole_words(phrases: Sequence[str]) -> str:
    """A pattern for any of the phrases, in any ASCII case, between word borders."""
    spelled = "|".join(_GAP.join(p.split(" ")) for p in phrases)
    return f"(?i)(?<!{_WORD})(?:{spelled})(?!{_WORD})"


def phrase_places(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """Per row of ``(doc_id, text)``: number of words, and what the phrases give."""
    anywhere = _whole_words([p for p, _ in phrases])
    text = F.coalesce("text", F.lit(""))
    count = lambda of: F.regexp_count(of, F.lit(_WORD + "+")).cast("long")
    found = docs.select("doc_id", text.alias("_text"), F.regexp_extract_all(
        text, F.lit(anywhere), F.lit(0)).alias("_places"))
    hit = F.size("_places") > 0
    around = F.split("_text", anywhere, -1)
    joined = F.array_join("_places", "\n")
    labels = F.array(*[F.when(joined.rlike(_whole_words([p])), F.lit(label))
                       for p, label in phrases])
    return found.select(
        "doc_id", count(F.col("_text")).alias("n_words"),
        F.size("_places").cast("long").alias("n_base"),
        F.when(hit, count(F.get(around, F.lit(0)))).alias("first_word"),
        F.when(hit, count(F.col("_text")) - count(F.element_at(around, -1))
               - count(F.element_at("_places", -1))).alias("last_word"),
        F.when(hit, F.array_sort(F.array_distinct(F.array_compact(labels))))
         .otherwise(F.array().cast("array<string>")).alias("_base"))


def document_frequencies(docs: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """In how many documents each of a few given words occurs."""
    listed = F.array(*map(F.lit, sorted(words)))
    rows = (docs.select(F.explode(F.array_intersect(_words(F.col("text")), listed)).alias("word"))
                .groupBy("word").count().collect())
    return {r["word"]: r["count"] for r in rows}


def template_matches(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                     threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, block, template, label, share)`` of every block and template that it matches.

    ``block`` is the place of the block's first word in the text and ``template`` that of the
    template in the list, both from 0; ``share`` is the part of the template's different words
    that the block has. A block has as many words as the template divided by ``threshold``,
    fewer at the end of the text. A template of ``VARIANTS`` does not match a block that is nearer
    to one with another of these labels: that has a larger share of it or, where the shares are
    equal, more words.
    """
    spark = docs.sparkSession
    sets = [(sorted(set(t.split(" "))), label, math.ceil(len(t.split(" ")) / threshold - 1e-9))
            for t, label in templates]
    known = document_frequencies(docs, sorted({w for words, *_ in sets for w in words}))
    rows = []
    for place, (words, label, width) in enumerate(sets):
        words.sort(key=lambda w: (known.get(w, 0), w))
        need = math.ceil(threshold * len(words) - 1e-9)
        rivals = [w for w, other, _ in sets if other != label and {label, other} <= set(VARIANTS)]
        rows.append((place, label, words, words[:len(words) - need + 1], need, width, rivals))
    first = sorted({w for r in rows for w in r[3]})
    widest = max(r[5] for r in rows)
    listed = spark.createDataFrame(rows, "template int, label string, words array<string>,"
                                         " prefix array<string>, need int, width int,"
                                         " rivals array<array<string>>")
    # Only texts with one of the first words are cut into words. The blocks that start among the
    # first ``widest`` words of a part lie in it whole.
    texts = (docs.where(F.col("text").rlike(_whole_words(first)))
                 .select("doc_id", _words(F.col("text")).alias("_text")))
    cut = F.transform(F.sequence(F.lit(0), F.size("_text") - 1, F.lit(widest)), lambda i: F.struct(
        i.alias("begin"), F.slice("_text", i + 1, F.lit(2 * widest - 1)).alias("words")))
    parts = texts.select("doc_id", F.explode(cut).alias("_part")).select(
        "doc_id", F.col("_part.begin").alias("_begin"), F.col("_part.words").alias("_words"))
    probes = parts.withColumn("_word", F.explode(F.array_intersect(
        "_words", F.array(*map(F.lit, first)))))
    by_word = listed.withColumn("_word", F.explode("prefix"))
    held = F.size(F.array_intersect("prefix", "_words"))
    starts = F.sequence(F.lit(0), F.least(F.lit(widest), F.size("_words")) - 1)
    pairs = (probes.join(F.broadcast(by_word), "_word")
                   .where(held + F.size("words") - F.size("prefix") >= F.col("need"))
                   # A pair met through several words is taken at the rarest one.
                   .where(F.col("_word") == F.get(F.array_intersect("prefix", "_words"),
                                                  F.lit(0)))
                   .where(F.size(F.array_intersect("words", "_words")) >= F.col("need"))
                   .withColumn("_start", F.explode(starts)))
    block = F.slice("_words", F.col("_start") + 1, F.col("width"))

    def nearness(words: Column | str) -> Column:
        shared = F.size(F.array_intersect(words, "_block"))
        return F.struct((shared / F.size(words)).alias("share"), shared.alias("words"))

    return (pairs.withColumn("_block", block).withColumn("share", nearness("words")["share"])
                 .where(F.col("share") >= F.lit(threshold - 1e-9))
                 .where(~F.exists("rivals", lambda r: nearness(r) > nearness("words")))
                 .select("doc_id", (F.col("_begin") + F.col("_start")).alias("block"),
                         "template", "label", "share"))


def scanned_documents(docs: DataFrame) -> DataFrame:
    """Per document: its words, the phrases' places and labels, all labels, and a score.

    The score is 1 for a phrase, else the largest share of a template that a block has.
    """
    labels = stored(template_matches(docs.select("doc_id", "text")).groupBy("doc_id").agg(
        F.collect_set("label").alias("_more"), F.max("share").alias("_share")), "licenses")
    more = F.coalesce("_more", F.array().cast("array<string>"))
    return phrase_places(docs).join(labels, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("_base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", more)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("_share", F.lit(0.0)))
         .alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scanned_documents(spark.read.parquet(table_path(data_dir, "documents")))
