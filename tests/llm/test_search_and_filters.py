"""Licence notices, URL verdicts and nearest codes against plain Python on small rows."""

from __future__ import annotations

import math
import random
import textwrap

import pytest
from pyspark.sql import functions as F

from buzzboard.llm import binary_search, license_scan, url_reputation


def test_license_phrases_and_notices(spark):
    texts = {
        0: None, 1: "", 2: "no notice here", 3: "The MIT-License, again: mit\nlicense.",
        4: "Apache LICENSE and apache licenses; GNU General Public License.",
        5: "Intro\nlicensed, under the Apache Software License version 2\nend", 6: "summit license",
        7: "All rights reserved.", 8: "word " * 20_000 + "cc by",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r["doc_id"]: tuple(r)[1:7] for r in license_scan.scanned_documents(docs).collect()}
    assert found == {
        0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""),
        2: (3, 0, None, None, "", ""), 3: (6, 2, 1, 4, "mit", "mit"),
        4: (9, 2, 0, 5, "apache,gpl", "apache,gpl"), 5: (10, 0, None, None, "", "apache"),
        6: (2, 0, None, None, "", ""), 7: (3, 0, None, None, "", "reserved"),
        8: (20_002, 1, 20_000, 20_000, "cc-by", "cc-by"),
    }
    assert license_scan.scanned_documents(docs.limit(0)).count() == 0


def test_template_join_finds_every_block(spark):
    rng = random.Random(6)
    templates = [("a b c d e", "one"), ("c d e f g h i", "two"), ("a i", "three")]
    texts = ["".join(w + rng.choice(" \n") for w in rng.choices("abcdefghixyz", k=rng.randint(1, 60)))
             for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    want = set()
    for doc_id, text in enumerate(texts):
        for words, label in templates:
            width = math.ceil(len(words.split()) / 0.6)
            for place in range(len(text.split())):
                held = set(text.split()[place:place + width]) & set(words.split())
                if len(held) >= 0.6 * len(words.split()):
                    want.add((doc_id, place, label, len(held) / len(words.split())))
    found = license_scan.template_matches(docs, templates, 0.6).collect()
    assert {(r["doc_id"], r["block"], r["label"], r["share"]) for r in found} == want
    assert len(found) == len(want)


def test_notices_wrapped_over_lines(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of"
               " this software and associated documentation files (the \"Software\"), to deal in",
        "bsd": "Redistribution and use in source and binary forms, with or without modification,"
               " are permitted provided that the following conditions are met:",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the"
               " terms of the GNU General Public License as published by the Free Software"
               " Foundation, either version 3 of the License, or (at your option) any later version.",
    }
    rows = [(f"{label} {width}", "# Intro\n" + textwrap.fill(text, width, initial_indent="# ",
                                                             subsequent_indent="# "))
            for label, text in notices.items() for width in (30, 72, 80, 1000)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = {r["doc_id"]: r["labels"] for r in license_scan.scanned_documents(docs).collect()}
    assert found == {name: name.split(" ")[0] for name, _ in rows}


def test_every_notice_of_a_line_gives_its_label(spark):
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are"
           " permitted provided that the following conditions are met:")
    want = {
        "Licensed under CC BY-NC 4.0. All rights reserved.": "cc-by,cc-by-nc,reserved",
        f"{mpl} {bsd}": "bsd,mpl",
        "Licensed under CC BY 4.0.": "cc-by",
        "Some words before it. Licensed under CC BY-SA 4.0, and some after it.": "cc-by,cc-by-sa",
        "Text: licensed under CC BY-SA 4.0. Images: licensed under CC BY-NC 4.0.":
            "cc-by,cc-by-nc,cc-by-sa",
    }
    docs = spark.createDataFrame([(t, t) for t in want], "doc_id string, text string")
    found = {r["doc_id"]: r["labels"] for r in license_scan.scanned_documents(docs).collect()}
    assert found == want


def test_url_rules_and_reputation(spark):
    urls = ["https://WWW.Example.com/en/1?q=/x", "http://m.example.com/en/2", "http://a.com/de",
            "http://a.com", "http://x.net/fr/1#t", None, "no scheme", "https://bad.org/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    outcomes = spark.createDataFrame(
        [(f"http://bad.org/{i}", 0) for i in range(40)]
        + [(f"http://good{i % 5}.org/{i}", 1) for i in range(90)], "url string, good int")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
             for r in url_reputation.judged_urls(pages, outcomes).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("m.example.com", "/en/2", "example.com/en/", "block"),
        2: ("a.com", "/de", "com/", "allow"), 3: ("a.com", "", None, "allow"),
        4: ("x.net", "/fr/1", "net/fr/", "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("bad.org", "/1", None, "block"),
    }
    none = url_reputation.judged_urls(pages, outcomes.limit(0)).collect()
    assert {r["verdict"] for r in none if r["rule"] is None} == {"allow"}
    assert url_reputation.judged_urls(pages.limit(0), outcomes).count() == 0


def test_domains_below_suffixes(spark):
    cut = {"a.new.com.cn": ("com.cn", "new.com.cn"), "www.x.org": ("org", "x.org"), "": ("", ""),
           "gov.uk": ("gov.uk", "gov.uk"), "me.blog.host.io": ("io", "host.io"), "io": ("io", "io")}
    hosts = spark.createDataFrame([(h,) for h in cut], "host string")
    found = {r["host"]: (r["suffix"], r["domain"]) for r in url_reputation.with_domains(hosts).collect()}
    assert found == cut
    suffixes = spark.createDataFrame([("blog.host.io",), ("io",), ("cn",), (None,)], "suffix string")
    found = {r["host"]: (r["suffix"], r["domain"])
             for r in url_reputation.with_domains(hosts, suffixes).collect()}
    assert found == cut | {"a.new.com.cn": ("cn", "com.cn"),
                           "me.blog.host.io": ("blog.host.io", "me.blog.host.io")}


def test_reputation_equals_the_posterior_in_plain_python(spark):
    rng = random.Random(6)
    hosts = ["a.bad.com.cn", "b.bad.com.cn", "a.new.com.cn", "x.org", "y.org", "www.y.org"]
    chance = dict(zip(hosts, (0.02, 0.05, None, 0.9, 0.6, 0.7)))
    rows = [(h, int(rng.random() < p)) for h, p in chance.items() if p for _ in range(60)]
    table = spark.createDataFrame([*rows, ("a.new.com.cn", None)], "host string, good int")
    found = {r["host"]: r for r in url_reputation.host_reputation(table).collect()}

    strength = lambda units: url_reputation.prior_strength(
        spark.createDataFrame(list(units.values()), "good double, pages double"))
    suffix = lambda h: "com.cn" if h.endswith("cn") else "org"
    domain = lambda h: ".".join(h.split(".")[-(3 if h.endswith("cn") else 2):])
    units = {h: (float(sum(g for x, g in rows if x == h)), float(sum(x == h for x, _ in rows)))
             for h in hosts}
    levels = [(lambda h: h, units, strength(units))]
    for key in (domain, suffix):
        _, below, s = levels[-1]
        units = {}
        for name, (good, pages) in below.items():
            old, part = units.get(key(name), (0.0, 0.0)), (s + 1) / (pages + s)
            units[key(name)] = (old[0] + good * part, old[1] + pages * part)
        levels.append((key, units, strength(units)))
    above = {h: (sum(g for _, g in rows) + 1) / (len(rows) + 2) for h in hosts}
    for key, units, s in reversed(levels):
        above = {h: (units[key(h)][0] + s * above[h]) / (units[key(h)][1] + s) for h in hosts}
    assert {h: round(r["reputation"], 9) for h, r in found.items()} == {
        h: round(p, 9) for h, p in above.items()}
    assert found["a.bad.com.cn"]["upper_bound"] < 0.5 < found["a.new.com.cn"]["upper_bound"]


def test_nearest_codes_as_by_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    near = rng.getrandbits(63)
    codes = [near] * 40 + [near ^ (1 << rng.randrange(63)) for _ in range(40)] \
        + [rng.getrandbits(63) for _ in range(200)]
    rows = [(i, [c]) for i, c in enumerate(codes)] + [(3, [codes[3]]), (None, [5]), (900, None)]
    table = spark.createDataFrame(rows, "id bigint, code array<bigint>").repartition(3)
    queries = table.where("id % 20 = 0")
    monkeypatch.setattr(binary_search, "QUERY_BLOCK", 4)
    found = binary_search.nearest_codes(table, queries, 6).collect()
    assert len(found) == 14
    for row in found:
        want = sorted(((codes[row["id"]] ^ c).bit_count(), i) for i, c in enumerate(codes)
                      if i != row["id"])[:6]
        assert list(zip(row["distances"], row["neighbours"])) == want
    assert binary_search.nearest_codes(table.limit(0), queries.limit(0)).count() == 0


@pytest.mark.parametrize("length", [20, 64, 768])
def test_nearest_vectors_of_any_length(spark, length):
    rng = random.Random(length)
    centres = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(5)]
    vectors = [[x + rng.gauss(0, 0.7) for x in rng.choice(centres)] for _ in range(150)]
    vectors += [vectors[7], vectors[8][:length // 2], [], [None, 1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "id bigint, v array<double>").select(
        "id", binary_search.sign_code(F.col("v")).alias("code")).repartition(3)
    signs = [sum(1 << i for i, x in enumerate(v) if (x or 0) > 0) for v in vectors]
    found = binary_search.nearest_codes(table, table.where("id % 7 = 0 OR id > 149"), 5).collect()
    assert len(found) == 26
    for row in found:
        want = sorted(((signs[row["id"]] ^ c).bit_count(), i) for i, c in enumerate(signs)
                      if i != row["id"])[:5]
        assert list(zip(row["distances"], row["neighbours"])) == want


def test_words_are_cut_at_all_that_is_no_letter_or_digit(spark):
    chars = [*range(0x250), 0x212A, 0x6F22, 0xFFFD, 0x1F600, 0x10FFFF]
    docs = spark.createDataFrame([(c, f"mit{chr(c)}license") for c in chars],
                                 "doc_id int, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_base"])
             for r in license_scan.phrase_places(docs).collect()}
    assert found == {c: (2, 1) if c < 128 and not chr(c).isalnum() else (1, 0) for c in chars}
