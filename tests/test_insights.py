"""Reach, bursts, phrases and certain answers against plain searches and exact counts."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import regex

from buzzboard.operators import boards as B
from buzzboard.operators.bursts import burst_runs
from buzzboard.operators.certainty import certain_answers
from buzzboard.operators.decode import decode
from buzzboard.operators.names import names_at
from buzzboard.operators.phrases import known_phrases, phrase_counts
from buzzboard.operators.reach import accounts_in_ranges, hourly_accounts
from buzzboard.plans import insight_jobs as IN
from buzzboard.plans import report_jobs as RJ
from buzzboard.sources.tables import read_feed, read_watch_terms
from tests import oracle
from tests.helpers import at


def _gain(states, counts):
    usual = sum(counts) / len(counts)
    starts = sum(s and not (i and states[i - 1]) for i, s in enumerate(states))
    return (sum(n * math.log(2) - usual for s, n in zip(states, counts) if s)
            - starts * math.log(len(counts)))


def test_bursts_equal_the_best_of_all_courses():
    rng = random.Random(2)
    found = 0
    for _ in range(150):
        counts = [rng.choice((0, 0, 1, 2, 9, 30)) for _ in range(rng.randint(1, 9))]
        hours = [i for i, n in enumerate(counts) if n]
        if not hours:
            continue
        runs = burst_runs(hours, [counts[i] for i in hours], len(counts))
        states = [any(a <= i <= b for a, b, _ in runs) for i in range(len(counts))]
        best = max(_gain(s, counts) for s in product((False, True), repeat=len(counts)))
        assert abs(_gain(states, counts) - best) < 1e-9, counts
        assert all(posts == sum(counts[a:b + 1]) for a, b, posts in runs)
        found += len(runs)
    assert found > 20


def test_bursts_of_the_feed_add_up(spark, sf001):
    rows = IN.hashtag_bursts(spark, sf001).collect()
    assert rows and all(r["strength"] > 0 and r["started"] < r["ended"] for r in rows)
    assert len({(r["hashtag"], r["started"]) for r in rows}) == len(rows)


def test_reach_is_close_to_exact_counts(spark, sf001):
    found = {(r["hashtag"], oracle._norm(r["ended"]), r["hours"]): r["accounts"]
             for r in IN.hashtag_reach(spark, sf001).collect()}
    exact = {(tag, oracle._norm(ended), hours): n for tag, ended, hours, n in
             oracle.duck(sf001).execute(IN.HASHTAG_ACCOUNTS_SQL).fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= 0.02 * n for key, n in exact.items())


def test_reach_of_many_accounts(spark):
    # Accounts of neighbouring hours overlap by half.
    posts = spark.range(0, 300_000).selectExpr(
        "'tag' AS hashtag", "timestamp_seconds(id DIV 100000 * 3600) AS ts",
        "id - id DIV 100000 * 50000 AS user_id")
    rows = accounts_in_ranges(hourly_accounts(posts), (1, 3)).collect()
    most = max((r for r in rows if r["hours"] == 3), key=lambda r: r["accounts"])
    assert abs(most["accounts"] - 200_000) <= 4_000
    assert all(abs(r["accounts"] - 100_000) <= 2_000 for r in rows if r["hours"] == 1)


def test_phrases_equal_a_plain_search_for_each(spark, sf001):
    word = regex.compile(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*")
    plain = lambda text: " ".join(word.findall(text)).upper()
    terms = [r["term"] for r in read_watch_terms(spark, sf001).where("active").collect()]
    tags = {r["hashtag"] for r in RJ.stored_board(spark, sf001, B.HASHTAGS).collect()} - {None}
    phrases = {plain(t) for t in terms} | {
        plain(regex.sub("(?<=[a-z])(?=[A-Z])", " ", t)) for t in tags}
    counts = defaultdict(int)
    for r in decode(read_feed(spark, sf001)).where("text IS NOT NULL").select(
            "text", "ts").collect():
        text, ts = f" {plain(r['text'])} ", oracle._norm(r["ts"])[1]
        date = ("ts", ts - ts % 240_000_000 + 240_000_000)
        for phrase in phrases - {""}:
            if f" {phrase} " in text:
                counts[date, phrase] += 1
    found = {(oracle._norm(r["date"]), r["phrase"]): r["posts"]
             for r in IN.watch_phrases(spark, sf001).collect()}
    assert found == counts


def test_phrases_of_several_words(spark):
    posts = spark.createDataFrame([(at(1), "Night-market! NIGHT  market"), (at(2), "the night. market"),
                                   (at(3), "market night"), (at(4), None)], "ts timestamp, text string")
    terms = spark.createDataFrame([("groß", True), ("night", False)], "term string, active boolean")
    tags = spark.createDataFrame([("NightMarket",), (None,), ("!?",)], "hashtag string")
    phrases = known_phrases(terms, tags)
    assert {r["phrase"] for r in phrases.collect()} == {"GROSS", "NIGHT MARKET"}
    assert [(r["phrase"], r["posts"]) for r in phrase_counts(posts, phrases).collect()] == [
        ("NIGHT MARKET", 2)]
    assert phrase_counts(posts, phrases.where("false")).count() == 0


def test_names_at_a_time(spark):
    names = spark.createDataFrame(
        [(1, at(0), 7, "Old"), (5, at(5_000), 7, "New"), (4, at(5_000), 7, "Between"), (9, at(10), 8, "B")],
        "seq long, ts timestamp, account_id long, name string")
    events = spark.createDataFrame(
        [(2, at(4_999), 7), (3, at(5_000), 7), (6, at(9_000), 7), (7, at(9), 8), (8, at(1), None)],
        "seq long, ts timestamp, account_id long")
    assert {r["seq"]: r["user_name"] for r in names_at(events, names).collect()} == {
        2: "Old", 3: "New", 6: "New", 7: None, 8: None}


def test_certain_keys_are_in_the_exact_report(spark):
    # Boards of a made-up hour: exact counts per date, of which the ten highest are stored.
    rng = random.Random(8)
    schema = "hashtag string, date timestamp, total_hashtag long"
    certain = 0
    for skew in (1.0, 1.6, 2.4):
        exact, stored = defaultdict(int), []
        for batch in range(12):
            counts = {f"t{i:02}": rng.randint(1, 4) + int(90 / (i + 1) ** skew) for i in range(16)}
            for tag, n in counts.items():
                exact[tag] += n
            best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
            stored += [(tag, at(batch * 10), n) for tag, n in best]
        empty = {b.name: spark.createDataFrame([], f"{b.key} string, date timestamp, {b.total} long")
                 for b in B.BOARDS}
        board = spark.createDataFrame(stored + stored[:10], schema)
        asked = spark.createDataFrame([(1, "hashtags", at(0) + timedelta(minutes=30))],
                                      "request_id long, board_name string, anchor timestamp")
        rows = certain_answers(asked, empty | {"hashtags": board}).collect()
        top = sorted(exact, key=lambda t: (-exact[t], t))[:10]
        assert len(rows) == 10 and all(r["label"] in top for r in rows if r["certain"])
        certain += sum(r["certain"] for r in rows)
    assert certain
