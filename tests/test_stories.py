"""Influence of reposts against a plain calculation, and the service run against its parts."""

from __future__ import annotations

import os

import pytest

from buzzboard.operators import stories as S
from buzzboard.plans import report_jobs as RJ
from buzzboard.sources.tables import FEED_SCHEMA
from buzzboard.streaming.service import lanes_to_reports
from tests.helpers import feed_rows, post


def plain_influence(links, damping=0.85):
    names = sorted({n for pair in links for n in pair})
    out = {n: [b for a, b in links if a == n] for n in names}
    value = dict.fromkeys(names, 1 / len(names))
    for _ in range(300):
        idle = sum(value[n] for n in names if not out[n])
        new = dict.fromkeys(names, (1 - damping + damping * idle) / len(names))
        for n in names:
            for to in out[n]:
                new[to] += damping * value[n] / len(out[n])
        value = new
    return value


def test_influence_matches_a_plain_calculation(spark):
    # made-up accounts: a circle, an account that only receives, and one that only sends
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "d"), ("e", "a")]
    got = {r["account"]: r for r in
           S.influence(spark.createDataFrame(links, "account string, source string")).collect()}
    want = plain_influence(links)
    assert set(got) == set(want)
    for name, value in want.items():
        assert got[name]["influence"] == pytest.approx(value, abs=1e-9)
        assert got[name]["reposters"] == sum(to == name for _, to in links)


def test_only_exact_reposts_make_links(spark):
    # made-up posts
    texts = ["RT @Bob: hi", "RT @bob hi", "rt @carl hi", " RT @carl", "RT @ann me", "RT @", None]
    values = [post(t, user={"screen_name": "Ann"}) for t in texts]
    values += [post("RT @carl x", user={"screen_name": "not one"}), "[]", None]
    found = S.repost_links(spark.createDataFrame(feed_rows(values), FEED_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("ann", "bob")]


def test_no_links_give_no_accounts(spark):
    assert S.influence(spark.createDataFrame([], "account string, source string")).count() == 0


def test_service_answers_old_requests_as_the_stored_boards_do(spark, sf001, scratch):
    got = lanes_to_reports(spark, sf001, os.path.join(scratch, "service"))
    old = RJ.report_requests_batch(spark, sf001)
    first = "2026-05-04"
    early = RJ.validate_report_requests(spark, sf001).where(f"anchor < '{first}'").select("request_id")
    rows = lambda df: sorted(map(tuple, df.join(early, "request_id").collect()))
    assert rows(got) == rows(old) and got.count() >= old.count()
