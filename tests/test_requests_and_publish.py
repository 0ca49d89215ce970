"""Report requests, ASCII JSON publishing and sketch error bounds."""

from __future__ import annotations

import json
import os
from datetime import datetime

from buzzboard.operators import requests as Q
from buzzboard.plans import feed_jobs as FJ
from buzzboard.plans import trending_jobs as TJ
from buzzboard.sources.tables import REPORT_REQUESTS_SCHEMA
from tests import oracle
from tests.helpers import at, feed_rows, write_folder


def test_request_validation_rules(spark):
    now = datetime(2026, 3, 9)
    rows = [(1, "hashtags", "01:00:00", "2026-03-05", now),
            (2, " Authors ", " 12:00:00", "2026-03-05 ", now),
            (3, "trending", "01:00:00", "2026-03-05", now),
            (4, "keywords", "24:00:00", "2026-03-05", now),
            (5, "keywords", "2026-03-05", "01:00:00", now),
            (6, "keywords", "01:00", "2026-03-05", now),
            (7, "keywords", None, "2026-03-05", now),
            (8, "keywords", "01:00:00", "", now),
            (9, "watchlist", "01:00:00", "2026-02-30", now)]
    out = {r["request_id"]: r for r in
           Q.validate(spark.createDataFrame(rows, REPORT_REQUESTS_SCHEMA)).collect()}
    assert out[1]["reason"] is None and out[1]["anchor"] == datetime(2026, 3, 5, 1)
    assert out[2]["board_name"] == "authors" and out[2]["reason"] is None
    assert out[3]["reason"] == "board"
    assert all(out[i]["reason"] == "anchor" and out[i]["anchor"] is None for i in range(4, 10))


def test_published_records_are_ascii_and_decode_to_the_input(spark, scratch):
    values = [json.dumps({"text": "año 😀 ß ﬁne", "n": [1, 2.5, None]}, ensure_ascii=False),
              json.dumps({"text": "plain"}), "[1, \"é\"]", "\"ü\"", "7", "null", "{bad", "", None]
    folder = write_folder(spark, scratch, feed_rows(values, ts=at(1)))
    out = {r["seq"]: r["value"] for r in FJ.publish_posts_json(spark, folder).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    for seq, value in out.items():
        assert value.isascii()
        assert json.loads(value) == json.loads(values[seq - 1])
    target = os.path.join(scratch, "lane-topic")
    FJ.write_published(FJ.publish_posts_json(spark, folder), target)
    assert spark.read.text(target).count() == 6


def _exact_counts(con, sql):
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def test_approx_top_hashtags_within_bound(spark, sf001):
    con = oracle.duck(sf001)
    exact_sql = TJ.EXACT_HASHTAGS_HOUR_SQL.replace("LIMIT 10", "")
    exact = _exact_counts(con, exact_sql)
    n = sum(exact.values())
    est = {r["hashtag"]: r["est"] for r in TJ.approx_top_hashtags_hour(spark, sf001).collect()}
    assert len(est) == min(10, len(exact))
    for k, v in est.items():
        assert exact[k] <= v <= exact[k] + 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert all(k in est for k, c in exact.items() if c > tenth + 0.001 * n)


def test_approx_top_keywords_within_bound(spark, sf001):
    con = oracle.duck(sf001)
    exact = _exact_counts(con, TJ.EXACT_KEYWORDS_HOUR_SQL.replace("LIMIT 10", ""))
    n = sum(exact.values())
    est = {r["text"]: r["est"] for r in TJ.approx_top_keywords_hour(spark, sf001).collect()}
    for k, v in est.items():
        assert exact[k] <= v <= exact[k] + 0.001 * n


def test_approx_distinct_authors_within_two_percent(spark, sf001):
    con = oracle.duck(sf001)
    exact = {r[0]: r[1] for r in con.execute(TJ.DISTINCT_AUTHORS_PER_DAY_SQL).fetchall()}
    est = {r["day"]: r["est_authors"] for r in TJ.approx_distinct_authors_day(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)
