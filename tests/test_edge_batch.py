"""One hand-built batch of edge cases through all four leaderboards.

All messages below are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from buzzboard.plans import board_jobs as BJ
from buzzboard.plans import feed_jobs as FJ
from tests.helpers import at, feed_rows, post, write_folder

EDGE_VALUES = [
    post("RT @bob: The swamp is deep #MAGA http://x.example", "Ana", ["MAGA", "vote"]),
    post("drain  the swamp today", "Ana", []),
    post("Trump, trump apple Apple ok zebra zoo", "Al", ["maga"]),
    post('"quoted deep\nswamp 😀😀 año', "José", ["MAGA"]),
    json.dumps({"delete": {"status": {"id": 1}}}),
    json.dumps({"limit": {"track": 5}}),
    json.dumps({"delete": None, "text": "impeach", "user": {"name": "Ghost"},
                "entities": {"hashtags": [{"text": "gone"}]}}),
]


@pytest.fixture(scope="module")
def edge_folder(spark, scratch):
    return write_folder(spark, scratch, feed_rows(EDGE_VALUES, ts=at(1)))


def _board(df, key, total):
    return sorted(((r[key], r[total]) for r in df.collect()), key=lambda x: (-x[1], x[0]))


def test_hashtags_count_first_tag_and_skip_deletes(spark, edge_folder):
    rows = _board(BJ.hashtag_leaderboard(spark, edge_folder), "hashtag", "total_hashtag")
    assert rows == [("MAGA", 2), ("maga", 1)]


def test_keywords_use_prefix_stop_words_and_space_splitting(spark, edge_folder):
    rows = _board(BJ.keyword_leaderboard(spark, edge_folder), "text", "total_text")
    assert rows == [("swamp", 2), ("Apple", 1), ("The", 1), ("Trump,", 1), ("deep", 1),
                    ("deep\nswamp", 1), ("drain", 1), ("impeach", 1), ("trump", 1),
                    ("zebra", 1)]


def test_authors_drop_short_names_and_keep_deletes(spark, edge_folder):
    rows = _board(BJ.author_leaderboard(spark, edge_folder), "user_name", "total_participant")
    assert rows == [("Ana", 2), ("Ghost", 1), ("José", 1)]


def test_watchlist_ignores_case_and_is_stored_once(spark, edge_folder):
    rows = _board(BJ.watchlist_leaderboard(spark, edge_folder), "words", "total_word")
    assert rows == [("SWAMP", 2), ("DRAIN", 1), ("IMPEACH", 1), ("TRUMP", 1)]


def test_batch_time_is_window_end(spark, edge_folder):
    dates = {r["date"] for r in BJ.hashtag_leaderboard(spark, edge_folder).collect()}
    assert [d.isoformat() for d in dates] == ["2024-01-01T00:00:10"]
    slow = {r["date"] for r in BJ.author_leaderboard(spark, edge_folder).collect()}
    assert [d.isoformat() for d in slow] == ["2024-01-01T00:04:00"]


def test_legacy_watchlist_rows_repeat_once_per_text(spark, edge_folder):
    rows = BJ.watchlist_legacy_compat(spark, edge_folder).collect()
    # five messages carry a text, so every stored row appears five times
    assert sum(r["total_word"] for r in rows) == 5 * 5
    assert len(rows) == 4 * 5


BAD_VALUES = ["{bad", "", "   ", None, "[1, 2]", "12", "null", '"s"', '{"text":null}',
              '{"entities":{}}', '{"user":{}}', '{"text":"RT the"}', '{"text": 5}',
              '{"entities":{"hashtags":[{"x":1},{"text":"later"}]}}']


@pytest.fixture(scope="module")
def bad_folder(spark, scratch):
    return write_folder(spark, scratch, feed_rows(BAD_VALUES, ts=at(1)))


def test_bad_input_gives_no_rows(spark, bad_folder):
    for job in (BJ.hashtag_leaderboard, BJ.keyword_leaderboard, BJ.author_leaderboard,
                BJ.watchlist_leaderboard):
        assert job(spark, bad_folder).count() == 0


def test_decode_flags_and_reasons(spark, bad_folder):
    posts = {r["seq"]: r for r in FJ.decode_feed(spark, bad_folder).collect()}
    corrupt = sorted(s for s, r in posts.items() if r["is_corrupt"])
    assert corrupt == [1, 2, 3, 4, 5, 6, 7, 8]
    assert posts[13]["text"] is None
    assert posts[14]["hashtags"] == [None, "later"]
    reasons = {r["seq"]: r["reason"] for r in FJ.quarantine_bad_messages(spark, bad_folder).collect()}
    assert reasons == {1: "not_json", 2: "blank", 3: "blank", 4: "null", 5: "not_object",
                       6: "not_object", 7: "not_object", 8: "not_object"}


def test_tokens_join_back_to_text(spark, edge_folder):
    toks = FJ.tokenize_posts(spark, edge_folder).collect()
    texts = {r["seq"]: r["text"] for r in FJ.decode_feed(spark, edge_folder).collect()
             if r["text"] is not None}
    by_seq = {}
    for r in sorted(toks, key=lambda r: (r["seq"], r["token_pos"])):
        by_seq.setdefault(r["seq"], []).append(r["token"])
    assert {s: " ".join(t) for s, t in by_seq.items()} == texts
    upper = {r["token"]: r["token_upper"] for r in toks}
    assert upper["año"] == "AÑO"
