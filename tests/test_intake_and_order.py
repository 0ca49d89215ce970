"""Caps, late arrivals and dedup checked against brute force on generated feeds."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buzzboard.operators import feed as FD
from buzzboard.operators import intake as I
from buzzboard.sources.tables import FEED_SCHEMA
from tests.helpers import at


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _epoch_us(t):
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def _brute_cap(rows, window, cap):
    by_window = {}
    for r in rows:
        by_window.setdefault(_epoch_us(r[3]) // (window * 1_000_000), []).append(r)
    kept = set()
    for items in by_window.values():
        items.sort(key=lambda r: (r[3], r[0]))
        kept.update(r[0] for r in items[:cap])
    return kept


def _random_rows(seed, n, spread_seconds):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # many rows share a second, and some share a timestamp exactly
        t = at(rnd.choice([rnd.randrange(spread_seconds), 5, 5, 61]))
        t += timedelta(microseconds=rnd.choice([0, 0, rnd.randrange(1_000_000)]))
        rows.append((rnd.randrange(10**12), 0, i, t, None, "{}"))
    return rows


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10_000), cap=st.integers(1, 40), window=st.sampled_from([10, 60, 600]))
def test_cap_matches_brute_force(spark, seed, cap, window):
    rows = _random_rows(seed, 150, 200)
    got = {r["seq"] for r in I.cap_per_interval(_feed(spark, rows), window, cap).collect()}
    assert got == _brute_cap(rows, window, cap)


def test_cap_on_exact_boundary_drops_later_slices(spark):
    rows = [(i, 0, i, at(1), None, "{}") for i in range(5)] + \
           [(10 + i, 0, 10 + i, at(2), None, "{}") for i in range(3)]
    got = {r["seq"] for r in I.cap_per_interval(_feed(spark, rows), 600, 5).collect()}
    assert got == {0, 1, 2, 3, 4}


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), block=st.sampled_from([1, 3, 17, 1000]))
def test_late_messages_match_brute_force(spark, seed, block):
    rnd = random.Random(seed)
    rows, t = [], 0.0
    for i in range(120):
        t += rnd.choice([0.5, 1, 2, 30])
        jitter = rnd.choice([0, 0, 0, -11, -10, -9.999999, -300, 5])
        rows.append((1000 + 7 * i + rnd.randrange(3), 0, i, at(max(0.0, t + jitter)), None, "{}"))
    got = {r["seq"]: round(r["behind_seconds"], 6)
           for r in FD.late_messages(_feed(spark, rows), rows_per_block=block).collect()}
    want, best = {}, None
    for r in sorted(rows, key=lambda r: r[0]):
        if best is not None and (best - r[3]).total_seconds() > 10:
            want[r[0]] = round((best - r[3]).total_seconds(), 6)
        best = r[3] if best is None else max(best, r[3])
    assert got == want


def test_dedup_keeps_first_arrival_and_is_idempotent(spark):
    rows = [(5, 1, 7, at(1), "k", "a"), (3, 1, 7, at(1), "k", "a"), (9, 2, 7, at(1), "k", "a"),
            (4, 1, 8, at(2), None, None)]
    once = FD.dedup_feed(_feed(spark, rows))
    assert sorted(r["seq"] for r in once.collect()) == [3, 4, 9]
    assert sorted(FD.dedup_feed(once).collect()) == sorted(once.collect())


def test_cap_counts_add_up(spark, sf001):
    from buzzboard.plans import intake_jobs as IJ
    from buzzboard.sources.tables import read_feed
    counts = IJ.cap_drop_counts(spark, sf001).collect()
    total = read_feed(spark, sf001).count()
    for lane in ("fast", "slow"):
        assert sum(r["offered"] for r in counts if r["lane"] == lane) == total
    assert all(r["admitted"] + r["dropped"] == r["offered"] for r in counts)


@pytest.mark.parametrize("cap", [1, 3])
def test_lane_cap_on_real_feed_matches_brute_force(spark, sf001, cap):
    from buzzboard.sources.tables import read_feed
    feed = read_feed(spark, sf001)
    rows = [tuple(r) for r in feed.collect()]
    got = {r["seq"] for r in I.cap_per_interval(feed, 600, cap).collect()}
    assert got == _brute_cap(rows, 600, cap)
