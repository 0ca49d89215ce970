"""Fixed parameters of the trending workload.

Lanes, batch lengths, caps and lookbacks are the defaults of the jobs; every
job also accepts them as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Tokens that start with any of these 29 case-sensitive prefixes are not
# keywords (retweet marker, mentions, hashtags, links, quotes and English
# stop words). Matching is by prefix, so "apple" and "today" are dropped too.
STOP_PREFIXES = (
    "RT", "@", "#", "http", '"', "a", "an", "are", "as", "at", "be", "by",
    "for", "from", "has", "he", "in", "is", "it", "its", "of", "on", "that",
    "the", "to", "was", "were", "will", "with",
)

# Keywords and display names shorter than this many code points are dropped.
MIN_KEY_LENGTH = 3

# Rows kept per batch in a stored leaderboard, and rows in a report.
BOARD_TOP_K = 10
REPORT_TOP_K = 10
ALL_TIME_TOP_K = 5
ALL_TIME_WATCHLIST_TOP_K = 10

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class Lane:
    """One intake lane: its cap window, its cap and its counting batch."""

    name: str
    cap_window_seconds: int
    cap: int
    batch_seconds: int


FAST_LANE = Lane("fast", cap_window_seconds=600, cap=20_000, batch_seconds=10)
SLOW_LANE = Lane("slow", cap_window_seconds=3_600, cap=90_000, batch_seconds=240)
LANES = (FAST_LANE, SLOW_LANE)
