"""Token rules of the keyword and watchlist analytics.

Texts are split on the space character U+0020 only: newlines, tabs, no-break
spaces and punctuation stay inside tokens, and runs of spaces give empty
tokens. Stop words are matched as case-sensitive prefixes.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from buzzboard.settings import MIN_KEY_LENGTH, STOP_PREFIXES


def split_spaces(text: Column) -> Column:
    """The tokens of ``text`` split on U+0020, empty tokens kept."""
    return F.split(text, " ", -1)


def starts_with_any(token: Column, prefixes: Iterable[str] = STOP_PREFIXES) -> Column:
    """True when ``token`` starts with one of ``prefixes`` (case-sensitive)."""
    return reduce(lambda a, b: a | b, [token.startswith(p) for p in prefixes])


def long_enough(token: Column, n: int = MIN_KEY_LENGTH) -> Column:
    """True when ``token`` has at least ``n`` code points."""
    return F.length(token) >= F.lit(n)


def is_keyword(token: Column, prefixes: Iterable[str] = STOP_PREFIXES,
               min_length: int = MIN_KEY_LENGTH) -> Column:
    """Keyword rule: no stop prefix, and at least ``min_length`` code points."""
    return ~starts_with_any(token, prefixes) & long_enough(token, min_length)


def clean_term(term: Column) -> Column:
    """A watchlist term as matched: white space trimmed at both ends, upper case."""
    return F.upper(F.regexp_replace(term, r"(?U)^\s+|\s+$", ""))
