"""Time buckets and anchors, computed on epoch microseconds.

All bucket arithmetic is done on ``unix_micros`` so that results do not depend
on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_end(ts: Column | str, seconds: int) -> Column:
    """End of the epoch-aligned window of ``seconds`` holding ``ts``.

    Windows are ``[start, start + seconds)``, so a timestamp exactly on a
    boundary belongs to the window that starts there.
    """
    us = int(seconds) * _MICROS
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(us)) + F.lit(us))


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    us = int(seconds) * _MICROS
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(us)))


def ceil_to(ts: Column | str, seconds: int) -> Column:
    """Smallest epoch-aligned multiple of ``seconds`` at or after ``ts``."""
    us = int(seconds) * _MICROS
    m = F.unix_micros(_col(ts))
    r = F.pmod(m, F.lit(us))
    return F.timestamp_micros(F.when(r == 0, m).otherwise(m - r + F.lit(us)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    m = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(m / F.lit(86_400 * _MICROS)).cast("int"))


def to_utc(moment: datetime | str) -> datetime:
    """Read a Python datetime or 'YYYY-MM-DD HH:MM:SS' text as a UTC instant."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.strip().replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def micros(moment: datetime | str) -> int:
    """Epoch microseconds of a UTC instant."""
    delta = to_utc(moment) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * _MICROS + delta.microseconds


def ts_lit(moment: datetime | str) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros(moment)))


_TIME_RE = re.compile(r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$")
_DATE_RE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")


def parse_anchor(at_time: str, at_date: str) -> datetime:
    """Read a report anchor typed as time 'HH:MM:SS' and date 'YYYY-MM-DD'.

    The time comes first, as users type it. A malformed anchor raises
    ``ValueError`` rather than giving an empty report.
    """
    t = _TIME_RE.match((at_time or "").strip())
    d = _DATE_RE.match((at_date or "").strip())
    if not t or not d:
        raise ValueError(f"malformed report anchor: time={at_time!r} date={at_date!r}")
    day = date(int(d.group(1)), int(d.group(2)), int(d.group(3)))
    return datetime(day.year, day.month, day.day, int(t.group(1)), int(t.group(2)),
                    int(t.group(3)), tzinfo=timezone.utc)


def range_bounds(anchor: datetime | str, lookback: timedelta) -> tuple[Column, Column]:
    """Inclusive bounds ``anchor - lookback`` and ``anchor`` as literals."""
    hi = to_utc(anchor)
    return ts_lit(hi - lookback), ts_lit(hi)


def in_trailing_range(date_col: Column | str, anchor: datetime | str,
                      lookback: timedelta) -> Column:
    """``anchor - lookback <= date <= anchor``, both ends included."""
    lo, hi = range_bounds(anchor, lookback)
    return _col(date_col).between(lo, hi)


def scan_superset(ts_col: Column | str, anchor: datetime | str, lookback: timedelta,
                  batch_seconds: int) -> Column:
    """A filter on raw ``ts`` implied by a batch-date range, for scan pruning.

    A row's batch date lies in ``[lo, hi]`` only if ``lo - batch <= ts < hi``,
    so this filter can be pushed to the Parquet reader ahead of the exact one.
    """
    hi = to_utc(anchor)
    lo = hi - lookback - timedelta(seconds=batch_seconds)
    return (_col(ts_col) >= ts_lit(lo)) & (_col(ts_col) < ts_lit(hi))
