"""Builders of small feeds and tables for tests, written as Parquet folders."""

from __future__ import annotations

import json
import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from buzzboard.sources.tables import FEED_SCHEMA, WATCH_TERMS_SCHEMA

UTC = timezone.utc
T0 = datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def post(text=None, name=None, tags=None, **extra) -> str:
    """A post document; ``tags`` lists hashtag texts."""
    doc = dict(extra)
    if text is not None:
        doc["text"] = text
    if name is not None:
        doc["user"] = {"name": name}
    if tags is not None:
        doc["entities"] = {"hashtags": [{"text": t} for t in tags]}
    return json.dumps(doc)


def feed_rows(values, start_seq: int = 1, ts=None):
    """Feed tuples for ``values``; ``ts`` is one datetime or a list of them."""
    rows = []
    for i, v in enumerate(values):
        t = ts[i] if isinstance(ts, list) else (ts or at(1))
        rows.append((start_seq + i, 0, start_seq + i, t, None, v))
    return rows


def write_folder(spark: SparkSession, root: str, rows, terms=("TRUMP", "MAGA", "DICTATOR",
                 "IMPEACH", "DRAIN", "SWAMP")) -> str:
    """A data folder with ``feed_messages`` and ``watch_terms`` tables."""
    folder = os.path.join(root, f"data-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "feed_messages.parquet"))
    term_rows = [(i + 1, t, True, T0) for i, t in enumerate(terms)]
    spark.createDataFrame(term_rows, WATCH_TERMS_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "watch_terms.parquet"))
    return folder


def write_board(spark: SparkSession, path: str, key: str, total: str, rows) -> str:
    from buzzboard.sources.tables import board_schema
    spark.createDataFrame(rows, board_schema(key, total)).coalesce(1).write.parquet(path)
    return path


def split_feed(spark: SparkSession, folder: str, out: str, pieces: int) -> str:
    """The feed of ``folder`` cut into ``pieces`` files by ``seq`` ranges, oldest first.

    Files are written one by one so their modification times follow ``seq``.
    """
    import time
    feed = spark.read.parquet(os.path.join(folder, "feed_messages.parquet"))
    seqs = sorted(r["seq"] for r in feed.select("seq").collect())
    size = max(1, -(-len(seqs) // pieces))
    os.makedirs(out, exist_ok=True)
    for i in range(0, len(seqs), size):
        lo, hi = seqs[i], seqs[min(i + size, len(seqs)) - 1]
        part = feed.where((feed.seq >= lo) & (feed.seq <= hi)).coalesce(1)
        tmp = os.path.join(out + "-parts", f"{i:08d}")
        part.write.parquet(tmp)
        for f in sorted(os.listdir(tmp)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(tmp, f), os.path.join(out, f"part-{i:08d}.parquet"))
        time.sleep(0.05)
    return out
