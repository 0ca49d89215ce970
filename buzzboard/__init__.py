"""buzzboard: trending hashtags, keywords, authors and watchlist terms on Spark.

The library decodes raw JSON feed messages, caps intake per time window,
keeps per-batch leaderboards in tables and answers top-k reports over a
trailing hour, a trailing day or all history. Every job is a DataFrame
plan; the same operators serve batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
