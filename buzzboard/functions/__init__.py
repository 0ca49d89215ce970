"""Column-level building blocks: JSON decoding, tokens and time buckets."""
