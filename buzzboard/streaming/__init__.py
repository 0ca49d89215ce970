"""Structured Streaming jobs: decoding, intake caps, lanes and rolling reports.

Streams never drop a row for arriving late. Stateless steps append through
the exactly-once file sink; aggregates are kept as materialized views that
each micro-batch updates in ``foreachBatch`` (see ``views``).
"""
