"""Spark jobs that turn live-stream chat, paid-message and moderation documents
into monthly fact tables, pseudonymous published editions and per-channel
metrics, plus the roster and cohort analyses built on those metrics.

Every job is a function from DataFrames to a DataFrame made of built-in Spark
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and plan partial aggregation before each shuffle.
"""

__all__ = ["constants", "schemas", "session"]
