"""Structured Streaming jobs.

Records can arrive days late and must not be dropped. That rules out watermarks, and without them Spark's state store
would grow without bound. State needed for deduplication and corrections is therefore kept in date-partitioned tables,
and each micro-batch reads and rewrites only the affected partitions.

Writes are idempotent per table and batch, so a batch replayed after a failure is not double-counted.
"""
