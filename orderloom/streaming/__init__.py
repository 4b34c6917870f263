"""Structured Streaming jobs that incrementally update warehouse tables.

Feed rows can be stored days after they arrived and can correct order lines of any age, so no watermark is safe.
Deduplication and windowed aggregations use Spark's state store. When a row must be compared with earlier versions
of its line, they are looked up in a table sorted by key. Each micro-batch appends its changes instead of rewriting
tables, and results are independent of input order and batch boundaries.
"""
