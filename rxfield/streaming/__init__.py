"""Streaming jobs that incrementally update plain Parquet tables from calls and prescriptions.

No watermark is set, because a row may arrive months late and still be the earliest for its id.
A Parquet deduplication log, sorted by id, stores the earliest record per id. Each micro-batch
rewrites only the monthly partitions where those records changed, then publishes the result table.
"""
