"""Structured Streaming jobs that incrementally update stored tables.

Bills can arrive months late and none may be dropped, so a watermark could never safely evict state.
These jobs keep their state in tables instead of a state store. Each micro-batch appends its rows or
partial results, or rewrites a few small partitions, so its cost scales with the batch size rather
than the table size. Writes are tagged with the batch id, which makes them idempotent when Spark
replays a batch after a restart. To resume a job or get its current result, rerun it with the same
output directory.
"""
