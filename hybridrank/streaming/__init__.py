"""Structured Streaming jobs that keep the current tables up to date as fetches arrive.

Every job reads a raw table as a file stream and applies each micro-batch with
``foreachBatch``.  Progress lives in a checkpoint folder, and every write is
idempotent (keyed upserts that keep the newest fetch, or per-batch outputs
overwritten by batch id), so a replayed batch after a failure changes nothing.
"""
