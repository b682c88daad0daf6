"""Structured Streaming jobs that reuse the batch operators in ``foreachBatch``."""
