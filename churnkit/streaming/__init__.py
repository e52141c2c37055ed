"""Incremental loads, merges and Structured Streaming jobs."""
