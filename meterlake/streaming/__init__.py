"""Structured Streaming jobs that update `Store` tables with exactly-once semantics."""
