"""Incremental versions of the counting and summary jobs (Structured Streaming)."""
