"""Structured Streaming jobs that incrementally update warehouse tables with exactly-once semantics."""
