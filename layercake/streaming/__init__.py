"""Structured Streaming jobs that keep bronze, silver and per-vehicle means current as files land."""
