"""Structured Streaming jobs that keep the store current as log files land."""
