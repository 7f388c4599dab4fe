"""Structured Streaming: per-record running state and stream jobs."""
