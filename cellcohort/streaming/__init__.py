"""Structured Streaming jobs that incrementally update tables as sheets and readings arrive."""
