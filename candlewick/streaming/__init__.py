"""Structured Streaming jobs that incrementally update tables as bronze loads arrive."""
