"""Structured Streaming jobs that incrementally update stored tables as source rows arrive."""
