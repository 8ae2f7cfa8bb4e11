"""Structured Streaming jobs over the request logs."""
