"""Structured Streaming jobs over the change feed and the serving put log."""
