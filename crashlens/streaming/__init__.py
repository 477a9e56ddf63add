"""Structured Streaming jobs over the change feed and arriving CSV exports."""
