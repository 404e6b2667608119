"""Structured Streaming jobs over trades as they land."""
