"""Structured Streaming jobs over the raw event feed and the event table."""
