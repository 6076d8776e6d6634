"""Structured Streaming jobs: staged sales files loaded as they land."""
