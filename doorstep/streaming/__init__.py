"""Structured Streaming jobs. Each processes the available data and can be restarted at any time."""
