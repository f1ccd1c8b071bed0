"""Shared distributed algorithms that have no built-in Spark operator."""
