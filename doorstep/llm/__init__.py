"""Prepare a text corpus for training language models: filter, deduplicate, sanitise and pack."""
