"""Prepare a text corpus for training a language model: filter, deduplicate, scan, format and pack it."""
