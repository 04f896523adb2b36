"""Structured Streaming jobs over raw order files arriving in a folder."""
