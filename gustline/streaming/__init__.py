"""Structured Streaming jobs over the topic records and landing files."""
