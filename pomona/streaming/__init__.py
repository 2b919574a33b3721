"""Structured Streaming jobs over files that keep arriving."""
