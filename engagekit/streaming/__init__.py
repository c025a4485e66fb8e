"""Structured Streaming jobs over appended export files."""
