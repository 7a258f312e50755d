"""Structured Streaming jobs over arriving raw claim files."""
