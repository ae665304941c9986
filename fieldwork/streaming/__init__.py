"""Structured Streaming jobs over the line tables and page records."""
