"""Structured Streaming jobs over landed tables and files."""
