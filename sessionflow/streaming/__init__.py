"""Structured Streaming jobs over landed delivery files."""
