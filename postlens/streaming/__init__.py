"""Incremental versions of the report tables, driven by Structured Streaming."""
