"""Readers and writers: stored tables, raw JSON lines, CSV, JSON and text sinks."""

from postlens.sources.tables import read_posts_json, read_table, write_per_dataset

__all__ = ["read_posts_json", "read_table", "write_per_dataset"]
