"""Structured Streaming versions of the search, index and cell-table jobs."""
