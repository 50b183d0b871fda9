"""Readers for dump text, export text and Parquet tables."""
