"""Atomic publishing, upserts and version history on plain Parquet directories."""
