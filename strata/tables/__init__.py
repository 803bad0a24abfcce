"""Parquet tables with a commit history, and their maintenance jobs."""
