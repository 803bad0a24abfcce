"""Data sources: declared schemas, stored feeds, landing folders and JSON lines."""
