"""Structured Streaming flows that process all available data, write it exactly once and stop."""
