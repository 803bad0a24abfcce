"""Lakehouse data jobs on stock Apache Spark and Parquet."""

__version__ = "0.2.0"
