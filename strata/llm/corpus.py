"""Helpers for reading corpus tables, counting words and identifying documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace, matching ``bytes.split()`` on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_min_partitions(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stored table that has too few input splits to keep the cluster busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def null_to_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def word_count(text_col: str = "text") -> Column:
    return F.regexp_count(null_to_empty(text_col), F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Build a document key that tolerates duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def doc_id_from_key(key_col: str) -> Column:
    """Extract the ``doc_id`` from a :func:`row_key` column."""
    return F.when(~F.col(f"{key_col}.no_id"), F.col(f"{key_col}.id"))
