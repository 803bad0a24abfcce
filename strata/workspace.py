"""Temporary storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from strata.storage import StoragePath, ManagedDirectory

SHARED_FOLDER_CONF = "spark.checkpoint.dir"


def allocate_temp_folder(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """An unused folder below the shared one that the cluster names in ``spark.checkpoint.dir``."""
    return ManagedDirectory(StoragePath(spark, _shared_folder(spark)), purpose)


def new_path(spark: SparkSession, purpose: str) -> str:
    return allocate_temp_folder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(allocate_temp_folder(rows.sparkSession, purpose), rows)


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, *partition_by: str
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but as a context manager that deletes the files on exit."""
    folder = allocate_temp_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read_back(folder, rows, *partition_by)
    finally:
        folder.remove()


def _write_and_read_back(
    folder: ManagedDirectory, rows: DataFrame, *partition_by: str
) -> DataFrame:
    rows.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, which is deleted at process exit."""
    return tempfile.TemporaryDirectory(prefix="strata-", ignore_cleanup_errors=True)
