"""Landing folders, where each source batch arrives as a complete ``batch_num=<number>`` partition."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strata.sources.deliveries import BATCH_NUM, list_batches
from strata.workspace import allocate_temp_folder

RAW_LINE = "raw_line"
SOURCE_FILE = "source_file"

# A file keeps its modification time when it is moved into a landing folder, and by default Spark
# silently skips files more than a week older than the newest file it has read.
_MAX_FILE_AGE = "36500d"


def stream_rows(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a landing folder with a declared schema.

    ``max_files`` splits a backlog into separately checkpointed micro-batches. This can split a
    source batch, so use it only for flows that do not depend on arrival order.
    """
    return _reader(spark, schema, max_files).parquet(folder)


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream text lines from a landing folder, with their source file and batch number."""
    reader = _reader(spark, f"{RAW_LINE} string", max_files)
    lines_df = with_source_file(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )
    return lines_df.withColumn(BATCH_NUM, _batch_num_from_path(F.col(SOURCE_FILE)))


def with_source_file(df: DataFrame) -> DataFrame:
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def _reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _batch_num_from_path(file_path: Column) -> Column:
    """Extract the batch number from a file's parent folder, or null if it is not a batch partition."""
    folder_and_file = F.substring_index(file_path, "/", -2)
    return F.regexp_extract(folder_and_file, rf"^{BATCH_NUM}=([^/]+)/", 1).try_cast(
        "int"
    )


@contextmanager
def landing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of an empty temporary landing folder and remove it on exit."""
    folder = allocate_temp_folder(spark, "landing")
    folder.make_folder()
    try:
        yield folder.path
    finally:
        folder.remove()


def land_rows(df: DataFrame, folder: str) -> None:
    """Append source batches as Parquet files. Call between runs so no run reads a partial batch."""
    df.write.partitionBy(BATCH_NUM).mode("append").parquet(folder)


def land_lines(lines_df: DataFrame, folder: str) -> None:
    """Like :func:`land_rows`, but write the ``raw_line`` values as text files."""
    _require_batch_nums(lines_df)
    lines_df.select(RAW_LINE, BATCH_NUM).write.partitionBy(BATCH_NUM).mode(
        "append"
    ).text(folder)


def split_after_batch(feed: DataFrame, batch_num: int) -> tuple[DataFrame, DataFrame]:
    """Split a feed into the batches up to and including ``batch_num`` and those after it."""
    _require_batch_nums(feed)
    return feed.filter(F.col(BATCH_NUM) <= batch_num), feed.filter(
        F.col(BATCH_NUM) > batch_num
    )


def one_by_one(feed: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per source batch in ascending order, or ``[feed]`` if it is empty."""
    return [
        feed.filter(F.col(BATCH_NUM) == batch.number) for batch in list_batches(feed)
    ] or [feed]


def _require_batch_nums(feed: DataFrame) -> None:
    if not feed.filter(F.isnull(BATCH_NUM)).isEmpty():
        raise ValueError(f"some rows have no {BATCH_NUM}")
