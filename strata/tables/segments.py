"""Read and write segments, the immutable folders that store a table's data files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.layouts import RANGE_ID
from strata.sources.deliveries import collect_in_batch_order
from strata.sources.literals import create_literal_df
from strata.storage import StoragePath, ManagedDirectory
from strata.tables.commits import Segment

_PART = "_part"

_WRITE_OPTIONS = {
    # The commit record marks a write as complete, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    # Multiple row groups let Spark split a file across tasks and skip parts of it when filtering.
    "parquet.block.size": 16 * 1024 * 1024,
}


class StagedSegment(NamedTuple):
    """An uncommitted segment and the aggregates computed over its rows."""

    segment: Segment
    measures: Mapping[str, Any]


class SegmentStore:
    """Manages a table's data folders. Each write creates a new one; nothing is overwritten."""

    def __init__(self, root: StoragePath) -> None:
        self._spark = root.spark
        self._root = root
        self._removers: dict[str, Callable[[], None]] = {}

    def write(
        self,
        rows: DataFrame,
        stats_columns: Sequence[str],
        aggregates: Sequence[Column] = (),
    ) -> StagedSegment:
        """Write rows as one segment, computing the row count and aggregates in the same pass."""
        folder = self._new_folder()
        obs = Observation()
        _writer(rows.observe(obs, F.count("*").alias("rows"), *aggregates)).parquet(
            folder.path
        )
        metrics = obs.get
        if not metrics["rows"]:
            folder.remove()
            return StagedSegment(Segment(f"data/{folder.name}", 0, 0, 0), metrics)
        stats_path = self._store_statistics(folder, rows.schema, stats_columns)
        path = f"data/{folder.name}"
        segment = Segment(path, metrics["rows"], *folder.usage(), statistics=stats_path)
        return StagedSegment(segment, metrics)

    def write_parts(
        self,
        rows: DataFrame,
        partition_col: str,
        stats_columns: Sequence[str],
        aggregates: Sequence[Column] = (),
    ) -> dict[int, StagedSegment]:
        """Write one segment per integer partition value in one pass; return them sorted by value."""
        partitioned_df = rows.withColumn(_PART, F.col(partition_col))
        return self._write_parted(
            partitioned_df, partition_col, stats_columns, aggregates, layout=None
        )

    def write_ranges(
        self, clustered_df: DataFrame, stats_columns: Sequence[str], layout: str
    ) -> list[Segment]:
        """Write sorted rows as one segment per ``_range`` value, without storing that column."""
        partitioned_df = clustered_df.withColumnRenamed(RANGE_ID, _PART)
        staged = self._write_parted(partitioned_df, RANGE_ID, stats_columns, (), layout)
        return [segment for segment, _ in staged.values()]

    def read(self, segments: Sequence[Segment], schema: StructType) -> DataFrame:
        paths = [
            (self._root / segment.path).path for segment in segments if segment.rows
        ]
        df = self._spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimizer the relation is empty, so it can prune unions and joins.
        return df if paths else df.limit(0)

    def read_with_facts(
        self,
        entries: Sequence[tuple],
        schema: StructType,
        lookup_schema: str,
        *extra_cols: Column,
    ) -> DataFrame:
        """Read ``(segment, *values)`` entries, adding the values as per-segment constant columns.

        ``lookup_schema`` is the DDL for those columns. A segment listed twice yields its rows
        twice. ``extra_cols`` may reference ``_metadata``.
        """
        lookup_rows = [(segment.path, *values) for segment, *values in entries]
        lookup_df = create_literal_df(
            self._spark, lookup_rows, f"_segment string, {lookup_schema}"
        )
        df = self.read(list({segment for segment, *_ in entries}), schema)
        segment_path = extract_segment_path(F.col("_metadata.file_path")).alias(
            "_segment"
        )
        with_segment_df = df.select("*", *extra_cols, segment_path)
        return with_segment_df.join(lookup_df, "_segment").drop("_segment")

    def statistics(
        self,
        segments: Sequence[Segment],
        schema: StructType,
        stats_columns: Sequence[str],
    ) -> DataFrame:
        """Return per-file statistics, computing any that were not stored at write time."""
        without_stats = [segment for segment in segments if not segment.statistics]
        computed_df = compute_file_stats(
            self.read(without_stats, schema), stats_columns
        )
        stats_paths = {
            (self._root / s.statistics).path for s in segments if s.statistics
        }
        if not stats_paths:
            return computed_df
        stored_df = self._spark.read.schema(computed_df.schema).parquet(*stats_paths)
        stored_df = stored_df.filter(
            F.col("segment").isin([segment.path for segment in segments])
        )
        return stored_df.union(computed_df) if without_stats else stored_df

    def stored_paths(self) -> list[str]:
        """List the paths of all segments in storage, including uncommitted ones."""
        paths = []
        for write_path in (
            f"data/{name}" for name in (self._root / "data").names("write-*")
        ):
            partitions = (self._root / write_path).names(f"{_PART}=*")
            paths += [f"{write_path}/{partition}" for partition in partitions] or [
                write_path
            ]
        return sorted(paths)

    def wrote(self, path: str) -> bool:
        return path in self._removers

    def remove_if_own(self, path: str) -> bool:
        """Remove a segment only if this instance wrote it, and return whether it was removed."""
        remove = self._removers.pop(path, None)
        if remove:
            remove()
        return remove is not None

    def _write_parted(
        self,
        df: DataFrame,
        partition_col: str,
        stats_columns: Sequence[str],
        aggregates: Sequence[Column],
        layout: str | None,
    ) -> dict[int, StagedSegment]:
        folder = self._new_folder()
        schema = df.drop(_PART).schema
        _writer(df).partitionBy(_PART).parquet(folder.path)
        stats_path = self._store_statistics(folder, schema, stats_columns)
        if stats_path and not aggregates:
            reader = self._spark.read.schema("segment string, row_count bigint")
            partition_value = F.substring_index("segment", "=", -1).try_cast("bigint")
            stats_df = reader.parquet((self._root / stats_path).path)
            metrics_df = stats_df.groupBy(partition_value.alias(partition_col)).agg(
                F.sum("row_count").alias("rows")
            )
        else:
            stored_df = self._spark.read.schema(df.schema).parquet(folder.path)
            by_partition = stored_df.groupBy(F.col(_PART).alias(partition_col))
            metrics_df = by_partition.agg(F.count("*").alias("rows"), *aggregates)
        staged = {}
        for row in collect_in_batch_order(metrics_df):
            path = f"data/{folder.name}/{_PART}={row[partition_col]}"
            segment = Segment(
                path, row.rows, *(self._root / path).usage(), layout, stats_path
            )
            staged[row[partition_col]] = StagedSegment(segment, row.asDict())
            self._removers[path] = partial(
                folder.remove_partition, _PART, row[partition_col]
            )
        if not staged:
            folder.remove()
        return staged

    def _new_folder(self) -> ManagedDirectory:
        folder = ManagedDirectory(self._root / "data", "write")
        self._removers[f"data/{folder.name}"] = folder.remove
        return folder

    def _store_statistics(
        self, folder: ManagedDirectory, schema: StructType, columns: Sequence[str]
    ) -> str | None:
        if not columns:
            return None
        path = f"statistics/{folder.name}"
        stats_df = compute_file_stats(
            self._spark.read.schema(schema).parquet(folder.path), columns
        )
        _writer(stats_df).parquet((self._root / path).path)
        return path


def extract_segment_path(file_path: Column) -> Column:
    relative_path = F.substring_index(file_path, "/data/", -1)
    return F.concat(F.lit("data/"), F.substring_index(relative_path, "/part-", 1))


def extract_file_number(file_name: Column) -> Column:
    """Extract the index of the task that wrote a file, which is its position in a sorted write."""
    return F.substring_index(F.substring_index(file_name, "-", 2), "-", -1).cast("int")


def compute_file_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each file's size and row count, plus the min, max and null count of ``columns``."""
    agg_funcs = {
        "min": F.min,
        "max": F.max,
        "nulls": lambda column: F.count_if(F.isnull(column)),
    }
    column_stats = [
        agg_func(column).alias(f"{name}_{column}")
        for column in columns
        for name, agg_func in agg_funcs.items()
    ]
    by_file = df.groupBy(
        "_metadata.file_path", F.col("_metadata.file_size").alias("size_bytes")
    )
    stats_df = by_file.agg(F.count("*").alias("row_count"), *column_stats)
    return stats_df.select(
        extract_segment_path(F.col("file_path")).alias("segment"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        *stats_df.columns[1:],
    )


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**_WRITE_OPTIONS)
