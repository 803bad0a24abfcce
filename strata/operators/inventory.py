"""Metrics and maintenance queries over a file inventory table with one row per data file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import all_of, holds, sum_or_zero
from strata.operators.joins import null_safe_join
from strata.operators.layouts import TARGET_FILE_BYTES
from strata.operators.scans import KeyedScan

# An average file size below this many kilobytes indicates a small-file problem.
SMALL_FILE_KB = 10240


def target_file_count(size_bytes: Column) -> Column:
    """Return the number of target-size files needed for ``size_bytes``, with a minimum of one."""
    return F.greatest(F.ceil(size_bytes / TARGET_FILE_BYTES), F.lit(1))


def avg_file_size_kb(size_bytes: Column, num_files: Column) -> Column:
    return F.try_divide(size_bytes, num_files) / 1024


def has_small_files(size_bytes: Column, num_files: Column) -> Column:
    return avg_file_size_kb(size_bytes, num_files) < SMALL_FILE_KB


def file_size_aggregates(flag_column: str) -> list[Column]:
    """Return aggregates for file count, total size, average size and a small-file flag."""
    num_files = F.count("*")
    total_bytes = sum_or_zero("size_bytes")
    return [
        num_files.alias("num_files"),
        total_bytes.alias("size_bytes"),
        avg_file_size_kb(total_bytes, num_files).alias("avg_kb"),
        has_small_files(total_bytes, num_files).alias(flag_column),
    ]


def may_contain(filter_values: Mapping[str, object]) -> Column:
    """Return whether every filter value is within a file's ``min_`` and ``max_`` statistics.

    A null bound never excludes a file.
    """
    return all_of(
        ~holds((F.col(f"min_{column}") > value) | (F.col(f"max_{column}") < value))
        for column, value in filter_values.items()
    )


def file_skipping_aggregates(is_read: Column) -> list[Column]:
    """Return aggregates for the files and bytes that a filter reads and skips."""
    size = F.col("size_bytes")
    return [
        F.count_if(is_read).alias("files_read"),
        F.count_if(~is_read).alias("files_skipped"),
        sum_or_zero(F.when(is_read, size)).alias("bytes_read"),
        sum_or_zero(F.when(~is_read, size)).alias("bytes_skipped"),
    ]


def bin_pack_small_files(
    files: DataFrame,
    partition_keys: Sequence[str],
    file_id_column: str,
    capacity: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Assign each partition's small files to bins (``group_num``) of at most ``capacity`` bytes.

    Partitions with a single small file are excluded. Packing uses one running sum, so a large
    partition can be split across tasks. Files are sorted by descending size. A file of size ``s``
    is padded to ``s / (capacity - s)`` of a bin, capped at a full bin, and assigned to the bin that
    contains its start offset. The padding lets a bin's last and smallest file cross the boundary
    without exceeding the capacity. It at most doubles a file's size and is negligible for tiny
    files, so their bins end up nearly full.
    """
    size = F.col("size_bytes")
    small_files = files.filter(size < capacity).withColumn("_largest_first", -size)
    totals = small_files.groupBy(*partition_keys).agg(
        F.count("*").alias("_files"), F.sum(size).alias("_bytes")
    )
    padded_size = F.expr(
        f"least({capacity}L, (size_bytes * {capacity}L + {capacity}L - size_bytes - 1)"
        f" div ({capacity}L - size_bytes))"
    )
    candidates = null_safe_join(
        small_files, totals.filter(F.col("_files") > 1), partition_keys
    ).withColumn(
        "_width", F.when(F.col("_bytes") <= capacity, 0).otherwise(padded_size)
    )
    scan = KeyedScan.fit(
        small_files, partition_keys, ["_largest_first", file_id_column]
    )
    return scan.running_sum(candidates, "_end", F.col("_width")).select(
        *files.columns,
        F.expr(f"int((_end - _width) div {capacity}L)").alias("group_num"),
    )


def compute_range_overlap(
    files: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """For each key, count the files with min/max bounds for a column and measure their overlap.

    A sweep line over the range endpoints counts overlapping pairs without materializing them.
    """
    lower_bound = F.col(f"min_{column}")
    upper_bound = F.col(f"max_{column}")

    def build_endpoint(point: Column, is_start: bool) -> Column:
        return F.struct(point.alias("point"), F.lit(is_start).alias("opens"))

    endpoint_pair = F.array(
        build_endpoint(lower_bound, True), build_endpoint(upper_bound, False)
    )
    endpoints = files.filter(lower_bound <= upper_bound).select(
        *keys, F.inline(endpoint_pair)
    )
    endpoint_counts = endpoints.groupBy(*keys, "point").agg(
        F.count_if("opens").alias("opened"), F.count_if(~F.col("opens")).alias("closed")
    )
    opened, closed = F.col("opened"), F.col("closed")
    running_counts = KeyedScan.fit(endpoints, keys, ["point"]).running_sum(
        endpoint_counts, "still_open", opened - closed
    )
    depth = F.col("still_open") + closed
    new_pairs = opened * (depth - opened) + F.expr("opened * (opened - 1) div 2")
    return running_counts.groupBy(*keys).agg(
        F.sum(opened).alias("ranged_files"),
        F.sum(new_pairs).alias("overlapping_pairs"),
        F.max(depth).alias("max_depth"),
    )


def find_versions_referencing_files(
    commits: DataFrame, files: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each commit ``version`` at which any of the files had been added but not yet removed.

    A running count of active files avoids joining every file to every version.
    """
    added_version = F.col("added_version")
    removed_version = F.col("removed_version")

    def build_event(version: Column, delta: int) -> Column:
        return F.struct(version.alias("version"), F.lit(delta).alias("step"))

    events = (
        files.filter(added_version < removed_version)
        .select(
            *keys,
            F.inline(
                F.array(build_event(added_version, 1), build_event(removed_version, -1))
            ),
        )
        .union(commits.select(*keys, "version", F.lit(0)))
    )
    version_deltas = events.groupBy(*keys, "version").agg(
        F.sum("step").alias("net"), F.bool_or(F.col("step") == 0).alias("is_commit")
    )
    running_counts = KeyedScan.fit(events, keys, ["version"]).running_sum(
        version_deltas, "in_use", F.col("net")
    )
    return running_counts.filter(F.col("is_commit") & (F.col("in_use") > 0)).select(
        *keys, "version"
    )
