"""File-aware table reads: data skipping and source file numbering."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rows import all_of
from strata.operators.inventory import may_contain
from strata.operators.joins import broadcast_if_small
from strata.sources.literals import create_literal_df
from strata.tables.commits import Segment
from strata.tables.skipping import IS_CANDIDATE, PrunedScan, read_candidate_files
from strata.tables.versioned import VersionedTable

log = logging.getLogger(__name__)


def read_where(table: VersionedTable, filters: Mapping[str, object]) -> PrunedScan:
    """Read rows matching all equality filters, skipping files that cannot contain a match."""
    stats_filters = {
        name: value for name, value in filters.items() if name in table.bounded_columns
    }
    files_df = table.files().withColumn(IS_CANDIDATE, may_contain(stats_filters))
    scan = read_candidate_files(
        table.store, table.head.segments, table.schema, files_df
    )
    log.info("%s: reading %d files, skipping %d", dict(filters), *scan[1:])
    predicate = all_of(F.col(column) == value for column, value in filters.items())
    return scan._replace(rows=scan.rows.filter(predicate))


def read_with_file_numbers(
    table: VersionedTable, segments: Sequence[Segment] | None = None
) -> DataFrame:
    """Read a table or the given segments, adding ``file_num``, the zero-based source file index.

    Files are numbered in write order, which is the clustering order for clustered data.
    """
    segments = table.head.segments if segments is None else segments
    segment_offsets, num_files = [], 0
    for segment in segments:
        segment_offsets.append((segment.path, num_files))
        num_files += segment.files

    write_order_window = Window.partitionBy("segment").orderBy(
        F.length("file_name"), "file_name"
    )
    file_numbers_df = (
        table.store.statistics(segments, table.schema, ())
        .join(
            create_literal_df(
                table.spark, segment_offsets, "segment string, start int"
            ),
            "segment",
        )
        .select(
            _file_hash(F.concat_ws("/", "segment", "file_name")).alias("_file_hash"),
            (F.col("start") + F.row_number().over(write_order_window) - 1).alias(
                "file_num"
            ),
        )
    )
    return (
        table.store.read(segments, table.schema)
        .withColumn("_file_hash", _file_hash(F.col("_metadata.file_path")))
        .join(broadcast_if_small(file_numbers_df, num_files), "_file_hash")
        .drop("_file_hash")
    )


def _file_hash(path: Column) -> Column:
    """Hash a file's folder and name into a fixed-size key that identifies it within a table."""
    return F.xxhash64(F.substring_index(path, "/", -2))
