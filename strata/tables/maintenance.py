"""Compaction and clustering jobs that rewrite a table's files without changing its rows.

Each job is a regular commit: replaced files remain available to readers of older versions
until :mod:`strata.tables.cleanup` vacuums them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from strata.operators.inventory import SMALL_FILE_KB
from strata.operators.layouts import (
    MIN_CLUSTERED_FILES,
    TARGET_FILE_BYTES,
    ZOrderCurve,
    estimate_file_count,
    cluster_by_range,
)
from strata.tables.catalog import NAME
from strata.tables.commits import Segment, bytes_in, files_in
from strata.tables.versioned import STATS_COLUMNS, VersionedTable, replace_table

log = logging.getLogger(__name__)

CLUSTERING_COLUMNS = "clustering_columns"


@dataclass(frozen=True)
class TableDetail:
    """Summary of a table's live files as of its latest commit."""

    name: str
    location: str
    version: int
    num_files: int
    size_bytes: int
    clustering_columns: Sequence[str]

    @property
    def avg_kb(self) -> float:
        return self.size_bytes / max(self.num_files, 1) / 1024

    @property
    def has_small_files(self) -> bool:
        return self.num_files > 0 and self.avg_kb < SMALL_FILE_KB

    def __str__(self) -> str:
        status = "small files" if self.has_small_files else "no small-file problem"
        return (
            f"{self.name} at version {self.version}: {self.num_files} files, {self.size_bytes}"
            f" bytes, {self.avg_kb:.1f} KB on average ({status}),"
            f" clustering columns {list(self.clustering_columns)}"
        )


def describe(table: VersionedTable) -> TableDetail:
    head = table.head
    return TableDetail(
        name=head.properties.get(NAME) or table.root.path,
        location=table.root.path,
        version=head.version,
        num_files=files_in(table.live_segments),
        size_bytes=bytes_in(table.live_segments),
        clustering_columns=head.properties.get(CLUSTERING_COLUMNS, []),
    )


def optimize(table: VersionedTable) -> None:
    """Cluster new rows if the table has clustering columns; otherwise compact it."""
    if describe(table).clustering_columns:
        cluster_new_rows(table)
    else:
        compact(table)


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact small files toward the target size without a shuffle.

    Skips segments that are clustered or whose average file size is at least half the target.
    """
    unclustered = [segment for segment in table.head.segments if not segment.layout]
    small_file_segments = [
        s for s in unclustered if 2 * s.size_bytes < s.files * target_bytes
    ]
    num_files = estimate_file_count(
        bytes_in(small_file_segments), target_bytes=target_bytes
    )
    if files_in(small_file_segments) > num_files:
        _rewrite(table, small_file_segments, lambda df: df.coalesce(num_files))


def z_order(table: VersionedTable, columns: Sequence[str]) -> None:
    """Rewrite the whole table in Z-order to enable data skipping on any of the given columns."""
    segments = table.head.segments
    curve = ZOrderCurve.fit(table.read(), columns, table.row_count())
    num_files = estimate_file_count(bytes_in(segments), MIN_CLUSTERED_FILES)
    _rewrite(
        table, segments, lambda df: curve.arrange(df, num_files), "zorder", columns
    )


def cluster_new_rows(table: VersionedTable) -> None:
    """Incrementally cluster newly appended rows, leaving already clustered files unchanged."""
    columns = describe(table).clustering_columns
    unclustered = [segment for segment in table.head.segments if not segment.layout]
    num_files = estimate_file_count(bytes_in(unclustered), MIN_CLUSTERED_FILES)
    _rewrite(
        table,
        unclustered,
        lambda df: cluster_by_range(df, columns, num_files),
        "cluster",
        columns,
    )


def set_clustering(table: VersionedTable, columns: Sequence[str]) -> None:
    """Set the columns used for future clustering, without rewriting existing files."""
    table.set_properties(
        **{
            CLUSTERING_COLUMNS: list(columns),
            STATS_COLUMNS: _extend_stats_columns(table, columns),
        }
    )


def create_clustered(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    size_bytes: int,
    **properties: object,
) -> VersionedTable:
    """Create or replace a table clustered by ``columns``. ``size_bytes`` is its estimated size."""
    clustered_df = cluster_by_range(
        rows, columns, estimate_file_count(size_bytes, MIN_CLUSTERED_FILES)
    )
    properties |= {CLUSTERING_COLUMNS: list(columns), STATS_COLUMNS: list(columns)}
    table = replace_table(
        clustered_df, path, _format_layout("cluster", columns), **properties
    )
    log.info("created %s", describe(table))
    return table


def create_z_ordered(
    rows: DataFrame, path: str, curve: ZOrderCurve, size_bytes: int
) -> VersionedTable:
    """Create or replace a table Z-ordered by ``curve``. ``size_bytes`` is its estimated size."""
    z_ordered_df = curve.arrange(
        rows, estimate_file_count(size_bytes, MIN_CLUSTERED_FILES)
    )
    properties = {STATS_COLUMNS: list(curve.columns)}
    return replace_table(
        z_ordered_df, path, _format_layout("zorder", curve.columns), **properties
    )


def _rewrite(
    table: VersionedTable,
    segments: Sequence[Segment],
    apply_layout: Callable[[DataFrame], DataFrame],
    layout_type: str | None = None,
    columns: Sequence[str] = (),
) -> None:
    if not segments:
        return
    detail_before = describe(table)
    stats_columns = _extend_stats_columns(table, columns)
    output_df = apply_layout(table.store.read(segments, table.schema))
    if layout_type:
        rewritten = table.store.write_ranges(
            output_df, stats_columns, _format_layout(layout_type, columns)
        )
    else:
        rewritten = [table.store.write(output_df, stats_columns).segment]
    table.commit(
        "OPTIMIZE",
        rewritten,
        removed=segments,
        properties={STATS_COLUMNS: stats_columns},
    )
    log.info("before: %s", detail_before)
    log.info("after: %s", describe(table))


def _format_layout(layout_type: str, columns: Sequence[str]) -> str:
    return f"{layout_type}({', '.join(columns)})"


def _extend_stats_columns(table: VersionedTable, columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*table.bounded_columns, *columns]))
