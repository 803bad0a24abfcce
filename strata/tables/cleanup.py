"""Row deletion, and vacuuming of files that only expired table versions reference."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import holds
from strata.functions.times import earlier, utc_now
from strata.operators.joins import broadcast_if_small
from strata.operators.layouts import RANGE_ID
from strata.sources.literals import create_literal_df
from strata.storage import StorageUsage
from strata.tables.commits import Segment, files_in, rows_in
from strata.tables.segments import extract_file_number
from strata.tables.versioned import OLDEST_VERSION, VersionedTable
from strata.workspace import materialized

log = logging.getLogger(__name__)

# Long enough for active readers to finish, and for a week of time travel.
DEFAULT_RETENTION = timedelta(hours=168)

RowFilter = Callable[[DataFrame], DataFrame]


class RetentionTooShort(ValueError):
    """Raised when a vacuum could delete files that active readers still need."""


class VacuumResult(NamedTuple):
    """The expired folders that were removed, and those left for the storage owner to remove."""

    removed: list[str]
    left: list[str]


def delete_where(table: VersionedTable, condition: Column) -> int:
    """Delete rows matching a condition in a single commit and return the deleted row count."""
    return _delete_matching_rows(
        table, lambda df: df.filter(condition), lambda df: df.filter(~holds(condition))
    )


def delete_keys(table: VersionedTable, keys_df: DataFrame) -> int:
    """Delete rows matching ``keys_df`` on all of its columns and return the deleted row count.

    The keys are materialized first, so both passes see the same keys and their count is known.
    """
    with materialized(keys_df, "deleted-keys") as materialized_df:
        delete_keys_df = broadcast_if_small(materialized_df, materialized_df.count())
        return _delete_matching_rows(
            table,
            lambda df: df.join(delete_keys_df, keys_df.columns, "left_semi"),
            lambda df: df.join(delete_keys_df, keys_df.columns, "left_anti"),
        )


def list_expired_files(
    table: VersionedTable,
    retention: timedelta = DEFAULT_RETENTION,
    now: datetime | None = None,
) -> DataFrame:
    """Return each expired file's ``file_path`` and ``size_bytes``, as a :func:`vacuum` dry run."""
    folders = _find_expired_folders(table, _get_retention_cutoff(retention, now))
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([(table.root / folder).path for folder in folders])
    return files_df.select(
        F.col("path").alias("file_path"), F.col("length").alias("size_bytes")
    )


def vacuum(
    table: VersionedTable,
    retention: timedelta = DEFAULT_RETENTION,
    now: datetime | None = None,
    force: bool = False,
) -> VacuumResult:
    """Expire versions superseded more than ``retention`` ago and delete their files.

    A retention under a week can delete files that an active reader needs, so it requires ``force``.
    Expired versions cannot be read after this commit. Orphaned files from failed writes expire
    too. For safety, only folders written through this table instance are deleted, never paths
    only discovered in storage. The remaining folders are returned, to be removed by storage
    lifecycle rules or the storage owner.
    """
    if retention < DEFAULT_RETENTION and not force:
        raise RetentionTooShort(
            f"{table.root.path} keeps replaced files for {DEFAULT_RETENTION.days} days;"
            f" a retention of {retention} must be forced"
        )
    cutoff = _get_retention_cutoff(retention, now)
    folders = _find_expired_folders(table, cutoff)
    table.commit(
        "VACUUM",
        metrics={
            "numExpiredFiles": sum(usage.files for usage in folders.values()),
            "numClearedFiles": sum(
                u.files for f, u in folders.items() if table.store.wrote(f)
            ),
            "numExpiredBytes": sum(usage.size_bytes for usage in folders.values()),
        },
        properties={OLDEST_VERSION: _get_oldest_retained_version(table, cutoff)},
        committed_at=now,
    )
    result = VacuumResult([], [])
    for folder in folders:
        result_paths = (
            result.removed if table.store.remove_if_own(folder) else result.left
        )
        result_paths.append((table.root / folder).path)
    log.info("removed %d expired folders and left %d", *map(len, result))
    return result


def _delete_matching_rows(
    table: VersionedTable, delete_filter: RowFilter, keep_filter: RowFilter
) -> int:
    """Delete matching rows, rewriting only the affected segments, and return the deleted count."""
    affected = table.segments_with(delete_filter)
    rewritten = []
    for layout in dict.fromkeys(segment.layout for segment in affected):
        layout_segments = [segment for segment in affected if segment.layout == layout]
        if layout:
            rewritten += _rewrite_preserving_order(
                table, layout_segments, keep_filter, layout
            )
        else:
            rewritten.append(
                table.write(
                    keep_filter(table.store.read(layout_segments, table.schema))
                ).segment
            )
    deleted_count = rows_in(affected) - rows_in(rewritten)
    table.commit(
        "DELETE", rewritten, removed=affected, metrics={"numDeletedRows": deleted_count}
    )
    return deleted_count


def _rewrite_preserving_order(
    table: VersionedTable,
    segments: Sequence[Segment],
    keep_filter: RowFilter,
    layout: str,
) -> list[Segment]:
    """Rewrite the remaining rows in their original ranges and order to preserve data skipping."""
    indexed_df = table.store.read_with_facts(
        [(segment, range_id) for range_id, segment in enumerate(segments)],
        table.schema,
        f"{RANGE_ID} int",
        extract_file_number(F.col("_metadata.file_name")).alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    partitioned_df = keep_filter(indexed_df).repartitionByRange(
        files_in(segments), RANGE_ID, "_file"
    )
    sorted_df = partitioned_df.sortWithinPartitions(RANGE_ID, "_file", "_row").select(
        *table.schema.names, RANGE_ID
    )
    return table.store.write_ranges(sorted_df, table.bounded_columns, layout)


def _get_retention_cutoff(retention: timedelta, now: datetime | None) -> datetime:
    return earlier(now or utc_now(), retention)


def _get_oldest_retained_version(table: VersionedTable, cutoff: datetime) -> int:
    return max(table.oldest_version, table.last_version_by(cutoff))


def _find_expired_folders(
    table: VersionedTable, cutoff: datetime
) -> dict[str, StorageUsage]:
    """Find segments that only expired versions need, and orphaned ones older than the cutoff."""
    oldest_version = _get_oldest_retained_version(table, cutoff)
    stored_paths = table.store.stored_paths()
    stored_paths_df = create_literal_df(table.spark, zip(stored_paths), "path string")
    references_df = _get_segment_references(table, oldest_version).join(
        stored_paths_df, "path"
    )
    is_needed = dict(
        references_df.groupBy("path").agg(F.bool_or("is_needed")).collect()
    )

    def is_expired(path: str) -> bool:
        if path in is_needed:
            return not is_needed[path]
        return (table.root / path).modified_at() < cutoff

    expired_paths = filter(is_expired, stored_paths)
    return {
        path: usage
        for path in expired_paths
        if (usage := (table.root / path).usage()).files
    }


def _get_segment_references(table: VersionedTable, oldest_version: int) -> DataFrame:
    """Return each referenced ``path`` and whether it ``is_needed`` from ``oldest_version`` onward.

    A pruned segment of a keyed table is no longer needed once a snapshot supersedes it in all
    retained versions.
    """
    snapshot_version = max(
        (s.version for s in table.record_of(oldest_version).snapshots), default=None
    )
    is_retained = F.col("version") >= oldest_version
    is_latest = F.col("version") >= table.version
    is_superseded = holds(F.col("use.version") <= F.lit(snapshot_version)) & ~is_latest

    def explode_references(column: str) -> DataFrame:
        return table.commits.read().select("version", F.explode(column).alias("use"))

    segments_df = explode_references("segments").union(
        _get_inherited_references(table, {oldest_version, table.version})
    )
    return segments_df.select(
        "use.path", (is_retained & ~is_superseded).alias("is_needed")
    ).union(explode_references("snapshots").select("use.path", is_retained))


def _get_inherited_references(
    table: VersionedTable, versions: Iterable[int]
) -> DataFrame:
    """Return the segments in use from each version onward that only earlier commits may list."""
    references = {
        (version, segment.path, segment.version)
        for version in versions
        for commit in table.commits.based_before(version)
        for segment in commit.segments
    }
    df = create_literal_df(
        table.spark, references, "since bigint, path string, version bigint"
    )
    return df.select(
        F.col("since").alias("version"), F.struct("path", "version").alias("use")
    )
