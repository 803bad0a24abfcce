"""Row-level inserts and deletes between versions of a table without a primary key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.change_log import DELETE, INSERT
from strata.tables.commits import NO_VERSION, Commit, Segment, WriteId
from strata.tables.versioned import SchemaMismatch, VersionedTable

# These operations add no new data: they only rewrite files or restore previously added rows.
_OPTIMIZE, _RESTORE = "OPTIMIZE", "RESTORE"
_CHANGE_METADATA_SCHEMA = "_commit_version bigint, _copies bigint"


class _CommitDiff(NamedTuple):
    commit: Commit
    added: list[Segment]
    removed: list[Segment]


def read_appended_rows(table: VersionedTable, first: int, last: int) -> DataFrame:
    """Read the rows appended in versions ``first`` through ``last`` from their original files."""
    appends = [
        diff
        for diff in _iter_commit_diffs(table, first, last)
        if not diff.removed and diff.commit.operation != _RESTORE
    ]
    retained = set(table.commit_of(table.oldest_version).segments)
    for commit, added, _ in appends:
        if not retained.issuperset(added):
            table.check_version(commit.version, table.oldest_version)
    return table.store.read(
        [segment for _, added, _ in appends for segment in added], table.schema
    )


def read_unsynced_rows(
    source: VersionedTable, target: VersionedTable
) -> tuple[DataFrame, WriteId] | None:
    """Return the live rows and latest ID of the writes not yet applied to ``target``, if any.

    Both tables must use the same write IDs. Already synced rows are included if a compaction or
    delete has since rewritten them, so applying the rows must be idempotent.
    """
    latest_write_id, synced = None, set()
    for write_id, commit in _iter_writes_newest_first(source):
        if target.has_applied(write_id):
            synced = set(commit.segments)
            break
        latest_write_id = latest_write_id or write_id
    if not latest_write_id:
        return None
    unsynced = [segment for segment in source.live_segments if segment not in synced]
    return source.store.read(unsynced, source.schema), latest_write_id


def change_feed(
    table: VersionedTable, first: int = 0, last: int | None = None
) -> DataFrame:
    """Return the rows inserted or deleted in versions ``first`` through ``last``.

    Adds ``_change_type`` and ``_commit_version`` and preserves duplicates. Appends are read without
    a shuffle and compactions are skipped. Old and new segments are diffed only for versions that
    replaced segments.
    """
    last = table.version if last is None else last
    table.check_version(first - 1, table.oldest_version)
    passthrough, to_diff = [], []
    for commit, added, removed in _iter_commit_diffs(table, first, last):
        if commit.operation != _OPTIMIZE:
            segment_changes = to_diff if added and removed else passthrough
            segment_changes += [(segment, commit.version, 1) for segment in added]
            segment_changes += [(segment, commit.version, -1) for segment in removed]

    columns = table.schema.names
    net_changes_df = (
        _read(table, to_diff)
        .groupBy(*columns, "_commit_version")
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies != 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_copies"))))
    )
    change_type = (
        F.when(F.col("_copies") > 0, INSERT).otherwise(DELETE).alias("_change_type")
    )
    changes_df = _read(table, passthrough).unionByName(net_changes_df.drop("_copy"))
    return changes_df.select(*columns, change_type, "_commit_version")


def _read(table: VersionedTable, segment_changes: Sequence[tuple]) -> DataFrame:
    return table.store.read_with_facts(
        segment_changes, table.schema, _CHANGE_METADATA_SCHEMA
    )


def _iter_writes_newest_first(
    table: VersionedTable,
) -> Iterator[tuple[WriteId, Commit]]:
    """Yield each write not rolled back by a restore, with the commit that set its position."""
    for commit, prev in pairwise(
        map(table.record_of, range(table.version, NO_VERSION - 1, -1))
    ):
        for writer, position in commit.positions.items():
            write_id = WriteId(writer, tuple(position))
            if position != prev.positions.get(writer) and table.has_applied(write_id):
                yield write_id, commit


def _iter_commit_diffs(
    table: VersionedTable, first: int, last: int
) -> Iterator[_CommitDiff]:
    table.check_version(last, NO_VERSION)
    for prev, commit in pairwise(map(table.record_of, range(first - 1, last + 1))):
        if any(c.segments and c.schema != table.head.schema for c in (prev, commit)):
            raise SchemaMismatch(
                f"{table.root.path} had other columns by version {commit.version}"
            )
        old, new = set(prev.segments), set(commit.segments)
        yield _CommitDiff(
            commit,
            [segment for segment in commit.segments if segment not in old],
            [segment for segment in prev.segments if segment not in new],
        )
