"""A merge-on-read table with one row per key, stored as a log of each version's changed rows.

A merge writes only the changed rows, regardless of table size, and a read takes the latest entry
per key. To keep read and merge costs from growing with every version, writers periodically compact
recent entries into a *snapshot*: one entry per key, in files range-partitioned by key. Reads start
from the snapshots, and a merge opens only the snapshot files that may contain its keys. A snapshot
is recorded with the next commit and does not create a separate version.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.times import earlier, timestamp_ntz_lit, utc_now
from strata.operators import change_log
from strata.operators.change_log import ACTION, DELETE, INSERT, UPDATE, UPSERT, VERSION
from strata.operators.joins import (
    should_broadcast,
    null_safe_join,
    prefilter_by_batch_keys,
)
from strata.operators.layouts import (
    RANGE_ID,
    TARGET_FILE_BYTES,
    estimate_file_count,
    cluster_by_range,
)
from strata.operators.merge import MergeRule, merge, merge_by_version
from strata.sources.backlog import CatchUpPolicy, BacklogStep
from strata.sources.deliveries import BATCH_NUM, with_batch_metadata
from strata.sources.literals import to_struct_type
from strata.tables.commits import (
    NO_VERSION,
    Commit,
    Segment,
    WriteId,
    bytes_in,
    files_in,
    rows_in,
)
from strata.tables.segments import StagedSegment
from strata.tables.skipping import read_near
from strata.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

# Field of a merge rule's ``incoming`` row that holds the current commit's timestamp.
COMMIT_TIME = "_commit_time"

# Table properties.
KEYS = "keys"
_PRUNED_BEFORE = "pruned_before"
_TABLE_ROWS = "table_rows"
_MERGE_TIME = "merge_time"

_ACTION_METRICS = {
    INSERT: "numInsertedRows",
    UPDATE: "numUpdatedRows",
    UPSERT: "numUpsertedRows",
    DELETE: "numDeletedRows",
}


class EntryLog(VersionedTable):
    """The change log of a keyed table. Each segment has a version and at most one entry per key."""

    @property
    def live_segments(self) -> Sequence[Segment]:
        return _combine_snapshots_and_segments(self.head.snapshots, self.head.segments)

    def commit(
        self, operation: str, added: Sequence[Segment] = (), **commit_kwargs
    ) -> Commit:
        if any(segment.version is None for segment in added):
            raise TypeError(f"{operation} cannot write to the log of a keyed table")
        return super().commit(operation, added, **commit_kwargs)

    def as_sql(self) -> str:
        keys = self.head.properties[KEYS]
        return change_log.live_rows_sql(
            super().as_sql(), keys, _get_visible_columns(self.schema.names, keys)
        )


class KeyedTable:
    """A handle to a keyed table. ``schema``, ``keys`` and ``properties`` define a new table.

    Columns whose names start with a single underscore are for merge rules and hidden from readers.
    """

    # Number of segments written since the last snapshot that triggers a new one.
    snapshot_interval = 8
    snapshot_file_bytes = TARGET_FILE_BYTES

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        **properties: object,
    ) -> None:
        if schema is not None:
            schema = (
                StructType(list(to_struct_type(schema)))
                .add(ACTION, "string")
                .add(VERSION, "long")
            )
        self.log = EntryLog(spark, path, schema, **{KEYS: list(keys)}, **properties)
        self.keys = self.log.head.properties.get(KEYS)
        if not self.keys:
            raise ValueError(f"the table in {path} has no keys")

    @property
    def version(self) -> int:
        return self.log.version

    @property
    def oldest_version(self) -> int:
        return self.log.head.properties.get(_PRUNED_BEFORE, NO_VERSION)

    @property
    def merge_time(self) -> datetime:
        """The commit timestamp passed to the last merge's rule. Maintenance does not advance it."""
        iso_timestamp = self.log.head.properties.get(_MERGE_TIME)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else datetime.min

    def history(self) -> DataFrame:
        return self.log.history()

    def version_at(self, timestamp: datetime) -> int:
        return self.log.version_at(timestamp)

    def version_after_delivery(self, batch_num: int) -> int:
        return self.log.version_after_delivery(batch_num)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        return change_log.get_live_rows(self._visible(self.state(version)))

    def read_near(
        self, batch_df: DataFrame, batch_row_count: int, keys: Sequence[str]
    ) -> DataFrame:
        """Read current rows. Only results for the batch's leading ``keys`` are complete and correct."""
        entries_df = self._near(self._covering(), batch_df, batch_row_count, keys)
        return change_log.get_live_rows(
            self._visible(change_log.get_latest_entries(entries_df, self.keys))
        )

    def state(self, version: int | None = None) -> DataFrame:
        """Return the latest entry per key as of a version, with tombstones and hidden columns.

        If few keys have changed since the initial load or base snapshot, they are broadcast so
        that the base segment is read without a shuffle.
        """
        segments = self._covering(version)
        if len(segments) <= 1:
            return self._read(segments)
        base_df = self._read(segments[:1])
        changes_df = self._read(segments[1:])
        changed_keys_df = changes_df.select(*self.keys)
        if not should_broadcast(
            changed_keys_df, rows_in(segments[1:]), segments[0].rows
        ):
            return change_log.get_latest_entries(base_df.union(changes_df), self.keys)
        unchanged_df = null_safe_join(
            base_df, F.broadcast(changed_keys_df), self.keys, "left_anti"
        )
        return unchanged_df.union(change_log.get_latest_entries(changes_df, self.keys))

    def entries(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return the entries of versions ``first`` through ``last``, by default the whole log."""
        return self._read(self._segments(first, last))

    def row_changes(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return each change's ``old`` and ``new`` row for versions ``first`` through ``last``."""
        entries_df = self._visible(self._log_of_changed_keys(first, last))
        return change_log.row_changes(entries_df, self.keys).filter(
            F.col(VERSION) >= first
        )

    def net_changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the ``old`` and ``new`` row for each key that differs between two versions."""
        entries_df = self._visible(self._log_of_changed_keys(since + 1, until))
        return change_log.net_changes(entries_df, self.keys, since)

    def change_feed(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return the change data feed, with ``_change_type`` and commit version, time and batch."""
        commits_df = self.history().select(
            F.col("version").alias("_commit_version"),
            F.col("committed_at").alias("_commit_timestamp"),
            F.col(BATCH_NUM).alias("_commit_batch"),
        )
        feed_df = change_log.to_change_feed(self.row_changes(first, last), self.keys)
        return null_safe_join(feed_df, commits_df, ["_commit_version"])

    def put(
        self,
        entries_df: DataFrame,
        operation: str = "MERGE",
        *,
        write_id: WriteId | None = None,
        **commit_kwargs,
    ) -> None:
        """Commit entries with ``_action`` already set, at most one per key, as a single version."""
        if not self.log.has_applied(write_id):
            self._snapshot_if_due()
            versioned_df = entries_df.withColumn(
                VERSION, F.lit(self.version + 1).cast("bigint")
            )
            staged = self.log.write(versioned_df, _build_action_counts())
            self._commit(operation, staged, write_id=write_id, **commit_kwargs)

    def create_if_missing(
        self, df: DataFrame, committed_at: datetime | None = None
    ) -> None:
        """Commit rows, at most one per key, as version 0 if the table has no commits."""
        if self.version == NO_VERSION:
            self.put(
                change_log.to_insert_entries(df),
                "CREATE TABLE",
                committed_at=committed_at,
            )

    def upsert(self, df: DataFrame, operation: str = "MERGE", **commit_kwargs) -> None:
        """Upsert full rows, at most one per key, without reading the table."""
        self.put(df.withColumn(ACTION, F.lit(UPSERT)), operation, **commit_kwargs)

    def merge(
        self,
        source_df: DataFrame,
        rule: MergeRule,
        order_by: Sequence[str] = (),
        *,
        write_id: WriteId | None = None,
        committed_at: datetime | None = None,
        source_rows: int | None = None,
    ) -> None:
        """Merge the source using ``rule`` as one version, unless ``write_id`` was already applied.

        Pass ``source_rows``, the row count of the source or its input, to avoid a ``count()``.
        """
        if self.log.has_applied(write_id):
            return
        source_rows = source_df.count() if source_rows is None else source_rows
        committed_at = max(self.merge_time, committed_at or utc_now())
        commit_columns = {
            VERSION: F.lit(self.version + 1),
            COMMIT_TIME: timestamp_ntz_lit(committed_at),
        }
        self._snapshot_if_due()
        target_df = self._near(self._covering(), source_df, source_rows, self.keys)
        self.put(
            merge(
                target_df,
                source_df.withColumns(commit_columns),
                self.keys,
                rule,
                order_by,
            ),
            write_id=write_id,
            committed_at=committed_at,
            metrics={"numSourceRows": source_rows},
            properties={_MERGE_TIME: committed_at.isoformat()},
        )

    def merge_deliveries(
        self,
        source_df: DataFrame,
        rule: MergeRule,
        order_by: Sequence[str] = (),
        *,
        write_id: WriteId | None = None,
        clock: str | None = None,
        pace: CatchUpPolicy = CatchUpPolicy(),
    ) -> None:
        """Merge each batch as a separate version, reading the table once per backlog step.

        If ``clock`` is set, each commit's timestamp is the running maximum of that column.
        """

        def process_step(step: BacklogStep) -> None:
            self._merge_step(step, rule, order_by, write_id)

        pace.work_off(
            self.log.pending_deliveries(source_df, write_id), process_step, self, clock
        )

    def restore(self, version: int) -> None:
        """Roll back to a version in a new commit, including tombstones and writer positions."""
        entries_df = self._log_of_changed_keys(version + 1, None)
        target_commit = self.log.record_of(version)
        self.put(
            change_log.build_restore_entries(entries_df, self.keys, version),
            "RESTORE",
            metrics={"restoredVersion": version},
            properties={_MERGE_TIME: target_commit.properties.get(_MERGE_TIME)},
            positions=target_commit.positions,
        )

    def compact(self, now: datetime | None = None) -> None:
        """Compact the whole table into a single snapshot so that reads are a plain scan."""
        live_segments = self._covering()
        if len(live_segments) > 1 or files_in(live_segments) > self._files_for(
            live_segments
        ):
            snapshots = (self._folded(live_segments),)
            metrics = {
                "numAddedFiles": files_in(snapshots),
                "numRemovedFiles": files_in(live_segments),
            }
            self.log.head = replace(self.log.head, snapshots=snapshots)
            self.log.commit("OPTIMIZE", metrics=metrics, committed_at=now)

    def prunable(self, retention: timedelta, now: datetime | None = None) -> DataFrame:
        """Return the entries that :meth:`prune` would remove."""
        cutoff_version = self.log.last_version_by(earlier(now or utc_now(), retention))
        return change_log.find_superseded_entries(
            self.entries(), self.keys, cutoff_version
        )

    def prune(self, retention: timedelta, now: datetime | None = None) -> None:
        """Keep only the entries needed for time travel within the retention period.

        Older versions can no longer be read, but the full commit history is preserved.
        """
        now = now or utc_now()
        cutoff_version = self.log.last_version_by(earlier(now, retention))
        if cutoff_version <= self.oldest_version:
            return
        old_segments, compacted = [], []
        if len(self._segments(last=cutoff_version)) > 1:
            old_segments = self._segments(last=cutoff_version)
            live_at_cutoff = self._covering(cutoff_version)
            compacted = (
                live_at_cutoff
                if len(live_at_cutoff) == 1
                else [self._folded(live_at_cutoff)]
            )
        self.log.commit(
            "PRUNE",
            compacted,
            removed=old_segments,
            metrics={"numPrunedEntries": rows_in(old_segments) - rows_in(compacted)},
            properties={_PRUNED_BEFORE: cutoff_version},
            committed_at=now,
        )

    def _merge_step(
        self,
        step: BacklogStep,
        rule: MergeRule,
        order_by: Sequence[str],
        write_id: WriteId | None,
    ) -> None:
        batch_metadata, committed_at = [], self.merge_time
        for version, batch in enumerate(step.deliveries, self.version + 1):
            committed_at = max(committed_at, batch.latest or utc_now())
            batch_metadata.append((batch.number, version, committed_at))
        source_df = with_batch_metadata(
            step.rows, batch_metadata, f"{VERSION} bigint, {COMMIT_TIME} timestamp_ntz"
        )
        self._snapshot_if_due()
        target_df = self._near(self._covering(), step.rows, step.input_rows, self.keys)
        entries_df = merge_by_version(target_df, source_df, self.keys, rule, order_by)
        staged_by_version = self.log.store.write_parts(
            entries_df, VERSION, (), _build_action_counts()
        )

        for batch, (_, version, committed_at) in zip(step.deliveries, batch_metadata):
            self._commit(
                "MERGE",
                staged_by_version.get(version),
                metrics={"numSourceRows": batch.rows},
                properties={_MERGE_TIME: committed_at.isoformat()},
                write_id=write_id and write_id.then(batch.number),
                batch_num=batch.number,
                committed_at=committed_at,
            )
            log.info("merged batch %d, %d rows, as version %d", *batch[:2], version)

    def _commit(
        self,
        operation: str,
        staged: StagedSegment | None,
        metrics: Mapping[str, int] | None = None,
        properties: Mapping[str, object] | None = None,
        **commit_kwargs,
    ) -> None:
        """Commit staged entries as the next version, recording row counts per action."""
        added = [replace(staged.segment, version=self.version + 1)] if staged else []
        counts = {
            action: staged.measures[action] if staged else 0
            for action in _ACTION_METRICS
        }
        metrics = {
            **{_ACTION_METRICS[action]: n for action, n in counts.items()},
            **(metrics or {}),
        }
        # An upsert does not read existing rows, so the table's row count is unknown afterward.
        row_count = (
            None if counts[UPSERT] else self.log.head.properties.get(_TABLE_ROWS, 0)
        )
        if row_count is not None:
            metrics["numTableRows"] = row_count = (
                row_count + counts[INSERT] - counts[DELETE]
            )
        properties = {_TABLE_ROWS: row_count, **(properties or {})}
        self.log.commit(
            operation, added, metrics=metrics, properties=properties, **commit_kwargs
        )

    def _snapshot_if_due(self) -> None:
        """Compact recent segments and any small enough preceding snapshots, if a snapshot is due.

        A large snapshot is rewritten only once newer entries reach half its row count.
        """
        snapshots = list(self.log.head.snapshots)
        to_compact = self._covering()[len(snapshots) :]
        if len(to_compact) >= self.snapshot_interval:
            while snapshots and snapshots[-1].rows <= 2 * rows_in(to_compact):
                to_compact.insert(0, snapshots.pop())
            self.log.head = replace(
                self.log.head, snapshots=(*snapshots, self._folded(to_compact))
            )

    def _folded(self, segments: Sequence[Segment]) -> Segment:
        """Compact segments into one that holds the latest entry per key, sorted by key."""
        num_files = self._files_for(segments)
        latest_df = change_log.get_latest_entries(self._read(segments), self.keys)
        sorted_df = cluster_by_range(latest_df, self.keys, num_files).drop(RANGE_ID)
        staged = self.log.store.write(sorted_df, self.keys[:1] if num_files > 1 else ())
        return replace(staged.segment, version=segments[-1].version)

    def _files_for(self, segments: Sequence[Segment]) -> int:
        return estimate_file_count(
            bytes_in(segments), target_bytes=self.snapshot_file_bytes
        )

    def _covering(self, version: int | None = None) -> list[Segment]:
        """Return the fewest segments holding each key's latest entry at a version, oldest first."""
        segments = self._segments(last=version)
        is_retained = version is None or version >= self.log.oldest_version
        snapshots = self.log.commit_of(version).snapshots if is_retained else ()
        return _combine_snapshots_and_segments(snapshots, segments)

    def _segments(self, first: int = 0, last: int | None = None) -> list[Segment]:
        """Return the segments in an inclusive version range, oldest first."""
        last = self.version if last is None else last
        self.log.check_version(last, self.oldest_version)
        if first > 0:
            self.log.check_version(first - 1, self.oldest_version)
        in_range = [s for s in self.log.head.segments if first <= s.version <= last]
        return sorted(in_range, key=lambda segment: segment.version)

    def _read(self, segments: Sequence[Segment]) -> DataFrame:
        return self.log.store.read(segments, self.log.schema)

    def _log_of_changed_keys(self, first: int, last: int | None) -> DataFrame:
        """Return a version range's entries, plus at least the prior entry of each changed key."""
        prior_segments = self._covering(first - 1)
        new_segments = self._segments(first, last)
        changes_df = self._read(new_segments)
        return self._near(
            prior_segments, changes_df, rows_in(new_segments), self.keys
        ).union(changes_df)

    def _near(
        self,
        segments: Sequence[Segment],
        batch_df: DataFrame,
        batch_row_count: int,
        keys: Sequence[str],
    ) -> DataFrame:
        candidates_df = read_near(
            self.log.store, segments, self.log.schema, batch_df, self.keys[0]
        )
        return prefilter_by_batch_keys(
            candidates_df, rows_in(segments), batch_df, batch_row_count, keys
        )

    def _visible(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.select(
            *_get_visible_columns(entries_df.columns, self.keys), ACTION, VERSION
        )


def open_table(spark: SparkSession, path: str) -> VersionedTable | KeyedTable:
    """Open a table as a ``KeyedTable`` if it has keys, otherwise as a ``VersionedTable``."""
    table = VersionedTable(spark, path)
    return KeyedTable(spark, path) if KEYS in table.head.properties else table


def _combine_snapshots_and_segments(
    snapshots: Sequence[Segment], segments: Sequence[Segment]
) -> list[Segment]:
    """Return the snapshots, followed by the segments newer than the last snapshot."""
    snapshot_version = snapshots[-1].version if snapshots else NO_VERSION
    return [
        *snapshots,
        *(segment for segment in segments if segment.version > snapshot_version),
    ]


def _get_visible_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [
        name for name in columns if name in keys or name[0] != "_" or name[:2] == "__"
    ]


def _build_action_counts() -> list[Column]:
    return [
        F.count_if(F.col(ACTION) == action).alias(action) for action in _ACTION_METRICS
    ]
