"""A Parquet table with time travel, where every write creates a numbered version.

Spark writes the rows to a new folder, then a commit record lists the folders in that version.
The write is invisible to readers until the record exists, so a failed job exposes no partial data.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.functions.times import utc_now
from strata.operators.layouts import RANGE_ID
from strata.sources.deliveries import BATCH_NUM
from strata.sources.literals import to_struct_type
from strata.storage import StoragePath
from strata.tables import catalog
from strata.tables.commits import (
    NO_VERSION,
    Commit,
    CommitHistory,
    Segment,
    VersionUnavailable,
    WriteId,
    bytes_in,
    files_in,
    rows_in,
)
from strata.tables.segments import SegmentStore, StagedSegment, extract_segment_path
from strata.tables.skipping import read_near

# Table properties interpreted by the library. All others are stored unchanged.
STATS_COLUMNS = "bounded_columns"
OLDEST_VERSION = "oldest_version"


class SchemaMismatch(ValueError):
    """Raised when column names or types do not match the table schema."""


class VersionedTable:
    """A table handle that sees the snapshot it was opened at, plus its own commits.

    ``schema`` and ``properties`` apply only if the table has no commits yet. The ``name`` property
    registers the table in the Spark catalog; ``bounded_columns`` makes every write store per-file
    min/max statistics for those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        **properties: object,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.store = SegmentStore(self.root)
        self.commits = CommitHistory(self.root / "history")
        latest_version = self.commits.latest_version()
        if latest_version != NO_VERSION:
            self.head = self.commits.get(latest_version)
        elif schema is not None:
            self.head = Commit(
                _serialize_schema(to_struct_type(schema)), properties=properties
            )
        else:
            raise FileNotFoundError(f"there is no table in {path}")

    @property
    def version(self) -> int:
        return self.head.version

    @property
    def oldest_version(self) -> int:
        return self.head.properties.get(OLDEST_VERSION, NO_VERSION)

    @property
    def schema(self) -> StructType:
        return _parse_commit_schema(self.head)

    @property
    def bounded_columns(self) -> Sequence[str]:
        return self.head.properties.get(STATS_COLUMNS, ())

    @property
    def live_segments(self) -> Sequence[Segment]:
        """The segments scanned when reading the latest version."""
        return self.head.segments

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version``, defaulting to the latest."""
        commit = self.commit_of(version)
        return self.store.read(commit.segments, _parse_commit_schema(commit))

    def read_near(
        self, batch_df: DataFrame, key: str, sequence_col: str | None = None
    ) -> DataFrame:
        """Read the files that may contain a key from the batch; see :func:`skipping.read_near`."""
        return read_near(
            self.store, self.live_segments, self.schema, batch_df, key, sequence_col
        )

    def row_count(self, version: int | None = None) -> int:
        return rows_in(self.commit_of(version).segments)

    def as_sql(self) -> str:
        """Return a Spark SQL query that reads the latest version."""
        if not self.live_segments:
            return (
                f"SELECT inline(CAST(array() AS array<struct<{self.schema.toDDL()}>>))"
            )
        folders = ",".join(segment.path for segment in self.live_segments)
        return f"SELECT * FROM parquet.`{self.root.uri}/{{{folders}}}`"

    def commit_of(self, version: int | None) -> Commit:
        """Return the commit for a version, checking that the version is still readable."""
        if version is None or version == self.version:
            return self.head
        if version != NO_VERSION:
            self.check_version(version, self.oldest_version)
        return self.record_of(version)

    def record_of(self, version: int) -> Commit:
        """Return the commit for any version, even if its data files have been vacuumed."""
        return (
            Commit(self.head.schema)
            if version == NO_VERSION
            else self.commits.get(version)
        )

    def check_version(self, version: int, oldest: int) -> None:
        if not NO_VERSION <= version <= self.version:
            raise VersionUnavailable(f"{self.root.path} has no version {version}")
        if version < oldest:
            raise VersionUnavailable(
                f"version {version} of {self.root.path} was cleaned up; the oldest is {oldest}"
            )

    def version_at(self, as_of: datetime) -> int:
        """Return the version as of a UTC timestamp. Raise if it precedes the first commit."""
        version = self.last_version_by(as_of)
        if version == NO_VERSION:
            raise VersionUnavailable(
                f"{self.root.path} has no commit at or before {as_of}"
            )
        return version

    def last_version_by(self, as_of: datetime) -> int:
        """Like :meth:`version_at`, but return ``NO_VERSION`` before the first commit."""
        versions = range(self.version + 1)
        return (
            bisect_right(
                versions, as_of, key=lambda v: self.commits.get(v).committed_at
            )
            - 1
        )

    def version_after_delivery(self, batch_num: int) -> int:
        """Return the latest version that loaded a batch up to ``batch_num``, or ``NO_VERSION``."""
        for version in range(self.version, NO_VERSION, -1):
            loaded_batch_num = self.commits.get(version).batch_num
            if loaded_batch_num is not None and loaded_batch_num <= batch_num:
                return version
        return NO_VERSION

    def history(self) -> DataFrame:
        """Return one row per commit: version, timestamp, operation, metrics, user and batch."""
        commits_df = self.commits.read().drop("segments", "snapshots")
        return commits_df.filter(F.col("version") <= self.version)

    def files(self) -> DataFrame:
        """Return one row per live file, with its size, row count and column statistics."""
        return self.store.statistics(
            self.head.segments, self.schema, self.bounded_columns
        )

    def segments_with(
        self, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> list[Segment]:
        """Return the live segments containing any row selected by ``filter_rows``."""
        matched_df = filter_rows(
            self.read().withColumn("_file", F.col("_metadata.file_path"))
        )
        paths_df = (
            matched_df.select("_file")
            .distinct()
            .select(extract_segment_path(F.col("_file")))
            .distinct()
        )
        paths = {path for (path,) in paths_df.collect()}
        return [segment for segment in self.head.segments if segment.path in paths]

    def has_applied(self, write_id: WriteId | None) -> bool:
        committed_position = write_id and self.head.positions.get(write_id.writer)
        return committed_position is not None and write_id.position <= tuple(
            committed_position
        )

    def pending_deliveries(
        self, rows: DataFrame, write_id: WriteId | None
    ) -> DataFrame:
        """Filter rows to the batches that an interrupted write has not yet committed."""
        committed_position = write_id and self.head.positions.get(write_id.writer)
        if not committed_position or tuple(committed_position[:-1]) < write_id.position:
            return rows
        if tuple(committed_position[:-1]) > write_id.position:
            return rows.limit(0)
        return rows.filter(F.col(BATCH_NUM) > committed_position[-1])

    def append(
        self,
        rows: DataFrame,
        operation: str = "WRITE",
        *,
        write_id: WriteId | None = None,
        clock: str | None = None,
        **properties: object,
    ) -> DataFrame:
        """Append rows and set properties in one commit, unless ``write_id`` was already applied.

        ``clock`` names a ``timestamp_ntz`` column whose running maximum is used as the commit time.
        Returns the rows, read back from the new files if any were written, to avoid recomputation.
        """
        if self.has_applied(write_id):
            return rows
        stats_columns = properties.get(STATS_COLUMNS, self.bounded_columns)
        segment, metrics = self.store.write(
            self._conformed(rows), stats_columns, _build_max_time_aggregates(clock)
        )
        self.commit(
            operation,
            [segment],
            write_id=write_id,
            committed_at=metrics.get("latest"),
            properties=properties,
        )
        return self.store.read([segment], self.schema)

    def append_deliveries(
        self,
        rows: DataFrame,
        operation: str = "WRITE",
        *,
        write_id: WriteId | None = None,
        clock: str | None = None,
    ) -> None:
        """Append each batch as a separate version with its own files, scanning the input once."""
        pending_df = self._conformed(self.pending_deliveries(rows, write_id))
        staged = self.store.write_parts(
            pending_df,
            BATCH_NUM,
            self.bounded_columns,
            _build_max_time_aggregates(clock),
        )
        for batch_num, (segment, metrics) in staged.items():
            self._record(
                operation,
                [segment],
                write_id=write_id and write_id.then(batch_num),
                batch_num=batch_num,
                committed_at=metrics.get("latest"),
            )
        self._publish()

    def overwrite(
        self,
        rows: DataFrame,
        layout: str | None = None,
        write_id: WriteId | None = None,
        **properties: object,
    ) -> None:
        """Replace the table's data and schema. Earlier versions stay readable.

        With a ``layout``, the rows must already be clustered by :mod:`strata.operators.layouts`.
        """
        if self.has_applied(write_id):
            return
        stats_columns = properties.get(STATS_COLUMNS, self.bounded_columns)
        if layout:
            segments = self.store.write_ranges(rows, stats_columns, layout)
        else:
            segments = [self.store.write(rows, stats_columns).segment]
        self.commit(
            "CREATE TABLE" if self.version == NO_VERSION else "REPLACE TABLE",
            segments,
            removed=self.head.segments,
            schema=_serialize_schema(rows.drop(RANGE_ID).schema),
            properties=properties,
            write_id=write_id,
        )

    def restore(self, version: int) -> None:
        """Restore an earlier version as a new commit, without copying any data.

        Writer positions are also rolled back, so rerunning a load resumes from that version.
        """
        target = self.commit_of(version)
        self.commit(
            "RESTORE",
            [
                segment
                for segment in target.segments
                if segment not in self.head.segments
            ],
            removed=[
                segment
                for segment in self.head.segments
                if segment not in target.segments
            ],
            metrics={"restoredVersion": version},
            schema=target.schema,
            positions=target.positions,
        )

    def set_properties(self, **properties: object) -> None:
        self.commit("SET PROPERTIES", properties=properties)

    def write(
        self, rows: DataFrame, aggregates: Sequence[Column] = ()
    ) -> StagedSegment:
        """Stage rows as a segment that is invisible to readers until committed."""
        return self.store.write(self._conformed(rows), self.bounded_columns, aggregates)

    def commit(self, operation: str, added: Sequence[Segment] = (), **kwargs) -> Commit:
        """Commit the next version. ``kwargs`` are forwarded to :meth:`_record`."""
        self._record(operation, added, **kwargs)
        self._publish()
        return self.head

    def _record(
        self,
        operation: str,
        added: Sequence[Segment],
        *,
        removed: Sequence[Segment] = (),
        metrics: Mapping[str, int] | None = None,
        properties: Mapping[str, object] | None = None,
        write_id: WriteId | None = None,
        batch_num: int | None = None,
        committed_at: datetime | None = None,
        schema: str | None = None,
        positions: Mapping[str, list[int]] | None = None,
    ) -> None:
        """Write the next commit record, applying the segment changes to the current version.

        ``metrics`` and ``properties`` are merged in; ``schema`` and writer ``positions`` replace
        the current values. The timestamp defaults to now and never precedes the previous commit.
        """
        head = self.head
        positions = dict(head.positions if positions is None else positions)
        if write_id:
            positions[write_id.writer] = list(write_id.position)
        removed_set = set(removed)
        commit = replace(
            head,
            version=head.version + 1,
            committed_at=max(head.committed_at, committed_at or utc_now()),
            operation=operation,
            operation_metrics={
                **_compute_file_metrics(added, removed),
                **(metrics or {}),
            },
            user_name=self.spark.sparkContext.sparkUser(),
            batch_num=batch_num,
            schema=schema or head.schema,
            segments=tuple(
                s for s in (*head.segments, *added) if s.rows and s not in removed_set
            ),
            positions=positions,
            properties={**head.properties, **(properties or {})},
        )
        self.commits.add(commit)
        self.head = commit

    def _publish(self) -> None:
        if self.head.properties.get(catalog.NAME):
            properties = {**self.head.properties, "version": self.version}
            catalog.publish_view(self.root, self.as_sql(), properties)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        expected = {field.name: field.dataType.simpleString() for field in self.schema}
        if dict(rows.dtypes) != expected:
            raise SchemaMismatch(
                f"{self.root.path} holds {expected}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected)


def replace_table(
    rows: DataFrame, path: str, layout: str | None = None, **properties: object
) -> VersionedTable:
    """Create or replace the table at ``path`` with the given rows."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.overwrite(rows, layout, **properties)
    return table


def _build_max_time_aggregates(clock: str | None) -> list[Column]:
    return [F.max(clock).alias("latest")] if clock else []


def _serialize_schema(schema: StructType) -> str:
    return StructType(
        [StructField(f.name, f.dataType) for f in schema.toNullable()]
    ).json()


def _parse_commit_schema(commit: Commit) -> StructType:
    return StructType.fromJson(json.loads(commit.schema))


def _compute_file_metrics(
    added: Sequence[Segment], removed: Sequence[Segment]
) -> dict[str, int]:
    return {
        "numOutputRows": rows_in(added),
        "numOutputBytes": bytes_in(added),
        "numAddedFiles": files_in(added),
        "numRemovedFiles": files_in(removed),
        "numRemovedBytes": bytes_in(removed),
    }
