"""Streaming change data capture (CDC) into SCD Type 1 and Type 2 tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from strata.functions.rows import holds
from strata.operators.scd import ChangeSpec
from strata.streaming.runs import STREAMING_UPDATE, run_foreach_batch
from strata.tables.commits import NO_VERSION, WriteId
from strata.tables.dimensions import ScdType1Table, ScdType2Table
from strata.tables.row_changes import read_unsynced_rows
from strata.tables.versioned import VersionedTable


@dataclass(frozen=True)
class CdcTables:
    events: VersionedTable
    rejected: VersionedTable
    current: ScdType1Table
    history: ScdType2Table


def capture_changes(
    stream_df: DataFrame,
    target_dir: str,
    spec: ChangeSpec,
    scd_types: Collection[int] = (1, 2),
    is_valid: Column | None = None,
    name: str | None = None,
) -> CdcTables:
    """Apply all available change events to the tables under ``target_dir``.

    Every row is appended unchanged to ``events``, then applied to ``current`` (SCD Type 1),
    ``history`` (SCD Type 2) or both. Rows that fail ``is_valid`` are copied to ``rejected`` instead.
    An SCD type enabled later is backfilled from all stored events and maintained from then on. A
    restored table first replays the stored events it is missing.
    With a ``name`` such as ``crm.customers`` the catalog lists ``crm.customers_current`` and so on.
    """

    def get_table_kwargs(table_name: str) -> dict[str, str | None]:
        return {
            "path": f"{target_dir}/{table_name}",
            "name": name and f"{name}_{table_name}",
        }

    spark = stream_df.sparkSession
    sort_cols = [spec.keys[0], spec.sequence_by]
    tables = CdcTables(
        events=VersionedTable(
            spark, schema=stream_df.schema, **get_table_kwargs("events")
        ),
        rejected=VersionedTable(
            spark, schema=stream_df.schema, **get_table_kwargs("rejected")
        ),
        current=ScdType1Table(
            events=stream_df, spec=spec, **get_table_kwargs("current")
        ),
        history=ScdType2Table(
            events=stream_df, spec=spec, **get_table_kwargs("history")
        ),
    )
    dimensions = {1: tables.current, 2: tables.history}
    active_scd_types = {
        *scd_types,
        *(n for n, table in dimensions.items() if table.version != NO_VERSION),
    }

    def filter_valid(events_df: DataFrame) -> DataFrame:
        return events_df if is_valid is None else events_df.filter(is_valid)

    def update_dimension(
        scd_type: int,
        events_df: DataFrame,
        write_id: WriteId,
        event_count: int | None = None,
    ) -> None:
        valid_df = filter_valid(events_df)
        if scd_type == 1:
            tables.current.apply(valid_df, write_id=write_id, event_count=event_count)
        else:
            is_initial_load = tables.history.version == NO_VERSION
            stored_df = (
                tables.events.read()
                if is_initial_load
                else tables.events.read_near(valid_df, *sort_cols)
            )
            tables.history.apply(
                valid_df,
                filter_valid(stored_df),
                write_id=write_id,
                event_count=event_count,
            )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        is_replay = tables.events.has_applied(write_id)
        count_before = tables.events.row_count()
        if 2 in active_scd_types:
            # History repairs look up events by key and sequence, so keep both ranges narrow per file.
            partitioned_df = batch_df.repartitionByRange(*sort_cols)
            events_df = tables.events.append(
                partitioned_df,
                STREAMING_UPDATE,
                write_id=write_id,
                bounded_columns=sort_cols,
            )
        else:
            events_df = tables.events.append(
                batch_df, STREAMING_UPDATE, write_id=write_id
            )
        event_count = (
            batch_df.count() if is_replay else tables.events.row_count() - count_before
        )
        if is_valid is not None:
            rejected_df = events_df.filter(~holds(is_valid))
            tables.rejected.append(rejected_df, STREAMING_UPDATE, write_id=write_id)
        for scd_type in sorted(active_scd_types):
            update_dimension(scd_type, events_df, write_id, event_count)

    for scd_type in sorted(active_scd_types):
        if unsynced := read_unsynced_rows(tables.events, dimensions[scd_type].log):
            update_dimension(scd_type, *unsynced)
    run_foreach_batch(stream_df, f"{target_dir}/checkpoint", process_batch)
    return tables
