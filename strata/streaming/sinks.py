"""Idempotent streaming sinks for versioned tables. Replaying a batch has no effect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from strata.operators.joins import null_safe_join, prefilter_by_batch_keys
from strata.operators.merge import MergeRule
from strata.operators.winners import get_min_row_per_key
from strata.sources.backlog import CatchUpPolicy, BacklogStep
from strata.sources.deliveries import BATCH_NUM
from strata.streaming.runs import (
    STREAMING_UPDATE,
    run_foreach_batch,
    run_foreach_batch_with_deliveries,
)
from strata.tables.commits import WriteId
from strata.tables.keyed import KeyedTable
from strata.tables.versioned import VersionedTable


def append_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    clock: str | None = None,
    pace: CatchUpPolicy = CatchUpPolicy(),
) -> None:
    """Append one version per source batch, or per micro-batch if the table has no ``batch_num``."""

    def append_micro_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        table.append(batch_df, STREAMING_UPDATE, write_id=write_id, clock=clock)

    def append_source_batches(batch_df: DataFrame, write_id: WriteId) -> None:
        def process_step(step: BacklogStep) -> None:
            table.append_deliveries(
                step.rows, STREAMING_UPDATE, write_id=write_id, clock=clock
            )

        pace.work_off(table.pending_deliveries(batch_df, write_id), process_step, table)

    if BATCH_NUM in table.schema.names:
        run_foreach_batch_with_deliveries(stream_df, checkpoint, append_source_batches)
    else:
        run_foreach_batch(stream_df, checkpoint, append_micro_batch)


def merge_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    rule: MergeRule,
    order_by: Sequence[str],
    clock: str | None = None,
    pace: CatchUpPolicy = CatchUpPolicy(),
) -> None:
    """Merge each source batch of a stream into a keyed table as one version, in ascending order."""

    def merge_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        table.merge_deliveries(
            batch_df, rule, order_by, write_id=write_id, clock=clock, pace=pace
        )

    run_foreach_batch_with_deliveries(stream_df, checkpoint, merge_batch)


def route_stream(
    stream_df: DataFrame,
    route: Column,
    tables: Mapping[str, VersionedTable],
    checkpoint: str,
) -> None:
    """Append each row to the table named by its ``route`` value.

    Each table tracks its committed batches, so if a run stops between two writes, the next run
    completes the remaining ones.
    """

    def route_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        for name, table in tables.items():
            table.append(
                batch_df.filter(route == name), STREAMING_UPDATE, write_id=write_id
            )

    run_foreach_batch(stream_df, checkpoint, route_batch)


def append_deduplicated(
    stream_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    pace: CatchUpPolicy = CatchUpPolicy(),
) -> None:
    """Append the first row for each key and drop duplicates, however late they arrive.

    Rows are deduplicated against the keys already in the table. Streaming state would either grow
    unbounded or expire keys and miss late duplicates. Rows are written in key order, so if the
    table tracks min/max statistics for the first key, files outside a batch's range are skipped.
    """

    def append_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        def process_step(step: BacklogStep) -> None:
            deduplicated_df = get_min_row_per_key(step.rows, keys, order_by).select(
                *table.schema.names
            )
            if stored_count := table.row_count():
                stored_keys_df = table.read_near(step.rows, keys[0]).select(*keys)
                candidate_keys_df = prefilter_by_batch_keys(
                    stored_keys_df, stored_count, step.rows, step.input_rows, keys
                )
                deduplicated_df = null_safe_join(
                    deduplicated_df, candidate_keys_df, keys, "left_anti"
                )
            step_write_id = write_id.then(step.last_delivery)
            table.append(
                deduplicated_df.orderBy(*keys), STREAMING_UPDATE, write_id=step_write_id
            )

        pace.work_off(table.pending_deliveries(batch_df, write_id), process_step, table)

    run_foreach_batch_with_deliveries(stream_df, checkpoint, append_batch)
