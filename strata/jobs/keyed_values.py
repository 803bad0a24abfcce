"""Upsert job that merges incoming values into a table with one value per id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from strata.operators.merge import MergeClause, insert_unmatched, update_matched
from strata.sources.backlog import CatchUpPolicy
from strata.sources.feeds import KEYED_TARGET, KEYED_UPDATES
from strata.sources.landing import stream_rows
from strata.sources.literals import create_literal_df
from strata.streaming.sinks import merge_stream
from strata.tables import cleanup
from strata.tables.commits import WriteId
from strata.tables.keyed import COMMIT_TIME, KeyedTable

# Commit timestamps come from the time the updates were sent, so replaying the same updates
# produces the same table.
SEQUENCE_COLUMN = "sent_at"
DEDUP_ORDER_COLUMNS = (SEQUENCE_COLUMN, "value")


def run_upserts(
    spark: SparkSession,
    source: str,
    target: str,
    name: str | None = None,
    pace: CatchUpPolicy = CatchUpPolicy(),
    initial: DataFrame | None = None,
) -> KeyedTable:
    """Merge each delivery available in ``source`` as one commit, then stop."""
    table = get_or_create_values_table(spark, target, initial, name)
    updates = stream_rows(spark, source, KEYED_UPDATES.schema)
    merge_stream(
        updates,
        table,
        f"{target}/checkpoint",
        set_value,
        DEDUP_ORDER_COLUMNS,
        SEQUENCE_COLUMN,
        pace,
    )
    return table


def compact_and_vacuum(table: KeyedTable) -> int:
    """Compact and vacuum the table, retaining a week of time travel. Return the deleted file count.

    Retention is measured from the last merge time, so catching up on old deliveries expires the
    same versions as merging them on time would have.
    """
    last_merge_time = table.merge_time
    table.compact(last_merge_time)
    table.prune(cleanup.DEFAULT_RETENTION, last_merge_time)
    cleanup.vacuum(table.log, now=last_merge_time)
    return table.log.head.operation_metrics["numClearedFiles"]


def backfill(initial: DataFrame, updates: DataFrame, target: str) -> KeyedTable:
    """Upsert stored updates in batch mode, skipping deliveries merged by an earlier call."""
    table = get_or_create_values_table(initial.sparkSession, target, initial)
    table.merge_deliveries(
        updates,
        set_value,
        DEDUP_ORDER_COLUMNS,
        write_id=WriteId("updates"),
        clock=SEQUENCE_COLUMN,
    )
    return table


def get_or_create_values_table(
    spark: SparkSession,
    target: str,
    initial: DataFrame | None = None,
    name: str | None = None,
) -> KeyedTable:
    """Open the table. If missing, create it empty or with ``initial`` rows that predate all updates."""
    table = KeyedTable(
        spark, f"{target}/values", KEYED_TARGET.schema, ["id"], name=name
    )
    initial_df = (
        create_literal_df(spark, [], KEYED_TARGET.schema)
        if initial is None
        else initial
    )
    table.create_if_missing(initial_df, committed_at=datetime.min)
    return table


def set_value(stored: Column, incoming: Column) -> list[MergeClause]:
    """Build the upsert merge clauses.

    The latest delivery wins regardless of when it was sent, and updates preserve ``ingested_at``.
    """
    assignments = {"value": incoming["value"], "updated_at": incoming[COMMIT_TIME]}
    return [
        update_matched(assignments),
        insert_unmatched({**assignments, "ingested_at": incoming[COMMIT_TIME]}),
    ]
