"""Slowly changing dimension (SCD) tables built from change events that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import change_log, scd
from strata.operators.scd import (
    DELETED,
    END_AT,
    PRECEDENCE,
    SEQUENCE,
    START_AT,
    ChangeSpec,
)
from strata.sources.deliveries import BATCH_NUM
from strata.tables.commits import NO_VERSION, WriteId
from strata.tables.keyed import KeyedTable
from strata.workspace import materialized


class ScdType1Table(KeyedTable):
    """SCD Type 1 table with the latest values per key. ``events`` is used only for its schema."""

    def __init__(
        self, path: str, events: DataFrame, spec: ChangeSpec, **properties
    ) -> None:
        template_df = spec.changes(events).drop(DELETED)
        super().__init__(
            events.sparkSession, path, template_df.schema, spec.keys, **properties
        )
        self.spec = spec

    def apply(
        self,
        events: DataFrame,
        *,
        write_id: WriteId | None = None,
        event_count: int | None = None,
        stored_wins_ties: bool = False,
    ) -> None:
        """Apply change events as a single table version."""
        rule = scd.scd1_merge_rule(self.spec.values(events), stored_wins_ties)
        changes_df = self.spec.changes(events)
        self.merge(
            changes_df, rule, PRECEDENCE, write_id=write_id, source_rows=event_count
        )

    def apply_deliveries(
        self, events: DataFrame, *, write_id: WriteId | None = None
    ) -> None:
        """Apply each batch of change events as a separate table version."""
        rule = scd.scd1_merge_rule(self.spec.values(events))
        changes_df = self.spec.changes(events, F.col(BATCH_NUM))
        self.merge_deliveries(changes_df, rule, PRECEDENCE, write_id=write_id)


class ScdType2Table(KeyedTable):
    """SCD Type 2 table with the full history per key. ``events`` is used only for its schema."""

    def __init__(
        self, path: str, events: DataFrame, spec: ChangeSpec, **properties
    ) -> None:
        keys = [*spec.keys, START_AT]
        validity_columns = {START_AT: F.col(SEQUENCE), END_AT: F.col(SEQUENCE)}
        template_df = (
            spec.changes(events).withColumns(validity_columns).drop(*PRECEDENCE)
        )
        super().__init__(
            events.sparkSession, path, template_df.schema, keys, **properties
        )
        self.spec = spec

    def apply(
        self,
        events: DataFrame,
        all_events: DataFrame,
        *,
        write_id: WriteId | None = None,
        event_count: int | None = None,
    ) -> None:
        """Write only the rows that new events insert, close, split or delete, as a single version.

        ``all_events`` is the full event history, including the new events. It is needed because a
        late-arriving event can turn an earlier no-op event into a change. Once the table exists,
        it only needs the events for the affected keys, from each key's lowest new sequence onward.
        """
        if self.log.has_applied(write_id):
            return
        if self.version == NO_VERSION:
            self.put(
                change_log.to_insert_entries(scd.history(all_events, self.spec)),
                write_id=write_id,
            )
            return

        spec = self.spec
        event_count = events.count() if event_count is None else event_count
        target_df = self.read_near(events, event_count, spec.keys)
        all_changes_df = spec.changes(all_events)
        scope_df = scd.get_repair_scope(
            target_df, all_changes_df, spec.changes(events), event_count, spec
        )
        with materialized(scope_df, "history-repair") as materialized_df:
            repairs_df = scd.compute_history_repairs(materialized_df, spec)
            self.put(
                change_log.to_log_entries(repairs_df, self.keys), write_id=write_id
            )
