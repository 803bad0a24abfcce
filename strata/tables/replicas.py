"""Incremental replication of a keyed table to downstream replicas."""

from __future__ import annotations

from strata.operators import change_log
from strata.tables.commits import NO_VERSION, WriteId
from strata.tables.keyed import KeyedTable


def sync_replica(source: KeyedTable, path: str, until: int | None = None) -> KeyedTable:
    """Sync the replica at ``path`` up to source version ``until``, defaulting to the latest.

    The synced version is committed atomically with the rows, so a sync is idempotent and safe to
    interrupt. Only the net change per key since the last synced version is written.
    """
    until = source.version if until is None else until
    source_df = source.read(until)
    replica = KeyedTable(source_df.sparkSession, path, source_df.schema, source.keys)
    write_id = WriteId(f"replica of {source.log.root.uri}", (until,))
    [synced_version] = replica.log.head.positions.get(write_id.writer, [NO_VERSION])
    if synced_version == NO_VERSION:
        if replica.log.row_count():
            raise ValueError(
                f"{path} holds rows that did not come from {source.log.root.path}"
            )
        replica.put(change_log.to_insert_entries(source_df), write_id=write_id)
    elif synced_version < until:
        changes_df = source.net_changes(synced_version, until)
        replica.put(
            change_log.to_log_entries(changes_df, source.keys), write_id=write_id
        )
    return replica
