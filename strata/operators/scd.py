"""Slowly changing dimensions: from change events to current rows (type 1) or history (type 2).

Events are ordered by their sequence, never by arrival. Of events with the same key and sequence one
counts: a delete first, then the greatest values. Every event but a delete sets all values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rows import holds, other_columns
from strata.operators.change_log import ACTION, DELETE, UPSERT, VERSION
from strata.operators.joins import broadcast_if_small, join_on
from strata.operators.merge import (
    Clause,
    MergeRule,
    delete_matched,
    delete_unmatched,
    insert_unmatched,
    update_matched,
)
from strata.operators.scans import KeyedScan
from strata.operators.winners import greatest_per_key, ranked_row

SEQUENCE = "_sequence"
DELETED = "_deleted"
PRECEDENCE = (SEQUENCE, DELETED)

START_AT = "__START_AT"
END_AT = "__END_AT"


@dataclass(frozen=True)
class ChangeSpec:
    """How to read a feed of change events.

    ``delete_when`` is a SQL condition. The values of an event are all its columns but the keys and
    ``except_columns``. History gets a new version when one of the ``tracked`` values changes; by
    default all are tracked.
    """

    keys: Sequence[str]
    sequence_by: str
    delete_when: str = "false"
    except_columns: Sequence[str] = ()
    tracked: Sequence[str] | None = None

    def changes(self, events: DataFrame, *extra: Column) -> DataFrame:
        """The events as keys, values, ``_sequence``, ``_deleted`` and any extra columns."""
        unordered = F.raise_error(f"a change event has no {self.sequence_by}")
        return events.select(
            *self.keys,
            *self.values(events),
            F.coalesce(self.sequence_by, unordered).alias(SEQUENCE),
            holds(F.expr(self.delete_when)).alias(DELETED),
            *extra,
        )

    def values(self, rows: DataFrame) -> list[str]:
        bookkeeping = (*PRECEDENCE, START_AT, END_AT)
        return other_columns(rows, *self.keys, *self.except_columns, *bookkeeping)

    def scan(self, changes: DataFrame, row_count: int | None = None) -> KeyedScan:
        return KeyedScan.fit(changes, self.keys, [SEQUENCE], row_count)


def counted(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The one change that counts for each key and sequence."""
    return greatest_per_key(changes, [*spec.keys, SEQUENCE], [DELETED])


def latest(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The change in force for each key, which may be a delete."""
    return greatest_per_key(changes, spec.keys, PRECEDENCE)


def current_rows(events: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 1: the latest values of every key that is not deleted."""
    return latest(spec.changes(events), spec).filter(~F.col(DELETED)).drop(*PRECEDENCE)


def deleted_keys(events: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The keys whose change in force is a delete, found without reading any values."""
    last_delete = F.max(F.when(F.col(DELETED), F.col(SEQUENCE)))
    per_key = spec.changes(events).groupBy(*spec.keys)
    return (
        per_key.agg((last_delete == F.max(SEQUENCE)).alias(DELETED))
        .filter(DELETED)
        .drop(DELETED)
    )


def current_rows_log(events: DataFrame, spec: ChangeSpec, version: Column) -> DataFrame:
    """The keyed change log of a type 1 table that gets each event in the given version."""
    changes = spec.changes(events, version.cast("bigint").alias(VERSION))
    so_far = Window.partitionBy(*spec.keys).orderBy(VERSION)
    ranked = ranked_row(changes, [*spec.keys, VERSION], PRECEDENCE)
    return (
        changes.groupBy(*spec.keys, VERSION)
        .agg(F.max(ranked).alias("_winner"))
        .withColumn("_winner", F.max("_winner").over(so_far))
        .select(*spec.keys, VERSION, "_winner.*")
        .withColumn(ACTION, F.when(F.col(DELETED), DELETE).otherwise(UPSERT))
        .drop(*PRECEDENCE)
    )


def current_rows_changed(
    events: DataFrame, spec: ChangeSpec, is_earlier: Column
) -> DataFrame:
    """The keys whose type 1 row differs between the earlier events (``old``) and all (``new``)."""
    changes = spec.changes(events, is_earlier.alias("_earlier"))
    values = spec.values(events)
    ranked = F.struct(*PRECEDENCE, *values)

    def row_of(winner: Column) -> Column:
        return F.when(
            ~winner[DELETED], F.struct(*[winner[name].alias(name) for name in values])
        )

    return (
        changes.groupBy(*spec.keys)
        .agg(
            F.max(F.when(F.col("_earlier"), ranked)).alias("old"),
            F.max(ranked).alias("new"),
        )
        .withColumns({side: row_of(F.col(side)) for side in ("old", "new")})
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def history(events: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 2: one row per version, in force from ``__START_AT`` until before ``__END_AT``."""
    return versions(spec.changes(events), spec)


def versions(
    changes: DataFrame, spec: ChangeSpec, row_count: int | None = None
) -> DataFrame:
    """The history of changes: those that alter nothing are skipped, and a delete only closes."""
    scan = spec.scan(changes, row_count)
    values = spec.values(changes)
    state = F.when(~F.col(DELETED), F.struct(*(spec.tracked or values)))
    in_order = scan.previous(
        scan.break_ties(changes, [DELETED]), "_state_before", state
    )
    turning_points = in_order.filter(~state.eqNullSafe(F.col("_state_before")))
    return (
        scan.following(turning_points, END_AT, F.col(SEQUENCE))
        .filter(~F.col(DELETED))
        .select(*spec.keys, *values, F.col(SEQUENCE).alias(START_AT), END_AT)
    )


def is_current() -> Column:
    return F.col(END_AT).isNull()


def in_force_at(sequence: Column) -> Column:
    """Whether a version was its key's version at a sequence."""
    return (F.col(START_AT) <= sequence) & (is_current() | (F.col(END_AT) > sequence))


def newer_change_wins(
    values: Sequence[str], stored_wins_ties: bool = False
) -> MergeRule:
    """The merge rule of a type 1 table, whose stored rows keep their ``_sequence``.

    A delete leaves a tombstone with its sequence, so that an older event cannot revive the key.
    At equal sequences the usual precedence decides, so that arrival order plays no role, unless
    ``stored_wins_ties``.
    """

    def rule(stored: Column, incoming: Column) -> list[Clause]:
        def values_of(side: Column) -> Column:
            return F.struct(*[side[name].alias(name) for name in values])

        newer = stored[SEQUENCE].isNull() | (incoming[SEQUENCE] > stored[SEQUENCE])
        tied = (
            F.lit(False) if stored_wins_ties else incoming[SEQUENCE] == stored[SEQUENCE]
        )
        greater = values_of(incoming) > values_of(stored)
        deletes = incoming[DELETED]
        tombstone = {SEQUENCE: incoming[SEQUENCE]}
        row = {name: incoming[name] for name in (*values, SEQUENCE)}
        return [
            delete_matched(tombstone, when=deletes & (newer | tied)),
            delete_unmatched(tombstone, when=deletes & newer),
            update_matched(row, when=newer | (tied & greater)),
            insert_unmatched(row, when=newer),
        ]

    return rule


def repair_scope(
    stored: DataFrame,
    all_changes: DataFrame,
    batch: DataFrame,
    batch_rows: int,
    spec: ChangeSpec,
) -> DataFrame:
    """The stored versions that a batch of changes can affect, and the changes that rebuild them.

    For each key of the batch, history before its lowest new sequence (``_from``) stands, so a long
    history is not gone through again.
    """
    earliest = batch.groupBy(*spec.keys).agg(F.min(SEQUENCE).alias("_from"))
    earliest = broadcast_if_small(earliest, batch_rows)
    start = F.col("_from")
    affected = join_on(stored, earliest, spec.keys).filter(
        is_current() | (F.col(END_AT) >= start)
    )
    later = join_on(all_changes, earliest, spec.keys).filter(F.col(SEQUENCE) >= start)
    return affected.unionByName(later, allowMissingColumns=True)


def repairs(scope: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The :func:`differences` between the stored and the rebuilt versions of a repair scope.

    The version that runs into the repaired stretch stands in for all changes before it.
    """
    stored = scope.filter(F.col(SEQUENCE).isNull())
    replayed = scope.filter(
        F.col(SEQUENCE).isNotNull() | (F.col(START_AT) < F.col("_from"))
    ).select(
        *spec.keys,
        *spec.values(scope.drop("_from")),
        F.coalesce(SEQUENCE, START_AT).alias(SEQUENCE),
        holds(F.col(DELETED)).alias(DELETED),
    )
    return differences(stored, versions(replayed, spec), [*spec.keys, START_AT])


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose rows differ between two tables, with structs ``old`` and ``new`` or nulls."""
    row = F.struct(*other_columns(new, *keys))
    return (
        old.select(*keys, row.alias("old"))
        .unionByName(new.select(*keys, row.alias("new")), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")])
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )
