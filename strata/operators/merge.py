"""MERGE as a transformation that derives new change-log entries from stored entries and a source.

A rule is a function that takes the ``stored`` and ``incoming`` rows as structs and returns clauses.
The first matching clause is applied, and a key that matches no clause is left unchanged::

    def upsert_latest(stored, incoming):
        return [
            update_matched({"value": incoming["value"]}, when=incoming["at"] > stored["at"]),
            insert_unmatched({"value": incoming["value"], "at": incoming["at"]}),
        ]

The two sides are unioned and aggregated instead of joined. This finds the stored row, deduplicates
the source by key and matches the two in a single shuffle that is unaffected by key skew. Null keys
match each other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import columns_except
from strata.operators.change_log import (
    ACTION,
    DELETE,
    IGNORE,
    INSERT,
    UPDATE,
    VERSION,
    is_live,
)
from strata.operators.winners import sortable_row_struct

Assignments = Mapping[str, Column]


@dataclass(frozen=True)
class MergeClause:
    action: str
    matched: bool
    values: Assignments
    condition: Column | None


MergeRule = Callable[[Column, Column], Sequence[MergeClause]]


def update_matched(values: Assignments, when: Column | None = None) -> MergeClause:
    """Update the given columns of a matched row, leaving the others unchanged."""
    return MergeClause(UPDATE, True, values, when)


def insert_unmatched(values: Assignments, when: Column | None = None) -> MergeClause:
    """Insert a row for an unmatched key; unspecified columns are null."""
    return MergeClause(INSERT, False, values, when)


def delete_matched(
    tombstone: Assignments | None = None, when: Column | None = None
) -> MergeClause:
    """Delete a matched row. Later merges see the ``tombstone`` values in ``stored``."""
    return MergeClause(DELETE, True, tombstone or {}, when)


def delete_unmatched(tombstone: Assignments, when: Column | None = None) -> MergeClause:
    """Write a tombstone for a key that is already absent."""
    return MergeClause(IGNORE, False, tombstone, when)


def additive_merge_rule(*measures: str) -> MergeRule:
    """Return a rule that adds incoming partial sums and counts to the stored totals."""

    def rule(stored: Column, incoming: Column) -> list[MergeClause]:
        totals = {
            name: F.coalesce(
                stored[name] + incoming[name], stored[name], incoming[name]
            )
            for name in measures
        }
        return [update_matched(totals), insert_unmatched(totals)]

    return rule


def merge(
    log: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    rule: MergeRule,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the new log entries from merging ``source``, tagged with its single ``_version``.

    Source rows are deduplicated by keeping the row with the highest ``order_by`` for each key.
    Without ``order_by``, duplicate keys are ambiguous and fail the job.
    """
    apply_rule = _compile_merge_rule(log, keys, rule)
    return (
        _pair_stored_and_incoming(log, source, keys, order_by, group_by=keys)
        .filter(F.col("_incoming").isNotNull())
        .select(
            *keys, F.inline(F.array(apply_rule(F.col("_stored"), F.col("_incoming"))))
        )
        .filter(F.col(ACTION).isNotNull())
        .select(*log.columns)
    )


def merge_by_version(
    log: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    rule: MergeRule,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the new log entries from merging each source ``_version`` in ascending order.

    This processes a backlog with a single read of the log, collecting one row per key and version.
    """
    apply_rule = _compile_merge_rule(log, keys, rule)

    def append_entry(acc: Column, incoming: Column) -> Column:
        entry = apply_rule(F.element_at(acc, -1), incoming)
        return F.concat(acc, F.array_compact(F.array(entry)))

    per_version_df = _pair_stored_and_incoming(
        log, source, keys, order_by, group_by=[*keys, F.col("_incoming")[VERSION]]
    )
    entries = F.aggregate(F.sort_array("_turns"), F.array("_stored"), append_entry)
    return (
        per_version_df.groupBy(*keys)
        .agg(
            F.first("_stored", ignorenulls=True).alias("_stored"),
            F.collect_list("_incoming").alias("_turns"),
        )
        .select(*keys, F.inline(F.slice(entries, 2, F.size("_turns"))))
        .select(*log.columns)
    )


def _pair_stored_and_incoming(
    log: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    group_by: Sequence[str | Column],
) -> DataFrame:
    """Return each group's latest ``_stored`` entry and deduplicated ``_incoming`` row, or nulls."""
    stored_df = log.select(
        *keys, F.struct(*columns_except(log, *keys)).alias("_stored")
    )
    sortable_row = sortable_row_struct(source, keys, [VERSION, *order_by]).alias(
        "_incoming"
    )
    latest_incoming = F.max("_incoming")
    if not order_by:
        duplicate_key_error = F.raise_error(
            "several source rows have the same key; give the merge an order"
        )
        latest_incoming = F.when(
            F.count("_incoming") > 1, duplicate_key_error
        ).otherwise(latest_incoming)
    latest_stored = F.max_by("_stored", F.col("_stored")[VERSION])
    return (
        stored_df.unionByName(
            source.select(*keys, sortable_row), allowMissingColumns=True
        )
        .groupBy(*group_by)
        .agg(latest_stored.alias("_stored"), latest_incoming.alias("_incoming"))
    )


def _compile_merge_rule(
    log: DataFrame, keys: Sequence[str], rule: MergeRule
) -> Callable[[Column, Column], Column]:
    """Compile a rule into a function returning a key's next entry, or null if no clause matches."""
    column_types = {
        field.name: field.dataType for field in log.schema if field.name not in keys
    }

    def build_entry(clause: MergeClause, stored: Column, incoming: Column) -> Column:
        if unknown_columns := clause.values.keys() - column_types.keys():
            raise ValueError(f"a merge cannot set {sorted(unknown_columns)}")
        values = {
            name: stored[name] if clause.action == UPDATE else F.lit(None)
            for name in column_types
        }
        values |= {
            **clause.values,
            ACTION: F.lit(clause.action),
            VERSION: incoming[VERSION],
        }
        return F.struct(
            *[
                value.cast(column_types[name]).alias(name)
                for name, value in values.items()
            ]
        )

    def apply_rule(stored: Column, incoming: Column) -> Column:
        next_entry = F.lit(None)
        for clause in reversed(rule(stored, incoming)):
            condition = is_live(stored[ACTION]) == clause.matched
            if clause.condition is not None:
                condition &= clause.condition
            next_entry = F.when(
                condition, build_entry(clause, stored, incoming)
            ).otherwise(next_entry)
        return next_entry

    return apply_rule
