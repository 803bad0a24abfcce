"""As-of (point-in-time) join: look up the state of each row's key at the row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import all_of, columns_except
from strata.operators.scans import KeyedScan


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    fact_time: str,
    change_time: str,
    match: Column,
    name: str,
    raw_changes: DataFrame | None = None,
) -> DataFrame:
    """Add to each fact the maximum ``match`` among its key's changes at or before the fact's time.

    ``match`` is usually a struct whose leading fields order the changes. Null keys and timestamps
    never match. Both sides are unioned into one timeline per key and scanned once, so the cost is
    the sum of their sizes, whereas a range join would pair every fact of a key with every change.

    If ``changes`` is expensive to compute, pass its input as ``raw_changes`` for hot key detection.
    """
    # Break timestamp ties with _turn: changes get 0 and sort before facts. Facts get one value per
    # input partition, so that even those with the same key and time can be split across slices.
    fact_events = facts.select(
        *keys,
        F.col(fact_time).alias("_time"),
        (F.spark_partition_id() + 1).alias("_turn"),
        *columns_except(facts, *keys, fact_time),
    )

    def build_timeline(df: DataFrame, *extra_columns: Column) -> DataFrame:
        valid_changes = df.filter(
            all_of(F.col(column).isNotNull() for column in (*keys, change_time))
        )
        change_events = valid_changes.select(
            *keys,
            F.col(change_time).alias("_time"),
            F.lit(0).alias("_turn"),
            *extra_columns,
        )
        return fact_events.unionByName(change_events, allowMissingColumns=True)

    profiling_df = build_timeline(changes if raw_changes is None else raw_changes)
    scan = KeyedScan.fit(profiling_df, keys, ["_time", "_turn"])
    return (
        scan.running_max(
            build_timeline(changes, match.alias("_match")), name, F.col("_match")
        )
        .filter(F.col("_turn") > 0)
        .withColumnRenamed("_time", fact_time)
        .select(*facts.columns, name)
    )
