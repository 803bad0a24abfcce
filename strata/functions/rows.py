"""Helpers for predicates, aggregates and row-level operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def union_labelled(
    label_column: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, adding a leading column that identifies each row's source."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def all_of(conditions: Iterable[Column]) -> Column:
    combined = F.lit(True)
    for condition in conditions:
        combined &= condition
    return combined


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up a key in a small map of literals, returning null if it is missing."""
    return F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])[
        key
    ]


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def salt(df: DataFrame) -> Column:
    """Return a salt that spreads rows with the same key, even exact duplicates, across tasks.

    The salt depends on the row's content and partition ID but not on row order, so a retried task
    sends every row to the same output partition.
    """
    hashable_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_columns)
