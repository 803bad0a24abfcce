"""Deduplication to one row per key.

Rows are selected with an aggregate rather than a window, so partial aggregation runs before the
shuffle and a hot key contributes only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import columns_except


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's maximum row by ``order_by``, plus aggregates over all of the key's rows.

    Nulls rank lowest. The remaining columns break ties, so the result is deterministic.
    """
    return _deduplicate_by_key(F.max, df, keys, order_by, aggregates)


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's minimum row, using the same ordering as :func:`get_max_row_per_key`."""
    return _deduplicate_by_key(F.min, df, keys, order_by, ())


def sortable_row_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack all non-key columns into a struct that sorts by ``order_by`` first."""
    return F.struct(*order_by, *columns_except(df, *keys, *order_by))


def _deduplicate_by_key(
    agg_fn: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    selected_row = agg_fn(sortable_row_struct(df, keys, order_by)).alias("_winner")
    grouped = df.groupBy(*keys).agg(selected_row, *aggregates)
    agg_cols = columns_except(grouped, *keys, "_winner")
    return grouped.select(*keys, "_winner.*", *agg_cols).select(*df.columns, *agg_cols)
