"""Join helpers that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from strata.functions.rows import all_of
from strata.session import get_max_broadcast_bytes

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DatetimeType)
_BYTES_PER_VALUE = 16

# Prefiltering costs an extra pass over the batch, so the table must be this many times larger.
_MIN_TABLE_TO_BROADCAST_RATIO = 4


def can_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows fit the broadcast limit; false for variable-width types."""
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema
    )
    estimated_bytes = row_count * len(df.columns) * _BYTES_PER_VALUE
    return is_fixed_width and estimated_bytes <= get_max_broadcast_bytes(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is guaranteed to fit; otherwise leave it to be shuffled."""
    return F.broadcast(df) if can_broadcast(df, row_count) else df


def should_broadcast(df: DataFrame, row_count: int, table_row_count: int) -> bool:
    """Return whether ``df`` can be broadcast and the table is large enough to justify it."""
    return (
        table_row_count > _MIN_TABLE_TO_BROADCAST_RATIO * row_count
        and can_broadcast(df, row_count)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys.

    Spark gives such a join its own shuffle on both sides and shares no partitioning with adjacent
    operators, so adaptive query execution (AQE) can always split a skewed partition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), join_condition, how)
    return joined_df.drop(*right_keys.values())


def prefilter_by_batch_keys(
    stored_df: DataFrame,
    stored_row_count: int,
    batch_df: DataFrame,
    batch_row_count: int,
    keys: Sequence[str],
) -> DataFrame:
    """Return a superset of the stored rows whose key occurs in the batch, without shuffling them.

    If the batch has few keys, their hashes are broadcast in a semi join so that only candidate rows
    reach the exact match. If it has many keys, all stored rows are returned.
    """
    cast_keys = [F.col(key).try_cast(stored_df.schema[key].dataType) for key in keys]
    key_hashes = batch_df.select(F.xxhash64(*cast_keys).alias("_key_hash"))
    if can_broadcast(key_hashes, 1) and not can_broadcast(key_hashes, batch_row_count):
        key_hashes = key_hashes.distinct()
        batch_row_count = key_hashes.count()
    if not should_broadcast(key_hashes, batch_row_count, stored_row_count):
        return stored_df
    return stored_df.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_key_hash"), "left_semi"
    )
