"""Single-pass approximate aggregations that shuffle small sketches instead of raw values.

Per-task sketches are merged in two stages, so no single task has to read them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strata.functions.rows import sum_or_zero

_MERGE_BUCKETS = 256

# Gives a standard error of 0.8% on distinct counts.
_DISTINCT_PRECISION_BITS = 14
# Keeps the count error below 0.05% of the total row count.
_TRACKED_KEYS = 10_000
# Keeps the rank error below 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8_000


def group_by_salted(df: DataFrame, *by: str | Column) -> GroupedData:
    """Group on ``by`` plus a partition ID salt; a second aggregation must merge the partials."""
    salt = F.spark_partition_id() % _MERGE_BUCKETS
    return df.withColumn("_lane", salt).groupBy(*by, "_lane")


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_PRECISION_BITS
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Merge a column of HyperLogLog sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``null_rows`` and estimated ``distinct_values``."""
    columns = df.columns
    partials = group_by_salted(df).agg(
        *[F.count_if(F.col(name).isNull()).alias(f"nulls_{name}") for name in columns],
        *[distinct_sketch(F.col(name)).alias(f"sketch_{name}") for name in columns],
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero(f"nulls_{name}").alias("null_rows"),
            distinct_estimate(f"sketch_{name}").alias("distinct_values"),
        )
        for name in columns
    ]
    return partials.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def find_heavy_hitters(
    df: DataFrame, key: str, min_share: float, by: Sequence[str]
) -> DataFrame:
    """Return each group's keys, including null, with ``estimated_rows >= min_share * total_rows``."""
    max_tracked = F.lit(_TRACKED_KEYS)
    partials = group_by_salted(df.select(*by, key), *by).agg(
        F.count("*").alias("total_rows"),
        F.call_function("approx_top_k_accumulate", F.col(key), max_tracked).alias(
            "sketch"
        ),
    )
    merged = partials.groupBy(*by).agg(
        F.sum("total_rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    return merged.select(
        *by, F.inline(top_k).alias(key, "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def quantiles(
    df: DataFrame, value_col: str, ranks: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return a numeric column's ``count``, ``max`` and approximate ``quantiles`` array per group.

    Nulls are ignored. Each quantile is an input value, with no precision loss for 64-bit integers.
    """
    sql_type = (
        "bigint"
        if isinstance(df.schema[value_col].dataType, IntegralType)
        else "double"
    )
    sketch_size = F.lit(_QUANTILE_SKETCH_SIZE)
    non_null_df = df.filter(F.col(value_col).isNotNull()).select(*by, value_col)
    partials = group_by_salted(non_null_df, *by).agg(
        F.count("*").alias("count"),
        F.max(value_col).alias("max"),
        F.call_function(
            f"kll_sketch_agg_{sql_type}", F.col(value_col).cast(sql_type), sketch_size
        ).alias("sketch"),
    )
    merged = F.call_function(f"kll_merge_agg_{sql_type}", F.col("sketch"), sketch_size)
    estimates = F.call_function(
        f"kll_sketch_get_quantile_{sql_type}", merged, F.lit(list(ranks))
    )
    return partials.groupBy(*by).agg(
        F.sum("count").alias("count"),
        F.max("max").alias("max"),
        estimates.alias("quantiles"),
    )
