"""File layouts that enable data skipping: range clustering, Z-ordering and partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import salt
from strata.operators.cut_points import CutPoints
from strata.operators.joins import null_safe_join
from strata.session import get_shuffle_partitions
from strata.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Split even small tables into this many files, since a single file allows no data skipping.
MIN_CLUSTERED_FILES = 16

# Clustered files are stored in at most this many ranges, each independently replaceable.
RANGE_ID = "_range"
_MAX_RANGES = 1024

Z_KEY = "z_key"
_BUCKET_BITS = 8
_NUM_BUCKETS = 1 << _BUCKET_BITS


def estimate_file_count(
    size_bytes: int, min_files: int = 1, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Return the number of target-size files needed for ``size_bytes``, at least ``min_files``."""
    return max(min_files, math.ceil(size_bytes / target_bytes))


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], num_files: int
) -> DataFrame:
    """Range-partition and sort rows into ``num_files`` balanced partitions, salting hot values.

    The added ``_range`` column identifies groups of adjacent partitions that are stored together.
    """
    files_per_range = math.ceil(num_files / _MAX_RANGES)
    return (
        df.withColumn("_salt", salt(df))
        .repartitionByRange(num_files, *columns, "_salt")
        .drop("_salt")
        .withColumn(RANGE_ID, F.floor(F.spark_partition_id() / files_per_range))
        .sortWithinPartitions(RANGE_ID, *columns)
    )


@dataclass(frozen=True)
class ZOrderCurve:
    """A Z-order curve that colocates rows with similar values across several columns.

    Each column is first mapped to 256 quantile buckets of roughly equal row count. This puts string
    and numeric columns on the same scale, whether their distributions are uniform or skewed.
    """

    columns: Sequence[str]
    cuts: Sequence[CutPoints]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], row_count: int | None = None
    ) -> ZOrderCurve:
        if not 0 < len(columns) * _BUCKET_BITS < 64:
            raise ValueError(f"cannot Z-order by {len(columns)} columns")
        total_rows = df.count() if row_count is None else row_count
        return cls(
            columns,
            CutPoints.quantiles(df, total_rows, [[c] for c in columns], _NUM_BUCKETS),
        )

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_bucket`` for each column, and ``z_key``, which interleaves their bits."""
        for column, cut_points in zip(self.columns, self.cuts):
            df = _with_bucket(df, column, cut_points)
        spread_lookup = _array_literal(
            _spread_bits(bucket, len(self.columns)) for bucket in range(_NUM_BUCKETS)
        )
        shifted_bits = [
            F.shiftleft(
                F.get(spread_lookup, f"{column}_bucket").cast("bigint"), bit_offset
            )
            for bit_offset, column in enumerate(reversed(self.columns))
        ]
        return df.withColumn(Z_KEY, sum(shifted_bits))

    def arrange(self, df: DataFrame, num_files: int) -> DataFrame:
        """Sort rows in Z-order across ``num_files`` balanced partitions."""
        keyed_df = self.with_position(df).select(*df.columns, Z_KEY)
        return cluster_by_range(keyed_df, [Z_KEY, *self.columns], num_files).drop(Z_KEY)


def _with_bucket(df: DataFrame, column: str, cut_points: CutPoints) -> DataFrame:
    """Add a column's bucket index: 0 for null, and the middle bucket for a value spanning several.

    Otherwise sampling noise would determine the leading bits of a low-cardinality column.
    """
    # The list alternates between the bucket for values below a cut point and the point's own.
    points, buckets, offset = [], [], 0
    for point, group in groupby(cut_points.points):
        run_length = len(list(group))
        if point:
            points.append(point)
            buckets += [offset, offset + run_length // 2]
        offset += run_length
    distinct_points = CutPoints(points, cut_points.schema)
    value = F.col(column)
    is_cut_point = (
        F.get(distinct_points.as_array()[column], "_rank").eqNullSafe(value).cast("int")
    )
    bucket = F.get(
        _array_literal([*buckets, offset]), 2 * F.col("_rank") + is_cut_point
    )
    return (
        distinct_points.with_range(df, "_rank", [value])
        .withColumn(f"{column}_bucket", F.nvl2(value, bucket, F.lit(0)))
        .drop("_rank")
    )


def _spread_bits(bucket: int, stride: int) -> int:
    return sum((bucket >> bit & 1) << (bit * stride) for bit in range(_BUCKET_BITS))


def _array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def write_partitioned(
    df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str], size_bytes: int
) -> None:
    """Write a new Parquet table partitioned by one column and sorted within each partition.

    ``size_bytes`` is the total size of the data. Each partition is written as one file unless its
    share exceeds the target file size, in which case several tasks write one range each. The list
    of oversized partitions is materialized first, so that the planner can check its size and use a
    broadcast join.
    """
    num_files = estimate_file_count(size_bytes)
    num_tasks = max(num_files, get_shuffle_partitions(df.sparkSession))
    if num_files == 1:
        repartitioned_df = df.repartition(num_tasks, partition_by)
    else:
        rows_per_file = df.count() * TARGET_FILE_BYTES / size_bytes
        size_flags = df.groupBy(partition_by).agg(
            (F.count("*") > rows_per_file).alias("_is_large")
        )
        large_partitions = materialize(size_flags.filter("_is_large"), "large-folders")
        split_key = F.when(F.col("_is_large"), F.struct(*sort_by, "_salt"))
        repartitioned_df = (
            null_safe_join(
                df.withColumn("_salt", salt(df)),
                large_partitions,
                [partition_by],
                "left",
            )
            .repartitionByRange(num_tasks, partition_by, split_key)
            .select(*df.columns)
        )
    sorted_df = repartitioned_df.sortWithinPartitions(partition_by, *sort_by)
    sorted_df.write.partitionBy(partition_by).parquet(path)
