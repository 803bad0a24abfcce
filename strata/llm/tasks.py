"""Helpers for running NumPy code in Spark tasks on size-limited batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from strata.workspace import allocate_temp_folder

Batches = Iterable[pa.RecordBatch]

# Parquet options for multi-megabyte rows. Readers load a whole row group at once, and by default
# the writer does not check the row group size until it has written 100 rows.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    folder = allocate_temp_folder(spark, "library")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must limit group sizes."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but also pass the matching ``lookup_df`` rows (possibly none)."""
    ship_library(df.sparkSession)
    empty_result = pa.schema(ddl_to_arrow_type(schema)).empty_table()
    # Re-alias the columns to avoid ambiguous references when lookup_df is derived from df.
    left, right = (side.toDF(*side.columns).groupBy(*keys) for side in (df, lookup_df))
    return left.cogroup(right).applyInArrow(
        lambda group, lookup_rows: (
            func(group, lookup_rows) if len(group) else empty_result
        ),
        schema,
    )


def map_texts(
    func: Callable[[bytes], object], result_type: str, text_col: str = "text"
) -> Column:
    """Return a column that applies ``func`` to each text as UTF-8 bytes, treating null as empty."""
    arrow_type = ddl_to_arrow_type(result_type)

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(func, as_utf8(texts).to_pylist()), arrow_type)

    return map_text_slices(apply_to_texts, result_type, text_col)


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_col: str = "text",
    slice_bytes: int = 1 << 20,
) -> Column:
    """Like :func:`map_texts`, but for a vectorized function that takes an array of texts."""
    ship_library(SparkSession.active())

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[part]) for part in slice_by_bytes(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_to_slices, result_type)(F.col(text_col).cast("string"))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices, each exceeding ``max_bytes`` by at most its last text's size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_batches(
    batches: Batches, text_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch[text_col], max_bytes)
    )


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def as_utf8(texts: pa.Array) -> pa.LargeBinaryArray:
    return texts.cast(pa.large_binary()).fill_null(b"")
