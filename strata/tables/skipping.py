"""Data skipping based on per-file min/max statistics.

Spark evaluates the statistics, and the driver collects one bit per file instead of file paths.
Segments with no candidate files are never listed. In the remaining segments, a filter on the file
name lets Spark prune non-candidate files from the scan.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.cut_points import CutPoints
from strata.tables.commits import Segment, files_in
from strata.tables.segments import (
    SegmentStore,
    extract_file_number,
    extract_segment_path,
)

IS_CANDIDATE = "is_admitted"

# Maximum number of ranges used to summarize the keys in a batch.
_KEY_RANGES = 1024


class PrunedScan(NamedTuple):
    rows: DataFrame
    files_read: int
    files_skipped: int


def read_candidate_files(
    store: SegmentStore,
    segments: Sequence[Segment],
    schema: StructType,
    files_df: DataFrame,
) -> PrunedScan:
    """Read segments, skipping files whose ``is_admitted`` flag in ``files_df`` is false."""
    file_number = F.col("number")
    bitmap_words = (
        files_df.groupBy(
            "segment", extract_file_number(F.col("file_name")).alias("number")
        )
        .agg(
            F.count("*").alias("files"),
            F.count_if(~F.col(IS_CANDIDATE)).alias("refused"),
        )
        .filter("files = refused")
        .groupBy("segment", F.shiftright(file_number, 6).alias("word"))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, number)")).alias("bits"),
            F.sum("files").alias("files"),
        )
        .collect()
    )
    skip_counts: Counter[str] = Counter()
    for word in bitmap_words:
        skip_counts[word.segment] += word.files
    segments_to_scan = {s.path: s for s in segments if skip_counts[s.path] < s.files}
    df = store.read(list(segments_to_scan.values()), schema)
    if filter_words := [
        word for word in bitmap_words if word.segment in segments_to_scan
    ]:
        df = df.filter(_get_file_bit(filter_words) == 0)
    return PrunedScan(df, files_in(segments) - skip_counts.total(), skip_counts.total())


def read_near(
    store: SegmentStore,
    segments: Sequence[Segment],
    schema: StructType,
    batch_df: DataFrame,
    key: str,
    sequence_col: str | None = None,
) -> DataFrame:
    """Read the files that may contain a ``key`` from the batch, giving a superset of the matches.

    With ``sequence_col``, also skip a file if its maximum for that column is below the batch's
    minimum within the file's key range. Segments without stored statistics are read in full.
    """
    with_stats = [segment for segment in segments if segment.statistics]
    if files_in(with_stats) <= 1:
        return store.read(segments, schema)
    stats_df = store.statistics(
        with_stats, schema, [key, sequence_col] if sequence_col else [key]
    )
    min_key, max_key, null_count = (
        F.col(f"{stat}_{key}") for stat in ("min", "max", "nulls")
    )
    num_ranges = min(_KEY_RANGES, 2 * files_in(with_stats))
    [cut_points] = CutPoints.quantiles(
        stats_df, files_in(with_stats), [[f"max_{key}"]], num_ranges
    )

    keys_df = batch_df.select(
        F.col(key).try_cast(schema[key].dataType).alias("key"),
        (F.col(sequence_col) if sequence_col else F.lit(0)).alias("since"),
    )
    key_ranges_df = (
        cut_points.with_range(keys_df, "range", [F.col("key")])
        .groupBy("range", F.isnull("key").alias("is_null"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.min("since").alias("since"),
        )
        .agg(F.collect_list(F.struct("is_null", "low", "high", "since")))
    )

    def may_match(key_range: Column) -> Column:
        has_keys = null_count < F.col("row_count")
        overlaps = (
            has_keys & (min_key <= key_range["high"]) & (max_key >= key_range["low"])
        )
        may_contain_key = F.when(key_range["is_null"], null_count > 0).otherwise(
            overlaps
        )
        return (
            may_contain_key & (F.col(f"max_{sequence_col}") >= key_range["since"])
            if sequence_col
            else may_contain_key
        )

    flagged_df = stats_df.withColumn("sought", key_ranges_df.scalar())
    flagged_df = flagged_df.withColumn(IS_CANDIDATE, F.exists("sought", may_match))
    return read_candidate_files(store, segments, schema, flagged_df).rows


def _get_file_bit(bitmap_words: Sequence[Row]) -> Column:
    bitmaps: dict[str, dict[int, int]] = {}
    for word in bitmap_words:
        bitmaps.setdefault(word.segment, {})[word.word] = word.bits
    bitmap_lookup = F.from_json(
        F.lit(json.dumps(bitmaps)), "map<string, map<string, bigint>>"
    )
    file_number = extract_file_number(F.col("_metadata.file_name"))
    bitmap = bitmap_lookup[extract_segment_path(F.col("_metadata.file_path"))]
    bits = bitmap[F.shiftright(file_number, 6).cast("string")]
    return F.getbit(F.coalesce(bits, F.lit(0)), file_number % 64)
