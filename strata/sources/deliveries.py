"""Helpers for source batches (deliveries), the numbered units in which every feed arrives.

``batch_num`` identifies a row's source batch and increases in arrival order. Jobs commit once per
source batch, so the driver holds one small record per batch regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strata.functions.times import timestamp_ntz_lit
from strata.sources.literals import create_literal_df

BATCH_NUM = "batch_num"
# Sentinel position for a write that covers every source batch; exceeds any valid batch number.
ALL_BATCHES = 2**31


class SourceBatch(NamedTuple):
    number: int
    rows: int
    latest: datetime | None


def with_batch_num(df: DataFrame, default_batch_num: int) -> DataFrame:
    """Set ``batch_num`` to the default where the column is missing or null."""
    existing_cols = [BATCH_NUM] if BATCH_NUM in df.columns else []
    return df.withColumn(
        BATCH_NUM, F.coalesce(*existing_cols, F.lit(default_batch_num))
    )


def collect_in_batch_order(summary_df: DataFrame) -> list[Row]:
    """Collect a small per-batch summary, sorted by the batch number in its first column.

    A null batch number raises ``ValueError``, because those rows would never be committed.
    """
    rows = summary_df.collect()
    if any(row[0] is None for row in rows):
        raise ValueError(f"some rows have no {summary_df.columns[0]}")
    return sorted(rows)


def list_batches(df: DataFrame, time_col: str | None = None) -> list[SourceBatch]:
    """Return the source batches in ascending order, with their row count and max ``time_col``."""
    max_time = F.max(time_col) if time_col else timestamp_ntz_lit(None)
    summary_df = df.groupBy(BATCH_NUM).agg(F.count("*"), max_time)
    return [SourceBatch(*row) for row in collect_in_batch_order(summary_df)]


def last_delivery(df: DataFrame) -> int | None:
    return df.agg(F.max(BATCH_NUM)).first()[0]


def compute_high_water_marks(
    batches: Sequence[SourceBatch], initial_mark: datetime | None = None
) -> list[datetime | None]:
    """Return the maximum timestamp seen before each batch, followed by the overall maximum."""
    marks = [initial_mark]
    for batch in batches:
        marks.append(max(filter(None, (marks[-1], batch.latest)), default=None))
    return marks


def with_batch_metadata(
    df: DataFrame, metadata_rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Inner join per-batch metadata columns onto ``df``, dropping batches that are not listed.

    Each metadata row is a batch number followed by its values. The planner knows the exact size of
    the lookup table and broadcasts it if it is within the broadcast threshold.
    """
    lookup_df = create_literal_df(
        df.sparkSession, metadata_rows, f"{BATCH_NUM} int, {schema}"
    )
    return df.join(lookup_df, BATCH_NUM).select(*df.columns, *lookup_df.columns[1:])
