"""Streaming payment jobs. Each processes the data available in ``source`` and then stops."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.windows import WindowPolicy
from strata.sources.backlog import CatchUpPolicy
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import SPEND_EVENTS
from strata.sources.landing import stream_rows
from strata.streaming import windows
from strata.streaming.sinks import append_deduplicated, append_stream
from strata.tables.keyed import KeyedTable
from strata.tables.versioned import VersionedTable

SPEND_WINDOWS = WindowPolicy(
    time="event_time",
    keys=("user_id",),
    width=timedelta(seconds=30),
    delay=timedelta(minutes=1),
)

_DEDUP_ORDER_COLUMNS = (BATCH_NUM, "arrived_at", "event_time", "user_id", "amount")


def event_count() -> Column:
    return F.count("*").alias("event_count")


def total_amount() -> Column:
    return F.sum("amount").alias("total_amount")


def archive_events(
    spark: SparkSession, source: str, target: str, pace: CatchUpPolicy = CatchUpPolicy()
) -> VersionedTable:
    """Append raw events, one version per delivery, timestamped with its latest arrival time."""
    table = VersionedTable(spark, f"{target}/events", SPEND_EVENTS.schema)
    append_stream(
        _read_event_stream(spark, source),
        table,
        f"{target}/checkpoint",
        "arrived_at",
        pace,
    )
    return table


def store_distinct_events(
    spark: SparkSession, source: str, target: str, pace: CatchUpPolicy = CatchUpPolicy()
) -> VersionedTable:
    """Append events deduplicated by ``event_id``, keeping the first occurrence."""
    dedup_keys = ["event_id"]
    checkpoint = f"{target}/checkpoint"
    table = VersionedTable(
        spark, f"{target}/events", SPEND_EVENTS.schema, bounded_columns=dedup_keys
    )
    append_deduplicated(
        _read_event_stream(spark, source),
        table,
        checkpoint,
        dedup_keys,
        _DEDUP_ORDER_COLUMNS,
        pace,
    )
    return table


def close_spend_windows(
    spark: SparkSession, source: str, target: str, state_partitions: int | None = None
) -> DataFrame:
    """Append each user's total spend per window once the watermark closes the window."""
    totals = windows.aggregate_with_watermark(
        _read_event_stream(spark, source), SPEND_WINDOWS, [total_amount()]
    )
    return windows.append_closed_windows(totals, target, state_partitions)


def close_spend_windows_by_delivery(
    spark: SparkSession, source: str, target: str, pace: CatchUpPolicy = CatchUpPolicy()
) -> VersionedTable:
    """Append closed spend windows. A backlog yields the same totals as one run per delivery."""
    events = _read_event_stream(spark, source).withColumnRenamed(
        "amount", "total_amount"
    )
    return windows.close_windows_by_delivery(
        events, target, SPEND_WINDOWS, ["total_amount"], pace
    )


def track_spend_windows(
    spark: SparkSession, source: str, target: str, state_partitions: int | None = None
) -> KeyedTable:
    """Upsert each user's running spend per window while the window is still open."""
    aggregations = [event_count(), total_amount(), F.max(BATCH_NUM).alias("last_batch")]
    totals = windows.aggregate_with_watermark(
        _read_event_stream(spark, source), SPEND_WINDOWS, aggregations
    )
    return windows.upsert_open_windows(totals, target, SPEND_WINDOWS, state_partitions)


def keep_late_payments(
    spark: SparkSession, source: str, target: str, pace: CatchUpPolicy = CatchUpPolicy()
) -> VersionedTable:
    """Append the payments that arrive too late to be included in their window."""
    return windows.append_late_rows(
        _read_event_stream(spark, source), target, SPEND_WINDOWS, pace
    )


def _read_event_stream(spark: SparkSession, source: str) -> DataFrame:
    return stream_rows(spark, source, SPEND_EVENTS.schema)
