"""Payment streams: exactly-once ingestion and per-user totals over 30-second windows."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import payments
from strata.operators.windows import aggregate_by_window
from strata.session import get_shuffle_partitions
from strata.sources.feeds import SPEND_EVENTS
from strata.sources.landing import (
    land_rows,
    landing_folder,
    one_by_one,
    split_after_batch,
)
from strata.workspace import new_path

# Each state partition writes files in every micro-batch, so use fewer partitions for small feeds.
_MIN_BYTES_PER_STATE_PARTITION = 512 * 1024
# Task metric overhead is negligible up to this many state partitions.
_BASE_STATE_PARTITIONS = 8


def stream_append_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 5
) -> DataFrame:
    """Append payments in three runs: batches through ``stop_after``, the rest, then no new data.

    All runs share a checkpoint, so each source row is written exactly once and each batch appears
    once in the table history. Duplicates in the source are preserved.
    """
    target_path = new_path(spark, "payments")
    with landing_folder(spark) as landing:
        for batches in split_after_batch(
            SPEND_EVENTS.read(spark, data_dir), stop_after
        ):
            land_rows(batches, landing)
            payments.archive_events(spark, landing, target_path)
        return payments.archive_events(spark, landing, target_path).read()


def dedup_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment stream, keeping the first occurrence of each ``event_id``.

    Later rows with the same ``event_id`` are treated as retries regardless of payload or delay.
    No watermark is used, so no payment is dropped for being late.
    """
    target_path = new_path(spark, "distinct-payments")
    return payments.store_distinct_events(
        spark, SPEND_EVENTS.as_source(data_dir), target_path
    ).read()


def watermarked_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized window totals, running once per batch so the watermark advances.

    A window is finalized and written once the maximum event time is one minute past its end.
    Its payments in later batches are dropped; :func:`late_rows_stream` captures them.
    """
    target_path = new_path(spark, "closed-windows")
    num_partitions = _estimate_state_partitions(spark, data_dir)
    with landing_folder(spark) as landing:
        for batch in one_by_one(SPEND_EVENTS.read(spark, data_dir)):
            land_rows(batch, landing)
            closed_windows = payments.close_spend_windows(
                spark, landing, target_path, num_partitions
            )
    return closed_windows


def window_sums_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert window totals with one run per batch and return both open and closed windows.

    Dashboards can read a total before its window closes, but it may still increase. Payments for
    closed windows are dropped.
    """
    target_path = new_path(spark, "live-windows")
    num_partitions = _estimate_state_partitions(spark, data_dir)
    with landing_folder(spark) as landing:
        for batch in one_by_one(SPEND_EVENTS.read(spark, data_dir)):
            land_rows(batch, landing)
            table = payments.track_spend_windows(
                spark, landing, target_path, num_partitions
            )
    return table.read()


def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that arrived after their window closed.

    These are exactly the late rows dropped by the windowed aggregations. Each includes its window
    end and the watermark in effect when it arrived.
    """
    target_path = new_path(spark, "late-payments")
    return payments.keep_late_payments(
        spark, SPEND_EVENTS.as_source(data_dir), target_path
    ).read()


def window_sums_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all window totals from the full history, including late payments.

    Use this to replace streaming totals once all data has arrived. Payments with a null event time
    are excluded.
    """
    return aggregate_by_window(
        SPEND_EVENTS.read(spark, data_dir),
        payments.SPEND_WINDOWS,
        payments.event_count(),
        payments.total_amount(),
    )


def _estimate_state_partitions(spark: SparkSession, data_dir: str) -> int:
    """Estimate the number of state partitions from the feed size rather than the core count.

    Each stateful task reports a metric per state partition, so micro-batch overhead is quadratic
    in the partition count. Above a small baseline, the count scales with the square root of the
    feed size to keep that overhead at most linear.
    """
    partitions_by_size = (
        SPEND_EVENTS.size_bytes(spark, data_dir) // _MIN_BYTES_PER_STATE_PARTITION + 1
    )
    max_partitions = max(_BASE_STATE_PARTITIONS, isqrt(partitions_by_size))
    return min(partitions_by_size, max_partitions, get_shuffle_partitions(spark))
