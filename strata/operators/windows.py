"""Tumbling event-time windows and watermark-based detection of late events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.deliveries import (
    SourceBatch,
    compute_high_water_marks,
    with_batch_metadata,
)

WINDOW_START = "window_start"
WINDOW_END = "window_end"
WATERMARK = "watermark"


@dataclass(frozen=True)
class WindowPolicy:
    """Per-key tumbling windows of ``width`` over a time column, with a watermark ``delay``."""

    time: str
    keys: Sequence[str]
    width: timedelta
    delay: timedelta

    def window(self, time_col: str | None = None) -> Column:
        """Return the end-exclusive window for a time column. Spark drops rows with a null time."""
        return F.window(time_col or self.time, format_interval(self.width))

    def watermarks(
        self, batches: Sequence[SourceBatch], prior_max_time: datetime | None = None
    ) -> list[datetime | None]:
        """Return the watermark before each batch, followed by the one after the last batch."""
        return [
            mark and mark - self.delay
            for mark in compute_high_water_marks(batches, prior_max_time)
        ]


def format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"


def with_window(events: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Add ``window_start`` and ``window_end``, dropping events with a null event time."""
    window = F.col("_window")
    return (
        events.withColumn("_window", policy.window())
        .withColumns({WINDOW_START: window["start"], WINDOW_END: window["end"]})
        .drop("_window")
    )


def aggregate_by_window(
    events: DataFrame, policy: WindowPolicy, *aggregates: Column
) -> DataFrame:
    """Aggregate all events by window and key, including late events."""
    windowed = with_window(events, policy)
    return windowed.groupBy(WINDOW_START, WINDOW_END, *policy.keys).agg(*aggregates)


def with_watermark(
    events: DataFrame,
    policy: WindowPolicy,
    batches: Sequence[SourceBatch],
    prior_max_time: datetime | None = None,
) -> DataFrame:
    """Add each event's window and the ``watermark`` in effect at the start of its batch.

    ``prior_max_time`` is the maximum event time seen before these batches.
    """
    watermarks = zip(
        (batch.number for batch in batches), policy.watermarks(batches, prior_max_time)
    )
    return with_batch_metadata(
        with_window(events, policy), watermarks, f"{WATERMARK} timestamp_ntz"
    )


def is_late() -> Column:
    """Return whether an event arrived after its window closed; null before the first watermark."""
    return F.col(WINDOW_END) <= F.col(WATERMARK)
