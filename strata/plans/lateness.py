"""Reports on late-arriving payments, data dropped by the watermark, and watermark delay tuning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rows import holds, sum_or_zero
from strata.functions.times import seconds_between
from strata.jobs.payments import SPEND_WINDOWS
from strata.operators.cut_points import CutPoints
from strata.operators.sketches import quantiles
from strata.operators.windows import (
    WATERMARK,
    WINDOW_END,
    WINDOW_START,
    is_late,
    with_watermark,
)
from strata.sources.deliveries import BATCH_NUM, list_batches, with_batch_metadata
from strata.sources.feeds import SPEND_EVENTS
from strata.sources.literals import create_literal_df

CANDIDATE_DELAY_SECONDS = (0, 30, 60, 120, 300, 900)
PERCENTILES = (50, 95, 99)


def window_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that dropped late payments, with their streamed and corrected totals.

    These are the rows to restate in the streamed table. ``streamed_amount`` is null if the stream
    counted no amount for that window and user.
    """
    events_df = SPEND_EVENTS.read(spark, data_dir)
    is_late_event = holds(is_late())
    return (
        with_watermark(
            events_df, SPEND_WINDOWS, list_batches(events_df, SPEND_WINDOWS.time)
        )
        .groupBy(WINDOW_START, "user_id")
        .agg(
            F.count_if(is_late_event).alias("late_rows"),
            F.sum(F.when(~is_late_event, F.col("amount"))).alias("streamed_amount"),
            F.sum("amount").alias("corrected_amount"),
        )
        .filter(F.col("late_rows") > 0)
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, dropped rows, the resulting watermark, its lag and open windows per batch.

    Use it to diagnose a lagging stream: ``lag_seconds`` is how far the watermark trails the last
    arrival, and ``open_groups`` is the size of the state that the stream must keep.
    """
    events_df = SPEND_EVENTS.read(spark, data_dir)
    batches = list_batches(events_df, SPEND_WINDOWS.time)
    batch_watermarks = zip(batches, SPEND_WINDOWS.watermarks(batches)[1:])
    metadata = [
        (batch.number, i, watermark)
        for i, (batch, watermark) in enumerate(batch_watermarks)
    ]
    metadata_schema = "turn int, watermark_after timestamp_ntz"
    windowed_df = with_batch_metadata(
        with_watermark(events_df, SPEND_WINDOWS, batches), metadata, metadata_schema
    )
    late_counts_df = (
        windowed_df.filter(is_late())
        .groupBy("turn")
        .agg(F.count("*").alias("late_rows"))
    )

    # Watermarks never decrease, so the count below a window's end is its closing batch's index.
    watermarks = CutPoints.collect(
        create_literal_df(spark, [row[2:] for row in metadata], "at timestamp_ntz")
    )
    opened_windows_df = (
        windowed_df.filter(F.col(WINDOW_END) > F.col("watermark_after"))
        .groupBy(WINDOW_END, "user_id")
        .agg(F.min("turn").alias("opened"))
    )
    open_counts_df = (
        watermarks.with_range(opened_windows_df, "closed", [F.col(WINDOW_END)])
        .select(F.explode(F.sequence("opened", F.col("closed") - 1)).alias("turn"))
        .groupBy("turn")
        .agg(F.count("*").alias("open_groups"))
    )
    batch_stats_df = events_df.groupBy(BATCH_NUM).agg(
        F.count("*").alias("input_rows"), F.max("arrived_at").alias("last_arrival")
    )
    return (
        with_batch_metadata(batch_stats_df, metadata, metadata_schema)
        .join(late_counts_df, "turn", "left")
        .join(open_counts_df, "turn", "left")
        .fillna(0, ["late_rows", "open_groups"])
        .withColumn(
            "lag_seconds",
            seconds_between(F.col("watermark_after"), F.col("last_arrival")),
        )
        .select(
            BATCH_NUM,
            "input_rows",
            "late_rows",
            "watermark_after",
            "lag_seconds",
            "open_groups",
        )
    )


def watermark_delay_tradeoff(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Compute dropped rows, dropped amount and affected windows per candidate delay, in one pass.

    A longer delay drops less data but increases latency and state size. ``dropped_share`` is
    relative to all payments that have an event time.
    """
    events_df = SPEND_EVENTS.read(spark, data_dir).filter(
        F.col(SPEND_WINDOWS.time).isNotNull()
    )
    batches = list_batches(events_df, SPEND_WINDOWS.time)
    total_rows = sum(batch.rows for batch in batches)
    lateness = F.col("overdue")

    def build_loss_metrics(delay: int) -> Column:
        dropped_rows = F.col(f"rows_{delay}")
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            sum_or_zero(dropped_rows).alias("dropped_rows"),
            sum_or_zero(f"amount_{delay}").alias("dropped_amount"),
            F.count_if(dropped_rows > 0).alias("affected_groups"),
            F.try_divide(sum_or_zero(dropped_rows), F.lit(total_rows)).alias(
                "dropped_share"
            ),
        )

    return (
        with_watermark(events_df, replace(SPEND_WINDOWS, delay=timedelta(0)), batches)
        .filter(is_late())
        .withColumn("overdue", seconds_between(F.col(WINDOW_END), F.col(WATERMARK)))
        .groupBy(WINDOW_END, "user_id")
        .agg(
            *[F.count_if(lateness >= d).alias(f"rows_{d}") for d in delays],
            *[
                F.sum(F.when(lateness >= d, F.col("amount"))).alias(f"amount_{d}")
                for d in delays
            ],
        )
        .agg(F.array(*map(build_loss_metrics, delays)).alias("losses"))
        .select(F.inline("losses"))
    )


def event_vs_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's event-time totals with its arrival-time totals, which lateness skews.

    The closer ``same_window_rows`` is to both counts, the less event time matters. Payments without
    an event time are excluded from both sides.
    """
    is_event_side = F.col("side") == 0
    row_count = F.col("rows")
    amount = F.col("amount")
    is_same_window = F.col("happened") == F.col("arrived")
    return (
        SPEND_EVENTS.read(spark, data_dir)
        .withColumn("happened", SPEND_WINDOWS.window()["start"])
        .withColumn("arrived", SPEND_WINDOWS.window("arrived_at")["start"])
        .groupBy("happened", "arrived")
        .agg(F.count("*").alias("rows"), F.sum(amount).alias("amount"))
        .select(
            "*",
            F.posexplode(F.array("happened", "arrived")).alias("side", WINDOW_START),
        )
        .groupBy(WINDOW_START)
        .agg(
            sum_or_zero(F.when(is_event_side, row_count)).alias("event_rows"),
            sum_or_zero(F.when(is_event_side, amount)).alias("event_amount"),
            sum_or_zero(F.when(~is_event_side, row_count)).alias("arrival_rows"),
            sum_or_zero(F.when(~is_event_side, amount)).alias("arrival_amount"),
            sum_or_zero(F.when(is_event_side & is_same_window, row_count)).alias(
                "same_window_rows"
            ),
        )
    )


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and approximate percentile arrival delays per batch, for watermark tuning.

    The percentiles come from a sketch, and each is an observed delay. A payment that arrived before
    its event time has a negative delay.
    """
    delays_df = SPEND_EVENTS.read(spark, data_dir).withColumn(
        "delay", seconds_between(F.col("event_time"), F.col("arrived_at"))
    )
    return quantiles(
        delays_df, "delay", [p / 100 for p in PERCENTILES], by=[BATCH_NUM]
    ).select(
        BATCH_NUM,
        F.col("count").alias("event_count"),
        F.col("max").alias("max_seconds"),
        *[
            F.col("quantiles")[i].alias(f"p{p}_seconds")
            for i, p in enumerate(PERCENTILES)
        ],
    )
