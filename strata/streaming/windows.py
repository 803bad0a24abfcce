"""Streaming aggregations over event-time windows with a watermark.

Spark's state store holds the open windows and the checkpoint holds the watermark, so both survive
a restart. A window's state is evicted when the watermark passes its end. Rows are partially
aggregated before the shuffle, so a hot key does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import holds, columns_except
from strata.functions.times import (
    EPOCH,
    from_epoch_micros,
    timestamp_ntz_lit,
    to_epoch_micros,
)
from strata.operators.windows import (
    WATERMARK,
    WINDOW_END,
    WINDOW_START,
    WindowPolicy,
    format_interval,
    is_late,
    aggregate_by_window,
    with_watermark,
)
from strata.sources.backlog import CatchUpPolicy, BacklogStep
from strata.sources.deliveries import (
    SourceBatch,
    compute_high_water_marks,
    with_batch_num,
)
from strata.streaming.runs import (
    STREAMING_UPDATE,
    run_foreach_batch,
    run_foreach_batch_with_deliveries,
    run_to_parquet,
)
from strata.tables.commits import WriteId
from strata.tables.keyed import KeyedTable
from strata.tables.versioned import VersionedTable

_LATEST_EVENT_TIME = "latest_event_time"


def aggregate_with_watermark(
    stream_df: DataFrame, policy: WindowPolicy, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate a stream by window and key, dropping late rows.

    Spark's watermark starts at 1970 and would drop all earlier rows. To avoid this, timestamps are
    shifted forward by whole windows until year 1 falls after the epoch, and the window bounds are
    shifted back afterwards.
    """
    has_timezone = dict(stream_df.dtypes)[policy.time] == "timestamp"
    to_micros = F.unix_micros if has_timezone else to_epoch_micros
    from_micros = F.timestamp_micros if has_timezone else from_epoch_micros
    offset_windows = (EPOCH - datetime.min) // policy.width + 1
    offset_micros = offset_windows * policy.width // timedelta(microseconds=1)

    def restore_window_bound(bound: str) -> Column:
        return from_micros(F.unix_micros(f"window.{bound}") - offset_micros)

    aggregated_df = (
        stream_df.withColumn(
            "_instant",
            F.timestamp_micros(to_micros(F.col(policy.time)) + offset_micros),
        )
        .withWatermark("_instant", format_interval(policy.delay))
        .groupBy(policy.window("_instant"), *policy.keys)
        .agg(*aggregates)
    )
    return aggregated_df.select(
        restore_window_bound("start").alias(WINDOW_START),
        restore_window_bound("end").alias(WINDOW_END),
        *columns_except(aggregated_df, "window"),
    )


def append_closed_windows(
    aggregated_df: DataFrame, target_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Append each window's aggregates once, when it closes, and return all rows written so far."""
    run_to_parquet(
        aggregated_df,
        f"{target_dir}/windows",
        f"{target_dir}/checkpoint",
        state_partitions,
    )
    return aggregated_df.sparkSession.read.schema(aggregated_df.schema).parquet(
        f"{target_dir}/windows"
    )


def upsert_open_windows(
    aggregated_df: DataFrame,
    target_dir: str,
    policy: WindowPolicy,
    state_partitions: int | None = None,
) -> KeyedTable:
    """Upsert each window's aggregates whenever they change."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(
        spark,
        f"{target_dir}/windows",
        aggregated_df.schema,
        [WINDOW_START, *policy.keys],
    )

    def upsert_batch(updates_df: DataFrame, write_id: WriteId) -> None:
        if table.log.has_applied(write_id):
            # Spark commits a batch's state only after all of its rows are consumed.
            updates_df.write.format("noop").mode("append").save()
        table.upsert(updates_df, STREAMING_UPDATE, write_id=write_id)

    run_foreach_batch(
        aggregated_df,
        f"{target_dir}/checkpoint",
        upsert_batch,
        "update",
        state_partitions,
    )
    return table


def close_windows_by_delivery(
    stream_df: DataFrame,
    target_dir: str,
    policy: WindowPolicy,
    sum_cols: Sequence[str],
    catch_up_policy: CatchUpPolicy = CatchUpPolicy(),
) -> VersionedTable:
    """Append ``sum_cols`` totals per closed window and key, advancing the watermark per source batch.

    Spark's watermark advances only between micro-batches, so which rows are late depends on how a
    backlog is split. Here the sums are the same whether source batches arrive separately or
    together. Open windows and the maximum event time are stored in a small state table, which is
    overwritten last in each step.
    """
    spark = stream_df.sparkSession
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    schema = aggregate_by_window(stream_df, policy, *sum_exprs).schema
    closed_table = VersionedTable(spark, f"{target_dir}/closed_windows", schema)
    open_table = VersionedTable(spark, f"{target_dir}/open_windows", schema)

    def is_closed_after(
        batches: Sequence[SourceBatch], max_event_time: datetime | None
    ) -> Column:
        return holds(
            F.col(WINDOW_END)
            <= timestamp_ntz_lit(policy.watermarks(batches, max_event_time)[-1])
        )

    def update_windows(step: BacklogStep, write_id: WriteId) -> None:
        max_event_time = _read_latest_event_time(open_table)
        on_time_df = with_watermark(
            step.rows, policy, step.deliveries, max_event_time
        ).filter(~holds(is_late()))
        combined_df = on_time_df.select(*schema.names).union(open_table.read())
        aggregated_df = (
            combined_df.groupBy(WINDOW_START, WINDOW_END, *policy.keys)
            .agg(*sum_exprs)
            .to(schema)
        )
        is_closed = is_closed_after(step.deliveries, max_event_time)
        progress = _build_progress_properties(step, max_event_time)
        # Skip windows already written: a restart between the two writes may change step boundaries.
        newly_closed_df = aggregated_df.filter(
            is_closed & ~is_closed_after([], _read_latest_event_time(closed_table))
        )
        closed_table.append(
            newly_closed_df, STREAMING_UPDATE, write_id=write_id, **progress
        )
        open_table.overwrite(
            aggregated_df.filter(~is_closed), write_id=write_id, **progress
        )

    _run_in_steps(
        stream_df,
        target_dir,
        policy,
        catch_up_policy,
        update_windows,
        progress=open_table,
        result=closed_table,
    )
    return closed_table


def append_late_rows(
    stream_df: DataFrame,
    target_dir: str,
    policy: WindowPolicy,
    catch_up_policy: CatchUpPolicy = CatchUpPolicy(),
) -> VersionedTable:
    """Append the late rows a windowed aggregation would drop, with their window end and watermark.

    Spark does not expose the rows it drops, so this flow tracks the watermark itself. The maximum
    event time, a ``timestamp_ntz``, is saved in the same commit as the rows, so the two always
    stay consistent.
    """
    extra_cols = {
        WINDOW_END: timestamp_ntz_lit(None),
        WATERMARK: timestamp_ntz_lit(None),
    }
    template_df = with_batch_num(stream_df, 0).withColumns(extra_cols)
    table = VersionedTable(
        stream_df.sparkSession, f"{target_dir}/late_rows", template_df.schema
    )

    def append_step(step: BacklogStep, write_id: WriteId) -> None:
        max_event_time = _read_latest_event_time(table)
        late_df = with_watermark(
            step.rows, policy, step.deliveries, max_event_time
        ).filter(is_late())
        progress = _build_progress_properties(step, max_event_time)
        table.append(
            late_df.drop(WINDOW_START), STREAMING_UPDATE, write_id=write_id, **progress
        )

    _run_in_steps(
        stream_df,
        target_dir,
        policy,
        catch_up_policy,
        append_step,
        progress=table,
        result=table,
    )
    return table


def _run_in_steps(
    stream_df: DataFrame,
    target_dir: str,
    policy: WindowPolicy,
    catch_up_policy: CatchUpPolicy,
    handler: Callable[[BacklogStep, WriteId], None],
    progress: VersionedTable,
    result: VersionedTable,
) -> None:
    """Call ``handler`` for each step not yet committed to ``progress``, the table written last."""

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        def process_step(step: BacklogStep) -> None:
            handler(step, write_id.then(step.last_delivery))

        catch_up_policy.work_off(
            progress.pending_deliveries(batch_df, write_id),
            process_step,
            result,
            policy.time,
        )

    run_foreach_batch_with_deliveries(
        stream_df, f"{target_dir}/checkpoint", process_batch
    )


def _read_latest_event_time(table: VersionedTable) -> datetime | None:
    iso_timestamp = table.head.properties.get(_LATEST_EVENT_TIME)
    return iso_timestamp and datetime.fromisoformat(iso_timestamp)


def _build_progress_properties(
    step: BacklogStep, previous_max: datetime | None
) -> dict[str, str | None]:
    max_event_time = compute_high_water_marks(step.deliveries, previous_max)[-1]
    return {_LATEST_EVENT_TIME: max_event_time and max_event_time.isoformat()}
