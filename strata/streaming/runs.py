"""Run streaming queries with the ``availableNow`` trigger, resuming from their checkpoints."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.session import SHUFFLE_PARTITIONS, overridden
from strata.sources.deliveries import with_batch_num
from strata.storage import StoragePath
from strata.tables.commits import WriteId

log = logging.getLogger(__name__)

# Operation name recorded in a table's history for streaming appends.
STREAMING_UPDATE = "STREAMING UPDATE"

BatchHandler = Callable[[DataFrame, WriteId], None]

# On a local disk or mount, Spark's default checkpoint manager spawns several shell processes to
# commit each file, even though a plain rename is already atomic there.
_CHECKPOINT_MANAGER_CONF = "spark.sql.streaming.checkpointFileManagerClass"
_FILE_SYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def run_to_parquet(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream exactly once to a Parquet folder that other streams can use as a source."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _run_query(
        writer, StoragePath(stream_df.sparkSession, checkpoint), state_partitions
    )


def run_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a write ID that makes table writes idempotent.

    After a restart, Spark replays the unfinished batch with the same ID. The ID is based on the
    query ID, not the checkpoint path, so a stream with a fresh checkpoint is not mistaken for a
    replay. Exceptions from the handler are re-raised unwrapped.
    """
    checkpoint_path = StoragePath(stream_df.sparkSession, checkpoint)
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_metadata = json.loads((checkpoint_path / "metadata").read_text())
        try:
            handler(batch_df, WriteId(query_metadata["id"], (batch_id,)))
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    try:
        return _run_query(writer, checkpoint_path, state_partitions)
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise


def run_foreach_batch_with_deliveries(
    stream_df: DataFrame, checkpoint: str, handler: BatchHandler
) -> StreamingQuery:
    """Like :func:`run_foreach_batch`, but ensure every row has a source batch number.

    For sources without batch numbers, such as a message queue, each micro-batch is treated as one
    source batch.
    """

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        handler(with_batch_num(batch_df, *write_id.position), write_id)

    return run_foreach_batch(stream_df, checkpoint, process_batch)


def _run_query(
    writer: DataStreamWriter, checkpoint: StoragePath, state_partitions: int | None
) -> StreamingQuery:
    """Run a streaming query until all available data is processed.

    A query copies the session config at startup, and its first run fixes the state partition count.
    """
    spark = checkpoint.spark
    use_plain_renames = checkpoint.is_local and not spark.conf.get(
        _CHECKPOINT_MANAGER_CONF, None
    )
    with overridden(
        spark,
        (
            {_CHECKPOINT_MANAGER_CONF: _FILE_SYSTEM_CHECKPOINT_MANAGER}
            if use_plain_renames
            else {}
        ),
    ):
        with overridden(
            spark,
            {SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {},
        ):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint.path
            )
        try:
            query.awaitTermination()
        finally:
            if query.isActive:
                query.stop()
    if log.isEnabledFor(logging.INFO):
        _log_progress(query, checkpoint)
    return query


def _log_progress(query: StreamingQuery, checkpoint: StoragePath) -> None:
    for progress in query.recentProgress:
        log.info(
            "%s: batch %d took %d ms",
            checkpoint.path,
            progress.batchId,
            progress.batchDuration,
        )
        for state in progress.stateOperators:
            group_counts = (state.numRowsTotal, state.numRowsDroppedByWatermark)
            log.info("%d groups open, %d dropped as late", *group_counts)
