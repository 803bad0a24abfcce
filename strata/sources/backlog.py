"""Incremental backlog processing in steps of complete source batches."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.deliveries import BATCH_NUM, SourceBatch, list_batches
from strata.workspace import materialized

log = logging.getLogger(__name__)


class BacklogStep(NamedTuple):
    """A group of consecutive source batches and the row count of the remaining backlog."""

    rows: DataFrame
    deliveries: Sequence[SourceBatch]
    waiting_rows: int

    @property
    def last_delivery(self) -> int:
        return self.deliveries[-1].number

    @property
    def input_rows(self) -> int:
        return sum(batch.rows for batch in self.deliveries)


@dataclass(frozen=True)
class CatchUpPolicy:
    """Controls how a backlog is split into steps.

    ``deliveries`` is the maximum number of source batches processed before committing, which also
    limits reprocessing after a restart. ``after_step`` is called with each completed step and its
    target table, for example to report progress or run table maintenance.
    """

    deliveries: int = 64
    after_step: Callable[[BacklogStep, Any], None] | None = None

    def __post_init__(self) -> None:
        if self.deliveries < 1:
            raise ValueError("a step takes at least one delivery")

    def work_off(
        self,
        backlog_df: DataFrame,
        process_step: Callable[[BacklogStep], None],
        table: Any,
        time_col: str | None = None,
    ) -> None:
        """Call ``process_step`` to write each backlog step to ``table``, in ascending batch order.

        A multi-step backlog is first materialized, partitioned by batch number, so that each step
        scans only its own partitions.
        """
        batches = list_batches(backlog_df, time_col)
        remaining_rows = sum(batch.rows for batch in batches)
        has_multiple_steps = len(batches) > self.deliveries
        staging = (
            materialized(backlog_df, "backlog", BATCH_NUM)
            if has_multiple_steps
            else nullcontext(backlog_df)
        )
        with staging as staged_df:
            for start in range(0, len(batches), self.deliveries):
                step_batches = batches[start : start + self.deliveries]
                remaining_rows -= sum(batch.rows for batch in step_batches)
                is_in_step = F.col(BATCH_NUM).between(
                    step_batches[0].number, step_batches[-1].number
                )
                step = BacklogStep(
                    staged_df.filter(is_in_step), step_batches, remaining_rows
                )
                process_step(step)
                progress = (step.last_delivery, step.input_rows, remaining_rows)
                log.info("through batch %d: took %d rows, %d are waiting", *progress)
                if self.after_step:
                    self.after_step(step, table)
