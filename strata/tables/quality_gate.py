"""Table loads that validate each batch against data quality rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import utc_now
from strata.operators.expectations import (
    FAIL,
    Expectation,
    drop_violations,
    rule_counts,
)
from strata.sources.deliveries import ALL_BATCHES, BATCH_NUM, collect_in_batch_order
from strata.sources.literals import create_literal_df
from strata.tables.commits import WriteId
from strata.tables.versioned import VersionedTable

_COUNTS_SCHEMA = f"""{BATCH_NUM} int, rule_name string, on_violation string, passed bigint, failed bigint,
    loaded boolean, run bigint, load_id string, checked_at timestamp_ntz"""


class ExpectationFailed(RuntimeError):
    """Raised when a batch violates a rule that aborts the load."""

    def __init__(self, rule_name: str, batch_num: int, rows: int) -> None:
        super().__init__(
            f"{rows} rows of batch {batch_num} break the rule '{rule_name}'"
        )
        self.rule_name = rule_name
        self.delivery = batch_num
        self.rows = rows


class QualityGate:
    """Enforces data quality rules on a table and records ``counts`` per run, batch and rule."""

    def __init__(
        self, table: VersionedTable, rules: Sequence[Expectation], counts_path: str
    ):
        self.table = table
        self.rules = rules
        self.counts = VersionedTable(table.spark, counts_path, _COUNTS_SCHEMA)

    def load(self, rows: DataFrame, write_id: WriteId, is_last: bool = False) -> None:
        """Append batches, raising :class:`ExpectationFailed` at the first ``FAIL`` rule violation.

        The failing batch and all later ones are not written. Retrying with the same ``write_id``
        skips committed batches and resumes if the batch or the rule has been fixed. With
        ``is_last``, a successful load records that no more batches will arrive for this ID.
        """
        pending_df = self.table.pending_deliveries(rows, write_id)
        counts = collect_in_batch_order(
            rule_counts(pending_df, self.rules, by=[BATCH_NUM])
        )
        if not counts:
            return
        failure = next((c for c in counts if c.on_violation == FAIL and c.failed), None)
        counts_to_record = [
            c for c in counts if not failure or c[BATCH_NUM] <= failure[BATCH_NUM]
        ]
        accepted_batches = {
            c[BATCH_NUM]
            for c in counts
            if not failure or c[BATCH_NUM] < failure[BATCH_NUM]
        }

        run_metadata = (self.counts.version + 1, str(write_id), utc_now())
        records = [
            (*c, c[BATCH_NUM] in accepted_batches, *run_metadata)
            for c in counts_to_record
        ]
        self.counts.append(
            create_literal_df(self.table.spark, records, _COUNTS_SCHEMA).coalesce(1)
        )
        if accepted_batches:
            valid_df = drop_violations(
                pending_df.filter(F.col(BATCH_NUM) <= max(accepted_batches)), self.rules
            )
            last_batch_num = (
                ALL_BATCHES if is_last and not failure else max(accepted_batches)
            )
            self.table.append(valid_df, write_id=write_id.then(last_batch_num))
        if failure:
            raise ExpectationFailed(
                failure.rule_name, failure[BATCH_NUM], failure.failed
            )

    def latest_counts(self) -> DataFrame:
        """Return the rule counts, deduplicated across reruns so that each row is counted once.

        A run that reprocesses a position after a failure or a restore supersedes all earlier
        counts from that position onward.
        """
        load_id_parts = F.split("load_id", "/")
        position = F.struct(F.get(load_id_parts, 1).cast("bigint"), BATCH_NUM)
        latest_first_window = Window.partitionBy(load_id_parts[0]).orderBy(
            F.desc("run")
        )
        reprocessed_from = F.min(position).over(
            latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = self.counts.read().withColumn(
            "_is_redone", position >= reprocessed_from
        )
        return flagged_df.filter("_is_redone IS NOT TRUE").drop("_is_redone")
