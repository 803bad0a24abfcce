"""Roll back and replay a load that wrote invalid rows to a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.expectations import Expectation, rule_counts
from strata.sources.deliveries import BATCH_NUM
from strata.tables.commits import WriteId
from strata.tables.versioned import VersionedTable

log = logging.getLogger(__name__)


def audit_deliveries(
    df: DataFrame, rule: Expectation, max_failure_rate: float
) -> DataFrame:
    """Return each delivery's row count and whether it exceeds ``max_failure_rate`` (``is_bad``)."""
    total = F.col("passed") + F.col("failed")
    return rule_counts(df, [rule], by=[BATCH_NUM]).select(
        BATCH_NUM,
        total.alias("rows"),
        (F.col("failed") / total > max_failure_rate).alias("is_bad"),
    )


def recover(
    table: VersionedTable,
    source_df: DataFrame,
    load_id: WriteId,
    rule: Expectation,
    max_failure_rate: float,
) -> int | None:
    """Roll a table back to before its first bad delivery, then reload the rows that pass ``rule``.

    Returns that delivery's batch number, or None if there is no bad delivery and the table is
    unchanged. The bad versions remain in the table history for inspection.
    """
    bad_batches_df = audit_deliveries(table.read(), rule, max_failure_rate).filter(
        "is_bad"
    )
    first_bad_batch = bad_batches_df.agg(F.min(BATCH_NUM)).first()[0]
    if first_bad_batch is not None:
        last_good_version = table.version_after_delivery(first_bad_batch - 1)
        log.warning(
            "batch %d is bad; restoring version %d", first_bad_batch, last_good_version
        )
        table.restore(last_good_version)
        table.append_deliveries(source_df.filter(rule.condition), write_id=load_id)
    return first_bad_batch
