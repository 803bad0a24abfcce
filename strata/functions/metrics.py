"""Parse the operation metrics stored as strings in the commit history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_PATTERN = r"\A[0-9]{1,15}\z"


def count_metric(name: str) -> Column:
    """Return an ``operation_metrics`` entry as a bigint, or null if it is not a valid count."""
    raw_value = F.col("operation_metrics")[name]
    return F.when(raw_value.rlike(_COUNT_PATTERN), raw_value.try_cast("bigint"))
