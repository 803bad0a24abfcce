"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC, regardless of session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def earlier(time: datetime, delta: timedelta) -> datetime:
    """Return ``time - delta``, clamped to ``datetime.min``."""
    return time - min(delta, time - datetime.min)


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def period_start(time: str, period: str) -> Column:
    """Return the first day of a timestamp's ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return F.trunc(F.col(time).cast("date"), period)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside years 1 to 9999."""
    valid_millis = F.when(millis.between(*_EPOCH_MILLIS_RANGE), millis)
    return timestamp_ntz_lit(EPOCH) + F.expr("INTERVAL '0.001' SECOND") * valid_millis


def to_epoch_micros(time: Column) -> Column:
    return ((time - timestamp_ntz_lit(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_ntz_lit(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros
