"""CDC job that applies customer changes to current (SCD Type 1) and history (Type 2) tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json_values import as_integer, as_string
from strata.functions.rows import map_lookup
from strata.operators.scd import ChangeSpec
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import CDC_EVENTS
from strata.sources.json_lines import CORRUPT, parse_lines
from strata.sources.landing import RAW_LINE, SOURCE_FILE, stream_lines, stream_rows
from strata.streaming.changes import CdcTables, capture_changes

CUSTOMER_CHANGES = ChangeSpec(
    keys=("customer_id",),
    sequence_by="sequence_num",
    delete_when="operation = 'DELETE'",
    except_columns=("operation", "sequence_num", BATCH_NUM),
)
# A change to the event time alone does not create a new history version.
NAME_AND_CITY_CHANGES = replace(CUSTOMER_CHANGES, tracked=("name", "city"))
NAME_AND_CITY_ONLY = replace(
    CUSTOMER_CHANGES, except_columns=(*CUSTOMER_CHANGES.except_columns, "event_time")
)
JSON_CHANGES = replace(
    NAME_AND_CITY_CHANGES,
    sequence_by="ts_ms",
    except_columns=("operation", "problem", RAW_LINE, SOURCE_FILE, BATCH_NUM),
)

# Maps the ``op`` code of a JSON change record to its operation.
OPERATIONS = {"i": "INSERT", "u": "UPDATE", "d": "DELETE"}

_CHANGE_FIELDS = {
    "customer_id": as_integer,
    "name": as_string,
    "city": as_string,
    "op": as_string,
    "ts_ms": as_integer,
}


def run_change_feed(
    spark: SparkSession,
    source: str,
    target: str,
    scd_types: Collection[int] = (1, 2),
    name: str | None = None,
    max_files: int | None = None,
) -> CdcTables:
    """Apply the change events from the Parquet files available in ``source``, then stop."""
    events = stream_rows(spark, source, CDC_EVENTS.schema, max_files)
    return capture_changes(events, target, CUSTOMER_CHANGES, scd_types, name=name)


def run_change_files(
    spark: SparkSession,
    source: str,
    target: str,
    scd_types: Collection[int] = (1, 2),
    name: str | None = None,
    max_files: int | None = None,
) -> CdcTables:
    """Apply the JSON change events in ``source``, quarantining invalid lines with the reason."""
    events = parse_changes(stream_lines(spark, source, max_files))
    is_valid = F.col("problem").isNull()
    return capture_changes(events, target, JSON_CHANGES, scd_types, is_valid, name)


def parse_changes(lines: DataFrame) -> DataFrame:
    """Parse JSON change records into typed columns, setting ``problem`` for invalid records."""
    rejection_reason = (
        F.when(F.col(CORRUPT), "not_object")
        .when(F.col("customer_id").isNull(), "no_key")
        .when(F.col("ts_ms").isNull(), "no_sequence")
        .when(F.col("operation").isNull(), "bad_op")
    )
    return (
        parse_lines(lines, _CHANGE_FIELDS)
        .withColumn("operation", map_lookup(OPERATIONS, F.col("op")))
        .withColumn("problem", rejection_reason)
        .drop("op", CORRUPT)
    )
