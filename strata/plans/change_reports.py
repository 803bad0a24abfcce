"""Reports on customer CDC events: location history and feed quality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rows import holds, sum_or_zero
from strata.functions.times import period_start
from strata.jobs.customers import CUSTOMER_CHANGES
from strata.operators import scd
from strata.operators.scans import KeyedScan
from strata.operators.scd import DELETED, SEQUENCE
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import CDC_EVENTS

REPORTING_DATES = (date(2024, 3, 31), date(2024, 6, 30))


def customer_city_on_date(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = REPORTING_DATES
) -> DataFrame:
    """Return each customer's name and city as of the end of each date, in a single aggregation.

    Of the changes with an event time on or before a date, the one with the highest sequence number
    is used. Customers who were deleted or not yet known on a date have no row for it.
    """

    def latest_change_as_of(as_of: date) -> Column:
        change = F.struct(SEQUENCE, DELETED, "name", "city")
        latest_change = F.max(F.when(F.col("event_time").cast("date") <= as_of, change))
        return F.struct(F.lit(as_of).alias("as_of"), latest_change.alias("change"))

    return (
        scd.counted(_read_customer_changes(spark, data_dir), CUSTOMER_CHANGES)
        .groupBy("customer_id")
        .agg(F.array(*map(latest_change_as_of, dates)).alias("on_dates"))
        .select("customer_id", F.inline("on_dates"))
        .select("as_of", "customer_id", "change.*")
        .filter(~F.col(DELETED))
        .select(
            "as_of",
            "customer_id",
            "name",
            "city",
            F.col(SEQUENCE).alias("sequence_num"),
        )
    )


def city_changes_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between non-null cities per quarter, excluding reinserts after a delete.

    Changes are compared in sequence order and counted in the quarter of their event time, which
    may be null. Cities are compared exactly, so any difference in spelling counts as a change.
    """
    changes_df = _read_customer_changes(spark, data_dir)
    scan = CUSTOMER_CHANGES.scan(changes_df)
    active_city = F.when(~F.col(DELETED), F.col("city"))
    return (
        scan.previous(
            scan.break_ties(changes_df, [DELETED]), "earlier_home", active_city
        )
        .filter(active_city != F.col("earlier_home"))
        .groupBy(period_start("event_time", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def cdc_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted customers, with the number of stale events ignored after the delete arrived.

    Events are pre-aggregated to one row per customer and batch to bound the window partition size.
    """
    customer_window = Window.partitionBy("customer_id")
    is_final_delete = F.col("last_delete") == F.max("last_sequence").over(
        customer_window
    )
    is_after_delete = F.col(BATCH_NUM) > F.col("deleted_batch")
    return (
        _read_customer_changes(spark, data_dir, F.col(BATCH_NUM))
        .groupBy("customer_id", BATCH_NUM)
        .agg(
            F.max(SEQUENCE).alias("last_sequence"),
            F.max(F.when(F.col(DELETED), F.col(SEQUENCE))).alias("last_delete"),
            F.count_if(~F.col(DELETED)).alias("writes"),
        )
        .withColumn("deleted_in", F.when(is_final_delete, F.col(BATCH_NUM)))
        .withColumn("deleted_batch", F.min("deleted_in").over(customer_window))
        .filter(F.col("deleted_batch").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("last_sequence").alias("deleted_sequence"),
            F.min("deleted_batch").alias("deleted_batch"),
            sum_or_zero(F.when(is_after_delete, F.col("writes"))).alias(
                "blocked_events"
            ),
            (F.sum("writes") > 0).alias("ever_written"),
        )
    )


def cdc_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-order, out-of-order and duplicate events per batch.

    This measures how much the feed relies on sequence numbers. A change is counted in the batch
    where it first arrived, and is out of order if an earlier batch had a higher sequence number for
    the same customer.
    """
    events_df = CDC_EVENTS.read(spark, data_dir).select(
        "customer_id", F.bitwise_not("sequence_num").alias("newest_first"), BATCH_NUM
    )
    scan = KeyedScan.fit(events_df, ["customer_id"], ["newest_first", BATCH_NUM])
    arrivals_df = scan.group_ties(events_df).agg(F.count("*").alias("rows"))
    arrivals_df = scan.previous(arrivals_df, "change_before", F.col("newest_first"))
    arrivals_df = scan.running_min(
        arrivals_df, "first_delivery_since", F.col(BATCH_NUM)
    )
    is_first_arrival = ~F.col("newest_first").eqNullSafe(F.col("change_before"))
    is_out_of_order = F.col("first_delivery_since") < F.col(BATCH_NUM)
    return (
        arrivals_df.groupBy(BATCH_NUM)
        .agg(
            F.sum("rows").alias("event_rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if(is_first_arrival & ~is_out_of_order).alias("in_order"),
            F.count_if(is_first_arrival & is_out_of_order).alias("out_of_order"),
        )
        .withColumn(
            "repeats", F.col("event_rows") - F.col("in_order") - F.col("out_of_order")
        )
    )


def cdc_operation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by operation and prior customer state, marking which transitions are expected.

    CDC processing accepts operations in any order, which hides gaps in the feed. Many inserts for
    existing customers, or updates for missing ones, indicate that events were lost.
    """
    changes_df = _read_customer_changes(spark, data_dir, F.col("operation"))
    scan = CUSTOMER_CHANGES.scan(changes_df)
    states_df = scan.group_ties(changes_df).agg(
        F.collect_set(F.struct("operation")).alias("operations"),
        F.when(F.bool_or(DELETED), "deleted").otherwise("live").alias("state"),
    )
    operation = F.col("operation")
    was_live = F.col("prior_state") == "live"
    is_expected = F.when(was_live, operation.isin("UPDATE", "DELETE")).otherwise(
        operation == "INSERT"
    )
    return (
        scan.previous(states_df, "prior_state", F.col("state"))
        .select("customer_id", F.inline("operations"), "prior_state")
        .fillna({"prior_state": "absent"})
        .groupBy("operation", "prior_state")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("expected", holds(is_expected))
    )


def _read_customer_changes(
    spark: SparkSession, data_dir: str, *extra_cols: Column
) -> DataFrame:
    return CUSTOMER_CHANGES.changes(CDC_EVENTS.read(spark, data_dir), *extra_cols)
