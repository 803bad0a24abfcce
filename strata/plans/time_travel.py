"""Time travel on versioned tables: snapshot reads, restores, change feeds and retention."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rows import holds, union_labelled
from strata.functions.times import earlier, timestamp_ntz_lit
from strata.jobs import keyed_values, orders, recovery
from strata.jobs.customers import CUSTOMER_CHANGES, NAME_AND_CITY_ONLY
from strata.jobs.keyed_values import SEQUENCE_COLUMN, DEDUP_ORDER_COLUMNS
from strata.operators import change_log, scd
from strata.operators.change_log import VERSION
from strata.operators.joins import null_safe_join
from strata.operators.merge import MergeClause, insert_unmatched, update_matched
from strata.operators.winners import get_max_row_per_key
from strata.sources.deliveries import BATCH_NUM, compute_high_water_marks, list_batches
from strata.sources.feeds import (
    CDC_EVENTS,
    KEYED_TARGET,
    KEYED_UPDATES,
    ORDER_FEED,
    SALES_RAW,
    SPEND_EVENTS,
)
from strata.sources.literals import create_literal_df
from strata.tables import maintenance, row_changes
from strata.tables.cleanup import DEFAULT_RETENTION, delete_where
from strata.tables.commits import NO_VERSION, VersionUnavailable, WriteId
from strata.tables.dimensions import ScdType1Table
from strata.tables.keyed import COMMIT_TIME, KeyedTable
from strata.tables.replicas import sync_replica
from strata.tables.versioned import VersionedTable
from strata.workspace import new_path

log = logging.getLogger(__name__)


def append_time_travel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments at the first version, the latest version and one minute before the latest.

    Each batch commits one version, timestamped with the high-water mark of arrival times. A read
    from before the first commit is rejected and reported as a row of nulls.
    """
    table = VersionedTable(spark, new_path(spark, "payments"), SPEND_EVENTS.schema)
    table.append_deliveries(SPEND_EVENTS.read(spark, data_dir), clock="arrived_at")
    versions = {"version_0": 0, "current": table.version, "one_minute_ago": NO_VERSION}
    try:
        one_minute_ago = earlier(table.head.committed_at, timedelta(minutes=1))
        versions["one_minute_ago"] = table.version_at(one_minute_ago)
    except VersionUnavailable as exc:
        log.warning("%s", exc)

    def count_rows_at(version: int) -> DataFrame:
        if not 0 <= version <= table.version:
            schema = "version bigint, committed_at timestamp_ntz, row_count bigint"
            return create_literal_df(spark, [(None, None, None)], schema)
        return table.read(version).agg(
            F.lit(version).cast("bigint").alias("version"),
            timestamp_ntz_lit(table.commit_of(version).committed_at).alias(
                "committed_at"
            ),
            F.count("*").alias("row_count"),
        )

    return union_labelled(
        "read_as", {name: count_rows_at(v) for name, v in versions.items()}
    )


def state_as_of_version(
    spark: SparkSession, data_dir: str, batch_nums: Sequence[int] = (0, 5)
) -> DataFrame:
    """Commit all batches, then return the customer snapshot as of each batch in ``batch_nums``.

    Each snapshot matches what a reader saw at the time: late-arriving events are excluded, even if
    they have a lower sequence number.
    """
    table = _versioned_customers(spark, data_dir)
    snapshots = {
        batch_num: table.read(table.version_after_delivery(batch_num))
        for batch_num in batch_nums
    }
    return union_labelled("version", snapshots).withColumn(
        "version", F.col("version").cast("bigint")
    )


def state_as_of_timestamp(
    spark: SparkSession, data_dir: str, timestamp: datetime = datetime(2024, 8, 26, 12)
) -> DataFrame:
    """Return a snapshot of the upserted values as of ``timestamp``.

    The version is resolved by commit time, not by when individual updates were sent. A timestamp
    before the first merge returns the initial load.
    """
    table = keyed_values.backfill(
        KEYED_TARGET.read(spark, data_dir),
        KEYED_UPDATES.read(spark, data_dir),
        new_path(spark, "keyed-values"),
    )
    return table.read(table.version_at(timestamp))


def restore_version(spark: SparkSession, data_dir: str, delivery: int = 5) -> DataFrame:
    """Restore the customer table to batch ``delivery``, then reapply the latest batch.

    The restore is a separate commit, so the rolled-back versions stay readable. It also restores
    the tombstones from that version, which continue to block older events.
    """
    events = CDC_EVENTS.read(spark, data_dir)
    table = _versioned_customers(spark, data_dir)
    latest_batch = table.log.head.batch_num
    table.restore(table.version_after_delivery(delivery))
    table.apply(events.filter(F.col(BATCH_NUM) == latest_batch))
    return table.read()


def bad_write_recovery(
    spark: SparkSession, data_dir: str, max_failure_rate: float = 0.1
) -> DataFrame:
    """Load orders without the amount rule, recover, and compare each batch before and after.

    A batch is bad if more than ``max_failure_rate`` of its rows fail the rule. The table is
    restored to just before the first bad batch, and the load resumes with the rule enforced.
    """
    completed_orders = ORDER_FEED.read(spark, data_dir).filter(orders.is_completed())
    table = VersionedTable(spark, new_path(spark, "orders"), ORDER_FEED.schema)
    write_id = WriteId("order-load")
    table.append_deliveries(completed_orders, write_id=write_id)
    stats_before = recovery.audit_deliveries(
        table.read(), orders.AMOUNT_RULE, max_failure_rate
    )
    first_bad_batch = recovery.recover(
        table, completed_orders, write_id, orders.AMOUNT_RULE, max_failure_rate
    )
    stats_after = (
        table.read()
        .groupBy(BATCH_NUM)
        .agg(F.count("*").alias("rows_after"), F.sum("amount").alias("amount_after"))
    )
    return stats_before.join(stats_after, BATCH_NUM, "left").select(
        BATCH_NUM,
        "is_bad",
        holds(F.col(BATCH_NUM) >= F.lit(first_bad_batch)).alias("reloaded"),
        F.col("rows").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        "amount_after",
    )


def pinned_revenue_restatement(
    spark: SparkSession, data_dir: str, delivery: int = 5
) -> DataFrame:
    """Compare monthly revenue between a pinned version and the current version of the silver table.

    Pinning a version makes a published report reproducible; differences come from late-arriving
    orders. Month and region pairs missing from the pinned report are excluded.
    """
    silver = orders.silver_rows(ORDER_FEED.read(spark, data_dir))
    table = VersionedTable(spark, new_path(spark, "silver"), silver.schema)
    table.append_deliveries(silver)

    def build_report(label: str, version: int) -> DataFrame:
        return (
            table.read(version)
            .groupBy(orders.order_month(), "region")
            .agg(
                F.count("*").alias(f"{label}_orders"),
                F.sum("amount").alias(f"{label}_revenue"),
            )
        )

    pinned_report = build_report("pinned", table.version_after_delivery(delivery))
    return null_safe_join(
        pinned_report, build_report("current", table.version), ["order_month", "region"]
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insert, update and delete in the customer table, versioned by batch number.

    An update emits two rows, ``update_preimage`` and ``update_postimage``, and a no-op write emits
    none. Consumers can replicate the table from this feed alone.
    """
    return (
        _versioned_customers(spark, data_dir)
        .change_feed()
        .withColumn("_commit_version", F.col("_commit_batch").cast("bigint"))
        .drop("_commit_timestamp", "_commit_batch")
    )


def keyless_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes in each version of the sales table, which has no primary key.

    Appends each batch, deletes sales without a positive amount, then compacts the table. Duplicate
    rows each get their own change records, and rows that only move between files get none.
    """
    table = VersionedTable(spark, new_path(spark, "sales"), SALES_RAW.schema)
    table.append_deliveries(SALES_RAW.read(spark, data_dir))
    delete_where(table, ~orders.AMOUNT_RULE.passes)
    maintenance.compact(table)
    return row_changes.change_feed(table)


def change_feed_replica(
    spark: SparkSession, data_dir: str, delivery: int = 5
) -> DataFrame:
    """Replicate the customer table as of batch ``delivery``, then sync it from the change feed.

    The second sync writes only the changed customers and leaves the replica equal to the source.
    This is how a downstream team maintains its own copy.
    """
    customers = _versioned_customers(spark, data_dir)
    replica_path = new_path(spark, "customer-replica")
    sync_replica(
        customers, replica_path, until=customers.version_after_delivery(delivery)
    )
    return sync_replica(customers, replica_path).read()


def version_diff(spark: SparkSession, data_dir: str, delivery: int = 5) -> DataFrame:
    """Return customers whose name or city differs between batch ``delivery`` and the latest batch.

    Unlike the change feed, this reports net changes, so reverted changes do not appear. The old or
    new columns are null if the customer is absent from that snapshot.
    """
    events = CDC_EVENTS.read(spark, data_dir)
    return scd.diff_scd1_snapshots(
        events, NAME_AND_CITY_ONLY, F.col(BATCH_NUM) <= delivery
    ).select(
        "customer_id",
        change_log.change_kind().alias("change_kind"),
        *[
            F.col(s)[name].alias(f"{s}_{name}")
            for s in ("old", "new")
            for name in ("name", "city")
        ],
    )


def change_feed_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count customers per city after each batch, using only the change feed.

    A city change counts as a departure from one city and an arrival in another, and a delete counts
    as a departure. A city has a row only for the batches that affected it.
    """
    events = CDC_EVENTS.read(spark, data_dir)
    city_log = scd.build_scd1_change_log(
        events, NAME_AND_CITY_ONLY, F.col(BATCH_NUM)
    ).drop("name")
    city_changes = change_log.row_changes(city_log, ["customer_id"])
    is_arrival = F.col("_change_type").isin("insert", "update_postimage")
    cumulative_window = Window.partitionBy("city").orderBy("version")
    return (
        change_log.to_change_feed(city_changes, ["customer_id"])
        .groupBy(F.col("_commit_version").alias("version"), "city")
        .agg(
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~is_arrival).alias("departures"),
        )
        .withColumn(
            "customers",
            F.sum(F.col("arrivals") - F.col("departures")).over(cumulative_window),
        )
    )


def retention_preview(
    spark: SparkSession, data_dir: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """List the superseded values that pruning the update log would remove, without writing.

    A value expires once the commit that superseded it is at least ``retention`` older than the
    latest commit, because it is no longer visible to any read within the retention period.
    """
    updates = KEYED_UPDATES.read(spark, data_dir)
    batches = list_batches(updates, SEQUENCE_COLUMN)
    commit_times = compute_high_water_marks(batches)[1:]
    expired_batches = [
        (b.number, t)
        for b, t in zip(batches, commit_times)
        if commit_times[-1] - t >= retention
    ]
    entries = get_max_row_per_key(updates, ["id", BATCH_NUM], DEDUP_ORDER_COLUMNS)
    superseded = change_log.find_superseded_entries(
        entries.withColumn(VERSION, F.col(BATCH_NUM)),
        ["id"],
        through=expired_batches[-1][0] if expired_batches else NO_VERSION,
    )
    commits = create_literal_df(
        spark, expired_batches, "superseded_batch int, superseded_at timestamp_ntz"
    )
    return superseded.join(
        commits, F.col("superseded_by") == F.col("superseded_batch")
    ).select("id", BATCH_NUM, "value", *commits.columns)


def retention_prune(
    spark: SparkSession, data_dir: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Prune the stored update log to ``retention`` before its latest commit and return the rest.

    Each id keeps its value as of the cutoff and all later values, so reads within the retention
    period are unchanged. Reads of older versions are rejected after pruning.
    """

    def build_upsert_clauses(target: Column, source: Column) -> list[MergeClause]:
        assignments = {name: source[name] for name in (BATCH_NUM, "value")}
        assignments["committed_at"] = source[COMMIT_TIME]
        return [update_matched(assignments), insert_unmatched(assignments)]

    schema = f"id bigint, {BATCH_NUM} int, value bigint, committed_at timestamp_ntz"
    table = KeyedTable(spark, new_path(spark, "value-log"), schema, ["id"])
    table.merge_deliveries(
        KEYED_UPDATES.read(spark, data_dir),
        build_upsert_clauses,
        DEDUP_ORDER_COLUMNS,
        clock=SEQUENCE_COLUMN,
    )
    table.prune(retention, now=table.log.head.committed_at)
    return change_log.get_live_rows(table.entries())


def _versioned_customers(spark: SparkSession, data_dir: str) -> ScdType1Table:
    events = CDC_EVENTS.read(spark, data_dir)
    table = ScdType1Table(new_path(spark, "customers"), events, CUSTOMER_CHANGES)
    table.apply_deliveries(events)
    return table
