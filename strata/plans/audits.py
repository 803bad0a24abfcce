"""Audit queries over table commit histories and the pipeline run event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.metrics import count_metric
from strata.functions.rows import sum_or_zero
from strata.functions.times import period_start
from strata.operators.reachability import find_shortest_paths, find_reachable_nodes
from strata.operators.scans import KeyedScan
from strata.sources.feeds import COMMIT_LOG, RUN_EVENTS

WRITE_OPERATIONS = ("WRITE", "STREAMING UPDATE", "MERGE")


def delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize DELETE commits with their deleted row counts and time range.

    Returns one row per table and user. Commits without a valid row count metric are counted in
    ``unknown_counts``, which shows when ``deleted_rows`` may be an undercount.
    """
    deleted = F.col("deleted")
    return (
        COMMIT_LOG.read(spark, data_dir)
        .filter(F.col("operation") == "DELETE")
        .withColumn("deleted", count_metric("numDeletedRows"))
        .groupBy("table_id", "user_name")
        .agg(
            F.count("*").alias("deletes"),
            F.sum(deleted).alias("deleted_rows"),
            F.count_if(deleted.isNull()).alias("unknown_counts"),
            F.min("committed_at").alias("first_at"),
            F.max("committed_at").alias("last_at"),
            F.max("version").alias("last_version"),
        )
    )


def history_operation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume metrics, the latest commit and the commits since it, by table and operation.

    A high ``commits_since`` for OPTIMIZE or VACUUM means maintenance is overdue. A metric is null
    if no commit reported it.
    """
    commits = COMMIT_LOG.read(spark, data_dir).withColumns(
        {
            "output_rows": count_metric("numOutputRows"),
            "files_added": count_metric("numAddedFiles"),
            "files_removed": count_metric("numRemovedFiles"),
            "newest_first": F.bitwise_not("version"),
        }
    )
    scan = KeyedScan.fit(commits, ["table_id"], ["newest_first"])
    return (
        scan.running_sum(commits, "age", F.lit(1))
        .groupBy("table_id", "operation")
        .agg(
            F.count("*").alias("commits"),
            *[
                F.sum(name).alias(name)
                for name in ("output_rows", "files_added", "files_removed")
            ],
            F.max("version").alias("last_version"),
            F.max_by("committed_at", "version").alias("last_at"),
            F.max_by("user_name", "version").alias("last_user"),
            (F.min("age") - 1).alias("commits_since"),
        )
    )


def suspect_commits(
    spark: SparkSession,
    data_dir: str,
    factor: int = 10,
    lookback: int = 10,
    min_writes: int = 5,
) -> DataFrame:
    """Find writes with anomalous row counts, along with the version to restore.

    Duplicated and nearly empty loads are typical signs of a bad run. A write is flagged if it is
    more than ``factor`` times larger or smaller than the median of up to ``lookback`` previous
    writes to its table. At least ``min_writes`` previous writes are required.
    """
    commits = COMMIT_LOG.read(spark, data_dir)
    scan = KeyedScan.fit(commits, ["table_id"], ["version"])
    rows_written = F.when(
        F.col("operation").isin(*WRITE_OPERATIONS), count_metric("numOutputRows")
    )
    row_count = F.col("output_rows")
    median = F.col("usual_rows")
    recent_counts = F.col("recent")
    commits = commits.withColumn("output_rows", rows_written)
    writes = scan.previous(commits, "restore_to", F.col("version")).filter(
        row_count.isNotNull()
    )
    middle_values = [
        F.get(recent_counts, ((F.size(recent_counts) - offset) / 2).cast("int"))
        for offset in (0, 1)
    ]
    return (
        scan.trailing(writes, "recent", row_count, lookback)
        .filter(F.size(recent_counts) >= min_writes)
        .withColumn("recent", F.sort_array(recent_counts))
        .withColumn("usual_rows", sum(middle_values) / 2)
        .filter((row_count > factor * median) | (row_count * factor < median))
        .select(
            "table_id",
            "version",
            "committed_at",
            "user_name",
            row_count,
            median,
            "restore_to",
        )
    )


def event_log_flow_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time range, volume, rule violations and final status per run and table.

    Duplicate events are counted once. A flow that never finished reports the status of its latest
    event.
    """
    failure_counts = F.array_compact("expectations.failed")
    violations = F.aggregate(
        failure_counts, F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    metric_cols = ("rows_written", "bytes_written", "violations")
    return (
        _read_progress_events(spark, data_dir)
        .withColumn("violations", violations)
        .select("event_id", "run_id", "table_id", "logged_at", "status", *metric_cols)
        .distinct()
        .groupBy("run_id", "table_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            *[sum_or_zero(name).alias(name) for name in metric_cols],
            F.max_by("status", F.struct("logged_at", "event_id")).alias("final_status"),
        )
    )


def event_log_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly failure rate per table and rule, along with the previous week's rate.

    Feeds a data quality dashboard. Weeks start on Monday, weeks without events are skipped, and
    duplicate events are counted once.
    """
    week = period_start("logged_at", "week").alias("week_start")
    rule_window = Window.partitionBy("table_id", "rule_name").orderBy("week_start")
    return (
        _read_progress_events(spark, data_dir)
        .filter(F.size("expectations") > 0)
        .select("event_id", "table_id", week, "expectations")
        .distinct()
        .select("table_id", "week_start", F.inline("expectations"))
        .filter(F.col("name").isNotNull())
        .groupBy("table_id", F.col("name").alias("rule_name"), "week_start")
        .agg(
            sum_or_zero("passed").alias("passed"), sum_or_zero("failed").alias("failed")
        )
        .withColumn(
            "failure_rate", F.try_divide("failed", F.col("passed") + F.col("failed"))
        )
        .withColumn("previous_rate", F.lag("failure_rate").over(rule_window))
    )


def lineage_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's transitive downstream tables, which must be rerun after a bad write.

    Lineage edges come from the inputs declared by runs, and ``hops`` is the shortest path length.
    Cycles are allowed, but no table is listed as downstream of itself.
    """
    edges = _read_lineage_edges(spark, data_dir).toDF("table_id", "downstream_table_id")
    return find_shortest_paths(edges, *edges.columns)


def failed_run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are stale because their latest load, or that of an upstream table, failed.

    Each row gives the nearest failed table, where the repair should start, and its distance in
    ``hops``. A failed table references itself.
    """
    last_event = F.max(F.struct("logged_at", "event_id", "run_id", "status"))
    failed_tables = (
        _read_progress_events(spark, data_dir)
        .groupBy("table_id")
        .agg(last_event.alias("last"))
        .filter(F.col("last.status") == "FAILED")
        .select(
            "table_id",
            F.col("table_id").alias("failed_table_id"),
            F.col("last.run_id").alias("failed_run_id"),
            F.col("last.logged_at").alias("failed_at"),
        )
    )
    return find_reachable_nodes(
        failed_tables,
        _read_lineage_edges(spark, data_dir),
        "input_table_id",
        "table_id",
    )


def _read_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    definitions = RUN_EVENTS.read(spark, data_dir).filter(
        F.col("event_type") == "flow_definition"
    )
    return definitions.select("input_table_id", "table_id")


def _read_progress_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return RUN_EVENTS.read(spark, data_dir).filter(
        (F.col("event_type") == "flow_progress") & F.col("table_id").isNotNull()
    )
