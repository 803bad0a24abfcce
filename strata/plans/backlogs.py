"""Streams that process one batch at a time, with a report or table maintenance after each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rows import union_labelled
from strata.functions.times import earlier, timestamp_ntz_lit
from strata.jobs import keyed_values, payments
from strata.jobs.medallion import OrderLayers
from strata.sources.backlog import CatchUpPolicy, BacklogStep
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import KEYED_TARGET, KEYED_UPDATES, ORDER_FEED, SPEND_EVENTS
from strata.sources.landing import stream_rows
from strata.sources.literals import create_literal_df
from strata.tables.cleanup import DEFAULT_RETENTION
from strata.tables.keyed import KeyedTable
from strata.tables.maintenance import describe
from strata.tables.row_changes import change_feed
from strata.tables.versioned import VersionedTable
from strata.workspace import new_path


def backlog_catch_up(
    spark: SparkSession, data_dir: str, batches_per_step: int = 1
) -> DataFrame:
    """Run the silver, upsert and window jobs once on a full backlog, and report each step.

    Each row has the step's input row count, the remaining backlog, and the target table's row count
    and total after the step. Each step is committed, so a restarted job reprocesses at most one.
    """
    target = new_path(spark, "backlogs")

    def run_silver_job(policy: CatchUpPolicy) -> DataFrame:
        layers = OrderLayers(spark, f"{target}/orders", pace=policy)
        layers.refine_silver(
            stream_rows(spark, ORDER_FEED.as_source(data_dir), ORDER_FEED.schema)
        )
        return change_feed(layers.silver).withColumn("measure", F.col("amount"))

    def run_upsert_job(policy: CatchUpPolicy) -> DataFrame:
        source = KEYED_UPDATES.as_source(data_dir)
        path = f"{target}/values"
        initial_df = KEYED_TARGET.read(spark, data_dir)
        table = keyed_values.run_upserts(
            spark, source, path, pace=policy, initial=initial_df
        )
        return table.change_feed().withColumn(
            "measure", F.col("value").cast("decimal(20)")
        )

    def run_window_job(policy: CatchUpPolicy) -> DataFrame:
        source = SPEND_EVENTS.as_source(data_dir)
        path = f"{target}/spend"
        table = payments.close_spend_windows_by_delivery(spark, source, path, policy)
        return change_feed(table).withColumn("measure", F.col("total_amount"))

    jobs = {
        "silver": run_silver_job,
        "upsert": run_upsert_job,
        "windows": run_window_job,
    }
    reports = {
        name: _run_and_report_steps(job, batches_per_step) for name, job in jobs.items()
    }
    return union_labelled("job", reports)


def scheduled_upkeep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates batch by batch, compacting and vacuuming the table after each.

    Metrics are collected after each maintenance run: total rows, rows written by the merge, rows in
    the snapshot from a week earlier (which must still be readable), active files, and files removed
    by the vacuum.
    """
    report_rows = []

    def run_maintenance(step: BacklogStep, table: KeyedTable) -> None:
        num_vacuumed = keyed_values.compact_and_vacuum(table)
        now = table.merge_time
        is_fresh = F.col("updated_at") == timestamp_ntz_lit(now)
        counts = table.read().agg(F.count("*"), F.count_if(is_fresh)).first()
        week_ago_rows = table.read(
            table.version_at(earlier(now, DEFAULT_RETENTION))
        ).count()
        num_files = describe(table.log).num_files
        report_rows.append(
            (step.last_delivery, now, *counts, week_ago_rows, num_files, num_vacuumed)
        )

    source = KEYED_UPDATES.as_source(data_dir)
    target = new_path(spark, "keyed-values")
    initial_df = KEYED_TARGET.read(spark, data_dir)
    keyed_values.run_upserts(
        spark,
        source,
        target,
        pace=CatchUpPolicy(1, run_maintenance),
        initial=initial_df,
    )
    schema = f"""{BATCH_NUM} int, committed_at timestamp_ntz, table_rows bigint, fresh_rows bigint,
        week_ago_rows bigint, num_files bigint, cleared_files bigint"""
    return create_literal_df(spark, report_rows, schema)


def _run_and_report_steps(
    job: Callable[[CatchUpPolicy], DataFrame], batches_per_step: int
) -> DataFrame:
    """Run a job that returns its table's change feed, and compute running totals at each step.

    Using the change feed reads the table only once, regardless of the number of steps.
    """
    steps = []

    def record_step(step: BacklogStep, table: VersionedTable | KeyedTable) -> None:
        steps.append(
            (step.last_delivery, step.input_rows, step.waiting_rows, table.version)
        )

    def running_sum(col_name: str) -> Column:
        return F.sum(col_name).over(Window.orderBy("_commit_version"))

    changes_df = job(CatchUpPolicy(batches_per_step, record_step))
    sign = F.when(
        F.col("_change_type").isin("insert", "update_postimage"), 1
    ).otherwise(-1)
    version_deltas_df = changes_df.groupBy("_commit_version").agg(
        F.sum(sign).alias("rows"),
        F.sum(F.when(F.col("measure").isNotNull(), sign)).alias("measures"),
        F.sum(sign * F.col("measure")).alias("total"),
    )
    schema = f"{BATCH_NUM} int, input_rows bigint, waiting_rows bigint, _commit_version bigint"
    return (
        create_literal_df(changes_df.sparkSession, steps, schema)
        .unionByName(version_deltas_df, allowMissingColumns=True)
        .select(
            BATCH_NUM,
            "input_rows",
            "waiting_rows",
            F.coalesce(running_sum("rows"), F.lit(0)).alias("table_rows"),
            F.when(
                running_sum("measures") > 0, running_sum("total").cast("double")
            ).alias("table_total"),
        )
        .dropna(subset=BATCH_NUM)
    )
