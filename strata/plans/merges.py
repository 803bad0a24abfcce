"""Upserts, merges and deletes on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.metrics import count_metric
from strata.jobs import keyed_values
from strata.jobs.customers import CUSTOMER_CHANGES, NAME_AND_CITY_ONLY
from strata.jobs.keyed_values import SEQUENCE_COLUMN, DEDUP_ORDER_COLUMNS, set_value
from strata.operators import scd
from strata.operators.change_log import ACTION, VERSION, is_live
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import CDC_EVENTS, KEYED_TARGET, KEYED_UPDATES, SALES_RAW
from strata.tables.cleanup import delete_keys
from strata.tables.dimensions import ScdType1Table
from strata.tables.maintenance import create_clustered
from strata.workspace import new_path


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates into the target table, with one commit per batch.

    The most recently sent value per id wins within a batch, and later batches always overwrite
    earlier ones. ``ingested_at`` and ``updated_at`` are the commit timestamps of an id's insert and
    latest write, respectively. Rows are never deleted.
    """
    target_path = new_path(spark, "keyed-values")
    keyed_values.get_or_create_values_table(
        spark, target_path, KEYED_TARGET.read(spark, data_dir)
    )
    return keyed_values.run_upserts(
        spark, KEYED_UPDATES.as_source(data_dir), target_path
    ).read()


def merge_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates in one commit and return the table with each row's merge action.

    The most recently sent value per id wins, regardless of batch. ``merge_action`` is
    ``insert``, ``update`` or ``keep``.
    """
    target_path = new_path(spark, "keyed-values")
    table = keyed_values.get_or_create_values_table(
        spark, target_path, KEYED_TARGET.read(spark, data_dir)
    )
    updates = KEYED_UPDATES.read(spark, data_dir).drop(BATCH_NUM)
    row_count, max_sent_at = updates.agg(F.count("*"), F.max(SEQUENCE_COLUMN)).first()
    table.merge(
        updates,
        set_value,
        DEDUP_ORDER_COLUMNS,
        committed_at=max_sent_at,
        source_rows=row_count,
    )
    action = F.when(F.col(VERSION) == table.version, F.col(ACTION)).otherwise("keep")
    return table.state().withColumn("merge_action", action).drop(ACTION, VERSION)


def merge_with_deletes(
    spark: SparkSession, data_dir: str, cutoff_batch: int = 5
) -> DataFrame:
    """Load CDC events through ``cutoff_batch``, then merge the remaining backlog in one commit.

    A customer's backlog is skipped as ``stale`` unless it is newer than the stored record.
    Otherwise ``merge_action`` is ``insert``, ``update`` or ``delete``, ``ignore`` for a delete of
    an absent customer, or ``keep`` for a customer without a backlog.
    """
    events = CDC_EVENTS.read(spark, data_dir)
    backlog = events.filter(F.col(BATCH_NUM) > cutoff_batch)
    table = ScdType1Table(new_path(spark, "customers"), events, NAME_AND_CITY_ONLY)
    table.apply(events.filter(F.col(BATCH_NUM) <= cutoff_batch))
    table.apply(backlog, stored_wins_ties=True)

    backlog_keys = backlog.select(
        "customer_id", F.lit(True).alias("in_backlog")
    ).distinct()
    action = (
        F.when(F.col(VERSION) == table.version, F.col(ACTION))
        .when(F.col("in_backlog"), "stale")
        .otherwise("keep")
    )
    return (
        table.state()
        .join(backlog_keys, "customer_id", "left")
        .select(
            "customer_id",
            action.alias("merge_action"),
            is_live(F.col(ACTION)).alias("is_live"),
            "name",
            "city",
        )
    )


def upsert_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's merge history with source, inserted and updated row counts.

    Each batch has one commit, so missing or duplicate loads are visible. Counts come from metrics
    recorded at write time; the report does not scan the table.
    """
    table = keyed_values.backfill(
        KEYED_TARGET.read(spark, data_dir),
        KEYED_UPDATES.read(spark, data_dir),
        new_path(spark, "keyed-values"),
    )
    merges = table.history().filter(F.col("operation") == "MERGE")
    return merges.select(
        "version",
        BATCH_NUM,
        "committed_at",
        "operation",
        count_metric("numSourceRows").alias("source_rows"),
        count_metric("numInsertedRows").alias("inserted_rows"),
        count_metric("numUpdatedRows").alias("updated_rows"),
        count_metric("numTableRows").alias("table_rows"),
    )


def delete_erased_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove deleted customers' sales in one audited commit and return the remaining rows.

    A customer is deleted only if their latest CDC event is a delete. Sales without a known customer
    are retained. The history records the user and deleted row count; older versions retain the rows
    until vacuumed. The table is clustered by customer, so only affected ranges are rewritten.
    """
    sales_df = SALES_RAW.read(spark, data_dir)
    size_bytes = SALES_RAW.size_bytes(spark, data_dir)
    table = create_clustered(
        sales_df, new_path(spark, "sales"), ["customer_id"], size_bytes
    )
    delete_keys(
        table, scd.deleted_keys(CDC_EVENTS.read(spark, data_dir), CUSTOMER_CHANGES)
    )
    return table.read()
