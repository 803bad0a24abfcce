"""Medallion pipelines that process orders through the bronze, silver and gold layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rows import map_lookup, sum_or_zero, union_labelled
from strata.jobs import corrections, medallion, orders
from strata.jobs.medallion import OrderLayers
from strata.operators.change_log import DELETE, INSERT
from strata.operators.joins import null_safe_join
from strata.operators.winners import get_max_row_per_key
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import ORDER_FEED, ORDER_LANDING
from strata.sources.json_lines import CORRUPT, infer_field_types
from strata.sources.landing import (
    RAW_LINE,
    land_lines,
    land_rows,
    landing_folder,
    split_after_batch,
    stream_rows,
    with_source_file,
)
from strata.streaming.sinks import route_stream
from strata.tables.quality_gate import ExpectationFailed
from strata.tables.row_changes import change_feed
from strata.tables.versioned import VersionedTable
from strata.workspace import new_path

log = logging.getLogger(__name__)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed through all three layers and return the gold table.

    This job feeds the revenue dashboards. Bronze keeps every row, silver keeps completed orders
    with a positive amount, and gold has one row per customer and region. Orders are not
    deduplicated; see :func:`silver_orders_dedup` for the alternative.
    """
    return _run_medallion_pipeline(spark, data_dir).gold.read().drop("gold_computed_at")


def medallion_layer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job and report each layer's contents and the rows its rules dropped or flagged.

    Use it as the first check after a run. It is built from the stored tables and rule metrics. A
    row that violates two rules counts as both dropped and flagged. Layers that have received no
    rows are omitted.
    """
    return _run_medallion_pipeline(spark, data_dir).report()


def medallion_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON files through all layers, stopping at the first batch that violates the key rule.

    Lines that are not JSON objects stay in bronze. A completed order without a valid ``order_id``
    fails the job at its batch. The failure is logged instead of raised, so that the result shows
    what consumers of gold would see afterwards.
    """
    target = new_path(spark, "order-files")
    with landing_folder(spark) as landing_dir:
        land_lines(ORDER_LANDING.read(spark, data_dir), landing_dir)
        try:
            medallion.run_order_files(spark, landing_dir, target)
        except ExpectationFailed as exc:
            log.warning("the order job stopped: %s", exc)
    return OrderLayers(spark, target).gold.read().drop("gold_computed_at")


def fail_gate_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job, resume it after a key rule failure, and return the gold table.

    The second run drops orders without a key. It restarts at the failed batch and reads it from
    bronze, so no file is parsed again and no order is double-counted.
    """
    target = new_path(spark, "order-files")
    with landing_folder(spark) as landing_dir:
        land_lines(ORDER_LANDING.read(spark, data_dir), landing_dir)
        try:
            layers = medallion.run_order_files(spark, landing_dir, target)
        except ExpectationFailed as exc:
            log.warning("resuming the order job, which stopped: %s", exc)
            layers = medallion.run_order_files(
                spark, landing_dir, target, rules=orders.RESUME_RULES
            )
    return layers.gold.read().drop("gold_computed_at")


def stream_restore_rerun(
    spark: SparkSession, data_dir: str, last_good_batch: int = 5
) -> DataFrame:
    """Restore silver to roll back a run that skipped the amount rule, then rerun and return gold.

    The next regular run reloads the rolled-back rows from bronze, so no data is redelivered.
    ``undone_orders`` and ``reloaded_orders`` count those rows, using the silver change feed.
    """
    target = new_path(spark, "orders")
    faulty_rules = [rule for rule in orders.SILVER_RULES if rule != orders.AMOUNT_RULE]
    earlier_df, later_df = split_after_batch(
        ORDER_FEED.read(spark, data_dir), last_good_batch
    )
    with landing_folder(spark) as landing_dir:
        land_rows(earlier_df, landing_dir)
        good_silver = medallion.run_order_feed(spark, landing_dir, target).silver
        land_rows(later_df, landing_dir)
        faulty_silver = medallion.run_order_feed(
            spark, landing_dir, target, rules=faulty_rules
        ).silver
        faulty_silver.restore(good_silver.version)
        layers = medallion.run_order_feed(spark, landing_dir, target)
    change_types = {"undone_orders": DELETE, "reloaded_orders": INSERT}
    recovery_df = (
        change_feed(layers.silver, first=faulty_silver.version)
        .groupBy(*orders.GOLD_KEYS)
        .agg(
            *[
                F.count_if(F.col("_change_type") == op).alias(name)
                for name, op in change_types.items()
            ]
        )
    )
    gold_df = layers.gold.read().drop("gold_computed_at")
    return null_safe_join(gold_df, recovery_df, orders.GOLD_KEYS, "left").fillna(
        0, list(change_types)
    )


def order_corrections_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into silver with one row per order, applying each correction to gold.

    Each order takes its values from its latest batch. ``retractions`` counts how often an order
    included in a gold row was withdrawn, moved to another group or had its amount changed.
    """
    source = ORDER_FEED.as_source(data_dir)
    target = new_path(spark, "corrected-orders")
    tables = corrections.run_order_corrections(spark, source, target)
    return tables.gold.read().drop("gold_computed_at")


def bronze_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed lines into bronze, storing each raw line alongside its typed fields.

    Nothing is dropped, so parsing errors can always be fixed by reprocessing bronze. A line that is
    not a single JSON object is marked ``corrupt``; a type mismatch nulls only the affected field.
    """
    layers = OrderLayers(spark, new_path(spark, "bronze-lines"))
    lines_df = stream_rows(
        spark, ORDER_LANDING.as_source(data_dir), ORDER_LANDING.schema
    )
    bronze_df = layers.ingest_bronze(
        orders.parse_orders(with_source_file(lines_df))
    ).read()
    return bronze_df.select(
        "line_id", "file_name", RAW_LINE, CORRUPT, *orders.ORDER_FIELDS
    )


def landed_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed order field and JSON type against the schema, and report its first batch.

    Parsing silently discards unknown and mistyped fields, so this check is needed to detect schema
    drift. Only top-level fields are checked, and a JSON null matches every declared type.
    """
    declared_types = {
        name: json_type for name, (_, json_type) in orders.ORDER_FIELDS.items()
    }
    declared_type = map_lookup(declared_types, F.col("field_name"))
    drift_status = (
        F.when(declared_type.isNull(), "new_field")
        .when(F.col("json_type").isin(declared_type, "null"), "ok")
        .otherwise("wrong_type")
    )
    return (
        infer_field_types(ORDER_LANDING.read_for_parsing(spark, data_dir))
        .groupBy("field_name", "json_type")
        .agg(F.count("*").alias("line_count"), F.min(BATCH_NUM).alias("first_batch"))
        .withColumn("verdict", drift_status)
    )


def silver_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders through the quality gate and return silver with unknown regions flagged.

    Each run reads only new bronze rows. Orders that are not completed or have no positive amount
    are filtered out, and the quality gate stores metrics for every rule.
    """
    layers = OrderLayers(spark, new_path(spark, "silver"))
    layers.refine_silver(
        stream_rows(spark, ORDER_FEED.as_source(data_dir), ORDER_FEED.schema)
    )
    is_region_known = orders.REGION_RULE.passes.alias("region_known")
    return layers.silver.read().select(*orders.ORDER_COLUMNS, is_region_known)


def silver_orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver deduplicated by ``order_id``, with each order's input row count in ``copies``.

    The row from the latest batch is kept, and cancellations take precedence within a batch.
    Deduplication runs before filtering; otherwise an order cancelled later would still count.
    """
    orders_df = orders.add_withdrawn_flag(ORDER_FEED.read(spark, data_dir))
    order_by = [BATCH_NUM, *orders.DEDUP_ORDER_COLUMNS]
    latest_df = get_max_row_per_key(
        orders_df, ["order_id"], order_by, F.count("*").alias("copies")
    )
    return orders.silver_rows(latest_df).drop("withdrawn")


def multi_sink_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route an order stream to three tables by outcome; return their union, labelled by ``sink``.

    Every order is written to exactly one of ``not_completed``, ``rejected`` and ``silver``, even if
    the job crashes between writes.
    """
    target = new_path(spark, "order-sinks")
    sinks = {
        name: VersionedTable(spark, f"{target}/{name}", ORDER_FEED.schema)
        for name in orders.FATES
    }
    stream_df = stream_rows(spark, ORDER_FEED.as_source(data_dir), ORDER_FEED.schema)
    route_stream(stream_df, orders.classify_order(), sinks, f"{target}/checkpoint")
    return union_labelled("sink", {name: table.read() for name, table in sinks.items()})


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row counts across bronze, silver and gold.

    Filtered, dropped and silver rows add up to the bronze rows, so missing orders can be traced.
    Flagged rows are included in silver; ``gold_groups`` is the number of gold rows that the batch
    contributes to.
    """
    outcome = orders.classify_order()
    is_silver = outcome == orders.SILVER
    metrics = {
        "bronze_rows": F.count("*"),
        "filtered_rows": F.count_if(outcome == orders.NOT_COMPLETED),
        "dropped_rows": F.count_if(outcome == orders.REJECTED),
        "silver_rows": F.count_if(is_silver),
        "flagged_rows": F.count_if(is_silver & ~orders.REGION_RULE.passes),
        "silver_revenue": sum_or_zero(F.when(is_silver, F.col("amount"))),
    }
    return (
        ORDER_FEED.read(spark, data_dir)
        .groupBy(BATCH_NUM, *orders.GOLD_KEYS)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .groupBy(BATCH_NUM)
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.count_if(F.col("silver_rows") > 0).alias("gold_groups"),
        )
    )


def _run_medallion_pipeline(spark: SparkSession, data_dir: str) -> OrderLayers:
    source = ORDER_FEED.as_source(data_dir)
    return medallion.run_order_feed(spark, source, new_path(spark, "orders"))
