"""Data quality checks and reports for orders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.jobs import orders
from strata.operators.expectations import rule_counts, violations
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import ORDER_FEED, ORDER_LANDING
from strata.sources.landing import RAW_LINE
from strata.tables.commits import WriteId
from strata.tables.quality_gate import ExpectationFailed, QualityGate
from strata.tables.versioned import VersionedTable, replace_table
from strata.workspace import materialize, new_path

log = logging.getLogger(__name__)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed orders that pass and fail each rule, without enforcing the rules.

    Returns one row per rule, even for empty input. Every rule is evaluated against all completed
    orders, so the counts are independent of rule order.
    """
    return rule_counts(_read_completed_orders(spark, data_dir), orders.SILVER_RULES)


def expectation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine completed orders that violate a rule, with failure reasons for review.

    ``dropped`` distinguishes orders excluded from revenue from those that are only flagged.
    """
    invalid_orders = violations(
        _read_completed_orders(spark, data_dir), orders.SILVER_RULES
    )
    return replace_table(invalid_orders, new_path(spark, "quarantine")).read()


def expectation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's failure rate, previous rate and cumulative failure count per batch.

    A spike suggests one bad batch; a steady increase suggests source drift. Batches without
    completed orders are omitted.
    """
    counts = rule_counts(
        _read_completed_orders(spark, data_dir), orders.SILVER_RULES, by=[BATCH_NUM]
    )
    rule_window = Window.partitionBy("rule_name").orderBy(BATCH_NUM)
    checked_count = F.col("passed") + F.col("failed")
    failure_rate = F.col("failed") / checked_count
    return counts.select(
        BATCH_NUM,
        "rule_name",
        checked_count.alias("checked"),
        "failed",
        failure_rate.alias("failure_rate"),
        F.lag(failure_rate).over(rule_window).alias("previous_rate"),
        F.sum("failed").over(rule_window).alias("failed_so_far"),
    )


def expectation_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed orders until a batch violates the key rule, and report each file's outcome.

    Batches are loaded atomically. Each file inherits its batch's ``outcome``: ``loaded``,
    ``failed`` or ``not_run``. Violations are also counted in later files so they can all be
    fixed before the next run.
    """
    target_path = new_path(spark, "gated-orders")
    parsed = orders.parse_orders(ORDER_LANDING.read_for_parsing(spark, data_dir)).drop(
        RAW_LINE
    )
    staged_orders = materialize(parsed, "parsed-orders")
    table = VersionedTable(spark, f"{target_path}/orders", staged_orders.schema)
    gate = QualityGate(table, [orders.KEY_RULE], f"{target_path}/rule_counts")
    is_completed = orders.is_completed()
    outcome = F.lit("loaded")
    try:
        gate.load(staged_orders.filter(is_completed), WriteId("landed-orders"))
    except ExpectationFailed as exc:
        log.warning("the load stopped: %s", exc)
        outcome = (
            F.when(F.col(BATCH_NUM) == exc.delivery, "failed")
            .when(F.col(BATCH_NUM) > exc.delivery, "not_run")
            .otherwise(outcome)
        )
    return (
        staged_orders.groupBy(BATCH_NUM, "file_name")
        .agg(
            F.count_if(is_completed).alias("checked_lines"),
            F.count_if(is_completed & ~orders.KEY_RULE.passes).alias("violations"),
        )
        .withColumn("outcome", outcome)
    )


def unknown_region_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue and customers for each unrecognized region in silver.

    Region values are not normalized, so new markets can be distinguished from typos. Nulls
    and empty strings are grouped separately.
    """
    silver = orders.silver_rows(ORDER_FEED.read(spark, data_dir))
    return (
        silver.filter(~orders.REGION_RULE.passes)
        .groupBy("region")
        .agg(
            F.count("*").alias("orders"),
            F.sum("amount").alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
            F.min(BATCH_NUM).alias("first_batch"),
            F.max(BATCH_NUM).alias("last_batch"),
        )
    )


def _read_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ORDER_FEED.read(spark, data_dir).filter(orders.is_completed()).drop("status")
