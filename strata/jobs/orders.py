"""Business rules for order validation and customer revenue."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json_values import as_integer, as_number, as_string, as_time
from strata.functions.rows import holds
from strata.functions.times import period_start
from strata.operators.expectations import DROP, FAIL, WARN, Expectation, drop_violations
from strata.sources.json_lines import parse_lines

# Data quality rules for the silver table.
KEY_RULE = Expectation("order_id must not be null", "order_id IS NOT NULL", FAIL)
AMOUNT_RULE = Expectation("amount must be positive", "amount > 0", DROP)
REGION_RULE = Expectation(
    "region is known", "region IN ('APAC', 'EMEA', 'AMER', 'LATAM')", WARN
)
SILVER_RULES = (KEY_RULE, AMOUNT_RULE, REGION_RULE)
# Rules for resuming a failed job: orders with a null key are counted and dropped.
RESUME_RULES = (replace(KEY_RULE, on_violation=DROP), AMOUNT_RULE, REGION_RULE)

# Revenue a customer must exceed to reach each tier, and the default tier otherwise.
TIER_THRESHOLDS = {"PLATINUM": 5000, "GOLD": 2000, "SILVER": 500}
BASE_TIER = "STANDARD"

# Parser and expected JSON type for each field of an order record.
ORDER_FIELDS = {
    "order_id": (as_integer, "number"),
    "order_time": (as_time, "string"),
    "customer_id": (as_integer, "number"),
    "amount": (as_number, "number"),
    "region": (as_string, "string"),
    "status": (as_string, "string"),
}

ORDER_COLUMNS = ("order_id", "order_time", "customer_id", "amount", "region")
# When a delivery has multiple rows for an order, keep the one that sorts highest by these columns.
DEDUP_ORDER_COLUMNS = ("withdrawn", "order_time", "amount", "customer_id", "region")
GOLD_KEYS = ("customer_id", "region")
GOLD_COLUMNS = """customer_id bigint, region string, total_revenue double, total_orders bigint,
    avg_order_value double, customer_tier string, gold_computed_at timestamp"""

NOT_COMPLETED, REJECTED, SILVER = FATES = ("not_completed", "rejected", "silver")


def parse_orders(lines: DataFrame) -> DataFrame:
    return parse_lines(
        lines, {name: parser for name, (parser, _) in ORDER_FIELDS.items()}
    )


def is_completed() -> Column:
    return F.col("status") == "COMPLETED"


def add_withdrawn_flag(orders: DataFrame) -> DataFrame:
    """Add a ``withdrawn`` flag that is true for any status other than COMPLETED, including null."""
    return orders.withColumn("withdrawn", ~holds(is_completed()))


def classify_order() -> Column:
    """Classify an order as not completed, rejected by the amount rule, or accepted into silver."""
    return (
        F.when(~holds(is_completed()), NOT_COMPLETED)
        .when(~AMOUNT_RULE.passes, REJECTED)
        .otherwise(SILVER)
    )


def silver_rows(orders: DataFrame) -> DataFrame:
    """Return the orders that count as revenue: completed and not dropped by a quality rule."""
    return drop_violations(orders.filter(is_completed()), SILVER_RULES).drop("status")


def order_month() -> Column:
    return period_start("order_time", "month").alias("order_month")


def customer_tier(revenue: Column) -> Column:
    """Return the revenue tier, rounding to cents so floating-point error cannot cross a threshold."""
    rounded_revenue = F.round(revenue, 2)
    tier_cases = [
        F.when(rounded_revenue > threshold, tier)
        for tier, threshold in TIER_THRESHOLDS.items()
    ]
    return F.coalesce(*tier_cases, F.lit(BASE_TIER))


def aggregate_revenue_totals(silver_df: DataFrame) -> DataFrame:
    """Compute gold's additive totals, which unlike its other metrics can be updated incrementally."""
    return silver_df.groupBy(*GOLD_KEYS).agg(
        F.sum("amount").alias("total_revenue"), F.count("*").alias("total_orders")
    )


def build_gold_metrics(revenue: Column, order_count: Column) -> dict[str, Column]:
    return {
        "total_revenue": revenue,
        "total_orders": order_count,
        "avg_order_value": revenue / order_count,
        "customer_tier": customer_tier(revenue),
        "gold_computed_at": F.current_timestamp(),
    }


def aggregate_customer_revenue(silver_df: DataFrame) -> DataFrame:
    """Compute gold: revenue, order count, average order value and tier per customer and region."""
    metrics = build_gold_metrics(F.col("total_revenue"), F.col("total_orders"))
    return aggregate_revenue_totals(silver_df).withColumns(metrics)
