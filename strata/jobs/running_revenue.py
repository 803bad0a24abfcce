"""Revenue tables updated incrementally from new orders, without rescanning old ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import orders
from strata.operators.merge import (
    MergeClause,
    additive_merge_rule,
    insert_unmatched,
    update_matched,
)
from strata.sources.deliveries import list_batches
from strata.streaming.runs import run_foreach_batch
from strata.tables.commits import WriteId
from strata.tables.keyed import KeyedTable

_CITY_REVENUE_SCHEMA = "order_month date, city string, orders bigint, revenue double"

_REFRESH_WRITE_ID = WriteId("gold-refresh")


def open_incremental_gold(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, orders.GOLD_COLUMNS, orders.GOLD_KEYS)


def add_to_gold(gold_table: KeyedTable, silver_df: DataFrame) -> None:
    """Merge silver totals into gold as one version, skipping deliveries already processed."""
    pending_df = gold_table.log.pending_deliveries(silver_df, _REFRESH_WRITE_ID)
    if deliveries := list_batches(pending_df):
        gold_table.merge(
            orders.aggregate_revenue_totals(pending_df),
            _build_totals_merge_clauses,
            write_id=_REFRESH_WRITE_ID.then(deliveries[-1].number),
            source_rows=sum(delivery.rows for delivery in deliveries),
        )


def track_city_revenue(
    stream_df: DataFrame, customers_df: DataFrame, target: str
) -> KeyedTable:
    """Aggregate streaming orders into revenue by month and the customer's current city.

    Orders are pre-aggregated per customer so that high-volume customers cannot skew the join.
    Totals are stored in the table, not in streaming state, so late orders are never dropped.
    """
    keys = ["order_month", "city"]
    revenue_table = KeyedTable(
        stream_df.sparkSession, f"{target}/city_revenue", _CITY_REVENUE_SCHEMA, keys
    )

    def merge_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        city_totals_df = (
            batch_df.groupBy("customer_id", "order_month")
            .agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
            .join(customers_df.select("customer_id", "city"), "customer_id", "left")
            .groupBy(*keys)
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        )
        merge_rule = additive_merge_rule("orders", "revenue")
        revenue_table.merge(
            city_totals_df, merge_rule, write_id=write_id, source_rows=batch_df.count()
        )

    silver_df = orders.silver_rows(stream_df).select(
        "customer_id", orders.order_month(), "amount"
    )
    run_foreach_batch(silver_df, f"{target}/checkpoint", merge_batch)
    return revenue_table


def _build_totals_merge_clauses(stored: Column, incoming: Column) -> list[MergeClause]:
    revenue = incoming["total_revenue"]
    count = incoming["total_orders"]
    updated_metrics = orders.build_gold_metrics(
        stored["total_revenue"] + revenue, stored["total_orders"] + count
    )
    return [
        update_matched(updated_metrics),
        insert_unmatched(orders.build_gold_metrics(revenue, count)),
    ]
