"""The gold customer revenue table and reports enriched with customer CDC data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rows import map_lookup
from strata.jobs import orders, running_revenue
from strata.jobs.customers import CUSTOMER_CHANGES
from strata.jobs.medallion import OrderLayers
from strata.operators import scd
from strata.operators.as_of import as_of_join
from strata.operators.cut_points import CutPoints
from strata.operators.expectations import enforce_expectations
from strata.operators.k_means import fit_k_means, standardize_features
from strata.operators.scd import DELETED, SEQUENCE
from strata.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    group_by_salted,
)
from strata.sources.deliveries import BATCH_NUM, last_delivery
from strata.sources.feeds import CDC_EVENTS, ORDER_FEED
from strata.sources.landing import stream_rows
from strata.tables.versioned import replace_table
from strata.workspace import materialize, new_path

NUM_SEGMENTS = 4


def gold_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from the full order feed in one batch, enforcing all quality rules.

    This backfill produces the same table as the streaming job: revenue, order count, average order
    value and tier per customer and region, including null keys.
    """
    completed_orders = ORDER_FEED.read(spark, data_dir).filter(orders.is_completed())
    layers = OrderLayers(spark, new_path(spark, "orders"))
    layers.rebuild_gold(enforce_expectations(completed_orders, orders.SILVER_RULES))
    return layers.gold.read().drop("gold_computed_at")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into a gold table built from earlier batches; return changed rows.

    The refresh reads only new orders and merges their aggregates into the stored totals, giving the
    same result as a full rebuild. ``previous_tier`` is null for inserted rows.
    """
    feed = ORDER_FEED.read(spark, data_dir)
    is_latest_batch = F.col(BATCH_NUM) == last_delivery(feed)
    gold = running_revenue.open_incremental_gold(spark, new_path(spark, "gold"))
    running_revenue.add_to_gold(gold, orders.silver_rows(feed.filter(~is_latest_batch)))
    refresh_version = gold.version + 1
    running_revenue.add_to_gold(gold, orders.silver_rows(feed.filter(is_latest_batch)))
    added_orders = F.col("new.total_orders") - F.coalesce("old.total_orders", F.lit(0))
    return (
        gold.row_changes(first=refresh_version)
        .select(
            *orders.GOLD_KEYS,
            "new.*",
            added_orders.alias("added_orders"),
            F.col("old.customer_tier").alias("previous_tier"),
        )
        .drop("gold_computed_at")
    )


def gold_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows that change tier in each batch, by previous and new tier.

    Use this to check whether the tier thresholds still segment customers well. Crossing several
    thresholds in one batch counts as one transition, and new rows transition from ``NONE``.
    """
    customer_region_window = Window.partitionBy(*orders.GOLD_KEYS).orderBy(BATCH_NUM)
    return (
        _read_silver_orders(spark, data_dir)
        .groupBy(*orders.GOLD_KEYS, BATCH_NUM)
        .agg(F.sum("amount").alias("added"))
        .withColumn("revenue", F.sum("added").over(customer_region_window))
        .withColumn("to_tier", orders.customer_tier(F.col("revenue")))
        .withColumn(
            "from_tier", F.lag("to_tier", default="NONE").over(customer_region_window)
        )
        .filter(F.col("from_tier") != F.col("to_tier"))
        .groupBy(BATCH_NUM, "from_tier", "to_tier")
        .agg(F.count("*").alias("group_count"))
    )


def gold_with_current_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich gold with each customer's current name and city.

    Both sides are aggregated before a left join, which preserves revenue for unmatched customers.
    ``customer_state`` is ``live``, ``deleted`` or ``unknown``; name and city are populated only for
    live customers.
    """
    changes = CUSTOMER_CHANGES.changes(CDC_EVENTS.read(spark, data_dir))
    is_deleted = F.col(DELETED)
    return (
        orders.aggregate_customer_revenue(_read_silver_orders(spark, data_dir))
        .join(scd.latest(changes, CUSTOMER_CHANGES), "customer_id", "left")
        .select(
            *orders.GOLD_KEYS,
            "total_revenue",
            "total_orders",
            "customer_tier",
            _customer_state(is_deleted),
            *[
                F.when(~is_deleted, F.col(name)).alias(name)
                for name in ("name", "city")
            ],
        )
    )


def orders_with_city_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each silver order with the customer's city as of the order time.

    The as-of join keeps revenue attributed to the original city when a customer moves. It selects
    the change with the highest sequence number at or before the order time. If none exists, the
    customer is ``unknown``.
    """
    changes = CUSTOMER_CHANGES.changes(CDC_EVENTS.read(spark, data_dir))
    silver = _read_silver_orders(spark, data_dir).select(
        "order_id", "order_time", "customer_id", "amount"
    )
    matched_change = F.col("known")
    return as_of_join(
        silver,
        scd.counted(changes, CUSTOMER_CHANGES),
        CUSTOMER_CHANGES.keys,
        fact_time="order_time",
        change_time="event_time",
        match=F.struct(SEQUENCE, DELETED, "city"),
        name="known",
        raw_changes=changes,
    ).select(
        *silver.columns,
        _customer_state(matched_change[DELETED]),
        F.when(~matched_change[DELETED], matched_change["city"]).alias("city"),
        matched_change[SEQUENCE].alias("sequence_num"),
    )


def city_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming orders by month and the customer's current city.

    Late orders always count toward the month they were placed. Orders from deleted or unknown
    customers are grouped under a null city.
    """
    target_path = new_path(spark, "city-revenue")
    customer_snapshot = scd.build_scd1_snapshot(
        CDC_EVENTS.read(spark, data_dir), CUSTOMER_CHANGES
    )
    customers = replace_table(customer_snapshot, f"{target_path}/customers")
    stream = stream_rows(spark, ORDER_FEED.as_source(data_dir), ORDER_FEED.schema)
    return running_revenue.track_city_revenue(
        stream, customers.read(), target_path
    ).read()


def distinct_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, revenue and distinct customers by month and region, by month, and overall.

    Only the finest grain scans orders; coarser grains merge its sums and sketches. ``grain``
    distinguishes subtotals from null months or regions. Order counts and revenue are exact;
    customer counts are estimates, typically within 1%.
    """
    silver = _read_silver_orders(spark, data_dir).select(
        orders.order_month(), *orders.GOLD_KEYS, "amount"
    )
    grains = {0: "month_region", 1: "month", 3: "total"}
    return (
        group_by_salted(silver, "order_month", "region")
        .agg(
            F.count("*").alias("orders"),
            F.sum("amount").alias("revenue"),
            distinct_sketch(F.col("customer_id")).alias("buyers"),
        )
        .rollup("order_month", "region")
        .agg(
            map_lookup(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            distinct_estimate("buyers").alias("customers"),
        )
        .select("grain", "order_month", "region", "orders", "revenue", "customers")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by log revenue and log order count.

    Segments are numbered by ascending mean revenue. K-means is initialized from the revenue
    quartiles, so it is deterministic and fits at least as well as the quartile split.
    """
    totals = materialize(
        _read_silver_orders(spark, data_dir)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("total_revenue"), F.count("*").alias("total_orders")
        ),
        "customer-totals",
    )
    sort_columns = ["total_revenue", "customer_id"]
    [quartiles] = CutPoints.quantiles(
        totals, totals.count(), [sort_columns], NUM_SEGMENTS
    )
    features = {"spend": F.log("total_revenue"), "frequency": F.log("total_orders")}
    features_df = quartiles.with_range(
        standardize_features(totals, features), "quartile", [*map(F.col, sort_columns)]
    )
    label = fit_k_means(features_df, list(features), F.col("quartile"), NUM_SEGMENTS)
    cluster_means = features_df.groupBy(label.alias("label")).agg(
        F.avg("total_revenue").alias("mean")
    )
    sorted_labels = cluster_means.agg(
        F.sort_array(F.collect_list(F.struct("mean", "label")))["label"]
    ).first()[0]
    segment = F.array_position(F.lit(sorted_labels).cast("array<int>"), label) - 1
    return features_df.select(*totals.columns, segment.cast("int").alias("segment"))


def _read_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.silver_rows(ORDER_FEED.read(spark, data_dir))


def _customer_state(is_deleted: Column) -> Column:
    state = F.when(is_deleted, "deleted").when(~is_deleted, "live").otherwise("unknown")
    return state.alias("customer_state")
