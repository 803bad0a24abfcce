"""Approximate column statistics for choosing table layouts and detecting data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rows import union_labelled
from strata.operators.sketches import profile_columns, find_heavy_hitters, quantiles
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import (
    CDC_EVENTS,
    KEYED_UPDATES,
    ORDER_FEED,
    SALES_RAW,
    SPEND_EVENTS,
)

# Partitioning at or above this cardinality would create too many small files.
MAX_PARTITION_VALUES = 1000

# Grouping and merge key for each feed.
FEED_KEYS = {
    ORDER_FEED: "customer_id",
    CDC_EVENTS: "customer_id",
    SPEND_EVENTS: "user_id",
    KEYED_UPDATES: "id",
}


def layout_column_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend partitioning or Z-ordering for each candidate sales column by cardinality.

    Partitioning on a high-cardinality column creates small files. Distinct counts are estimated,
    typically within 1%, in one pass over all columns.
    """
    sale_day = F.col("sale_date").cast("date").alias("sale_day")
    candidates = SALES_RAW.read(spark, data_dir).select(
        "sale_id", "customer_id", "product_id", "region", BATCH_NUM, sale_day
    )
    is_low_cardinality = F.col("distinct_values") < MAX_PARTITION_VALUES
    advice = F.when(is_low_cardinality, "partition").otherwise("zorder")
    return profile_columns(candidates).withColumn("advice", advice)


def cluster_range_boundaries(
    spark: SparkSession, data_dir: str, num_ranges: int = 16
) -> DataFrame:
    """Return customer and product id boundaries that split sales into similarly sized ranges.

    Boundaries come from a quantile sketch and show how clustering would split the table. A repeated
    boundary indicates a value frequent enough to fill an entire range.
    """
    unpivoted = SALES_RAW.read(spark, data_dir).unpivot(
        [], ["customer_id", "product_id"], "column_name", "value"
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return (
        quantiles(unpivoted, "value", probabilities, by=["column_name"])
        .select("column_name", F.posexplode("quantiles").alias("cut_num", "boundary"))
        .withColumn("cut_num", F.col("cut_num") + 1)
    )


def hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find each feed's hot keys. The default threshold catches all with at least 1% of its rows.

    Hot keys cause straggler tasks in joins and window functions. Counts are estimated with a
    sketch, and null is treated as a regular key.
    """
    keys_by_feed = {
        feed.name: feed.read(spark, data_dir).select(
            F.col(key_column).alias("key_value")
        )
        for feed, key_column in FEED_KEYS.items()
    }
    heavy_hitters = find_heavy_hitters(
        union_labelled("feed", keys_by_feed), "key_value", min_share, by=["feed"]
    )
    return heavy_hitters.withColumnRenamed("total_rows", "feed_rows")
