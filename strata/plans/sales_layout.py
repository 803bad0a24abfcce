"""File layout strategies for the sales table. Layouts affect storage only, never row contents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rows import union_labelled
from strata.jobs.sales_upkeep import (
    CUSTOMER,
    LOOKUP_COLUMNS,
    REGION,
    run_maintenance_stages,
)
from strata.operators.inventory import (
    may_contain,
    file_size_aggregates,
    file_skipping_aggregates,
)
from strata.operators.layouts import Z_KEY, ZOrderCurve, write_partitioned
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import SALES_RAW
from strata.sources.literals import create_literal_df
from strata.tables import maintenance
from strata.tables.file_reads import read_where, read_with_file_numbers
from strata.tables.segments import compute_file_stats
from strata.tables.versioned import VersionedTable
from strata.workspace import new_path


def table_maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all maintenance stages on the sales table and report row and file metrics after each.

    The stages are ``load``, ``compact``, ``zorder``, ``vacuum`` and ``cluster``. The row count and
    one region's orders and revenue must be the same after each stage; only the files change.
    """
    sales = SALES_RAW.read(spark, data_dir)
    in_region = F.col("region") == REGION
    aggregates = [
        F.count("*"),
        F.count_if(in_region),
        F.sum(F.when(in_region, F.col("amount"))),
    ]
    report = []
    # Zero retention is safe because this new table has no other readers.
    for stage, table in run_maintenance_stages(
        sales, new_path(spark, "sales"), retention=timedelta(0)
    ):
        file_stats = maintenance.describe(table)
        row_metrics = table.read().agg(*aggregates).first()
        report.append(
            (stage, *row_metrics, file_stats.num_files, file_stats.size_bytes)
        )
    schema = """stage string, row_count bigint, orders bigint, revenue double, num_files bigint,
        size_bytes bigint"""
    return create_literal_df(spark, report, schema)


def append_file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored file statistics for each appended batch.

    This shows why frequent small appends slow down reads: the files are tiny, and each spans nearly
    all regions and customers, so data skipping is ineffective.
    """
    table = _create_appended_table(
        spark, data_dir, bounded_columns=[BATCH_NUM, *LOOKUP_COLUMNS]
    )
    min_max_aggregates = [
        agg_fn(f"{stat}_{column}").alias(f"{stat}_{column}")
        for column in LOOKUP_COLUMNS
        for stat, agg_fn in (("min", F.min), ("max", F.max))
    ]
    return (
        table.files()
        .groupBy(F.col(f"min_{BATCH_NUM}").alias(BATCH_NUM))
        .agg(
            F.sum("row_count").alias("row_count"),
            *min_max_aggregates,
            *file_size_aggregates("small_files"),
        )
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the appended sales table and return its rows with their file numbers.

    Small files are merged toward a 128 MB target in one commit. Replaced files are retained until
    vacuum so that older versions stay readable.
    """
    table = _create_appended_table(spark, data_dir)
    maintenance.compact(table)
    return read_with_file_numbers(table)


def zorder_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales in Z-order and return each row with its Z-order key and file number.

    Region and customer are each ranked into 256 buckets, and ``z_key`` interleaves the two. Files
    cover ranges of that key, so a filter on either column skips most of them.
    """
    table, curve = _create_z_ordered_table(spark, data_dir)
    return curve.with_position(read_with_file_numbers(table)).select(
        *table.schema.names,
        "region_bucket",
        F.col("customer_id_bucket").alias("customer_bucket"),
        F.col(Z_KEY).cast("int").alias(Z_KEY),
        "file_num",
    )


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the named sales table, clustered by region and customer.

    Files cover consecutive ranges of the clustering key, which benefits filters on region. Rows
    are returned with ``file_num``, the position of their file in clustering order.
    """
    return read_with_file_numbers(
        _create_clustered_table(spark, data_dir, name="sales.sales_clustered")
    )


def cluster_incremental(
    spark: SparkSession, data_dir: str, last_initial_batch: int = 14
) -> DataFrame:
    """Cluster later batches by product without rewriting the files from the initial load.

    This lets a table adapt to new query patterns without a full rewrite. ``generation`` is 1 for
    the existing files and 2 for the new ones, and ``file_num`` restarts in each generation.
    """
    sales = SALES_RAW.read(spark, data_dir)
    is_initial_load = F.col(BATCH_NUM) <= last_initial_batch
    size_bytes = SALES_RAW.size_bytes(spark, data_dir)
    table = maintenance.create_clustered(
        sales.filter(is_initial_load),
        new_path(spark, "sales"),
        LOOKUP_COLUMNS,
        size_bytes,
    )
    num_initial_segments = len(table.head.segments)
    maintenance.set_clustering(table, ["product_id"])
    table.append(sales.filter(~is_initial_load))
    maintenance.optimize(table)

    generations = {
        1: read_with_file_numbers(table, table.head.segments[:num_initial_segments]),
        2: read_with_file_numbers(table, table.head.segments[num_initial_segments:]),
    }
    all_generations = union_labelled("generation", generations)
    return all_generations.select(*sales.columns, "generation", "file_num")


def partition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales partitioned by day and return statistics for each partition.

    Partition pruning limits a filter on the day to one partition, whose rows are sorted by
    customer. Sales with a null date share the default partition.
    """
    return (
        _create_date_partitioned_table(spark, data_dir)
        .groupBy("sale_day")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("amount").alias("revenue"),
            F.min("customer_id").alias("min_customer_id"),
            F.max("customer_id").alias("max_customer_id"),
            F.count_distinct("_metadata.file_name").alias("num_files"),
        )
    )


def region_revenue_filtered(
    spark: SparkSession, data_dir: str, region: str = REGION
) -> DataFrame:
    """Return one region's order count and revenue, using data skipping on the clustered table.

    Logs the number of files read and skipped. The result is empty if the region has no sales.
    """
    scan = read_where(_create_clustered_table(spark, data_dir), {"region": region})
    return scan.rows.groupBy("region").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue")
    )


def skipping_point_lookup(
    spark: SparkSession,
    data_dir: str,
    region: str = REGION,
    customer_id: int = CUSTOMER,
) -> DataFrame:
    """Look up one customer's sales in one region, using data skipping on the Z-ordered table.

    Returns the same rows as a full scan. Logs the number of files read and skipped.
    """
    table, _ = _create_z_ordered_table(spark, data_dir)
    return read_where(table, {"region": region, "customer_id": customer_id}).rows


def layout_skipping_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the files and bytes that three filters would scan under each of four layouts.

    Each layout is materialized, and ``share_read`` is computed from its files' min/max statistics.
    Choose the layout with the lowest ``share_read`` for the workload's most important filters.
    """
    z_ordered, _ = _create_z_ordered_table(spark, data_dir)
    layouts = {
        "appended": _create_appended_table(
            spark, data_dir, bounded_columns=LOOKUP_COLUMNS
        ).files(),
        "date_partitioned": compute_file_stats(
            _create_date_partitioned_table(spark, data_dir), LOOKUP_COLUMNS
        ),
        "clustered": _create_clustered_table(spark, data_dir).files(),
        "zordered": z_ordered.files(),
    }
    filters = {
        "region": {"region": REGION},
        "customer": {"customer_id": CUSTOMER},
        "region_and_customer": {"region": REGION, "customer_id": CUSTOMER},
    }

    def evaluate_filter(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("filter_name"),
            may_contain(filters[name]).alias("is_read"),
        )

    total_bytes = F.col("bytes_read") + F.col("bytes_skipped")
    return (
        union_labelled("layout", layouts)
        .select(
            "layout", "size_bytes", F.inline(F.array(*map(evaluate_filter, filters)))
        )
        .groupBy("layout", "filter_name")
        .agg(*file_skipping_aggregates(F.col("is_read")))
        .withColumn("share_read", F.col("bytes_read") / total_bytes)
    )


def _create_appended_table(
    spark: SparkSession, data_dir: str, **properties: object
) -> VersionedTable:
    table = VersionedTable(
        spark, new_path(spark, "sales"), SALES_RAW.schema, **properties
    )
    table.append_deliveries(SALES_RAW.read(spark, data_dir))
    return table


def _create_clustered_table(
    spark: SparkSession, data_dir: str, **properties: object
) -> VersionedTable:
    sales = SALES_RAW.read(spark, data_dir)
    size_bytes = SALES_RAW.size_bytes(spark, data_dir)
    path = f"{new_path(spark, 'sales')}/clustered"
    return maintenance.create_clustered(
        sales, path, LOOKUP_COLUMNS, size_bytes, **properties
    )


def _create_z_ordered_table(
    spark: SparkSession, data_dir: str
) -> tuple[VersionedTable, ZOrderCurve]:
    sales = SALES_RAW.read(spark, data_dir)
    size_bytes = SALES_RAW.size_bytes(spark, data_dir)
    curve = ZOrderCurve.fit(sales, LOOKUP_COLUMNS)
    return (
        maintenance.create_z_ordered(
            sales, new_path(spark, "sales"), curve, size_bytes
        ),
        curve,
    )


def _create_date_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = SALES_RAW.read(spark, data_dir).withColumn(
        "sale_day", F.col("sale_date").cast("date")
    )
    path = new_path(spark, "daily-sales")
    size_bytes = SALES_RAW.size_bytes(spark, data_dir)
    write_partitioned(sales, path, "sale_day", ["customer_id"], size_bytes)
    return spark.read.schema(sales.schema).parquet(path)
