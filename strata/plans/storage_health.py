"""Storage health reports built from a multi-table file inventory, without accessing the files."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rows import holds, sum_or_zero
from strata.functions.times import timestamp_ntz_lit
from strata.jobs.sales_upkeep import CUSTOMER, REGION
from strata.operators import inventory
from strata.operators.joins import null_safe_join
from strata.sources.feeds import COMMIT_LOG, DATA_FILES
from strata.tables.cleanup import DEFAULT_RETENTION

INVENTORY_SNAPSHOT_TIME = datetime(2024, 9, 1)


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's live file statistics, small-file status and target file count.

    A table has a small-file problem if its files average under 10 MB. ``target_files`` is the
    number of 128 MB files needed to store the same data.
    """
    return (
        _read_live_files(spark, data_dir)
        .groupBy("table_id")
        .agg(*inventory.file_size_aggregates("small_file_problem"))
        .withColumn("target_files", inventory.target_file_count(F.col("size_bytes")))
    )


def over_partitioning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each partitioned table's partitioning scheme forces small files.

    Compaction cannot merge across partitions. A table is ``over_partitioned`` if it has multiple
    partitions and would still have a small-file problem after full compaction; it should be
    clustered instead.
    """
    size_bytes = F.col("size_bytes")
    min_file_count = F.col("fewest_files")
    is_small_after_compaction = inventory.has_small_files(size_bytes, min_file_count)
    return (
        _read_live_files(spark, data_dir)
        .filter(F.col("partition_dir").isNotNull())
        .groupBy("table_id", "partition_dir")
        .agg(F.sum(size_bytes).alias("size_bytes"))
        .groupBy("table_id")
        .agg(
            F.count("*").alias("folders"),
            F.sum(size_bytes).alias("size_bytes"),
            F.max(size_bytes).alias("largest_folder_bytes"),
            F.sum(inventory.target_file_count(size_bytes)).alias("fewest_files"),
        )
        .withColumn("files_without_folders", inventory.target_file_count(size_bytes))
        .withColumn(
            "over_partitioned", (F.col("folders") > 1) & is_small_after_compaction
        )
    )


def maintenance_due(
    spark: SparkSession,
    data_dir: str,
    now: datetime = INVENTORY_SNAPSHOT_TIME,
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """List the tables due for nightly compaction or vacuum, with the estimated savings.

    ``files_saved`` is the reduction in file count from compacting partitions with a small-file
    problem, and ``bytes_freed`` is the space that vacuum would reclaim. The result also includes
    when each operation last ran on the table.
    """
    is_live = _is_live()
    size_bytes = F.col("size_bytes")
    live_files = F.col("live_files")
    live_bytes = F.col("live_bytes")
    excess_files = live_files - inventory.target_file_count(live_bytes)
    is_expired = _unused_since() < timestamp_ntz_lit(now - retention)
    savings = (
        DATA_FILES.read(spark, data_dir)
        .groupBy("table_id", "partition_dir")
        .agg(
            F.count_if(is_live).alias("live_files"),
            F.sum(F.when(is_live, size_bytes)).alias("live_bytes"),
            F.sum(F.when(is_expired, size_bytes)).alias("expired_bytes"),
        )
        .withColumn(
            "surplus",
            F.when(inventory.has_small_files(live_bytes, live_files), excess_files),
        )
        .groupBy("table_id")
        .agg(
            sum_or_zero("surplus").alias("files_saved"),
            sum_or_zero("expired_bytes").alias("bytes_freed"),
        )
        .filter((F.col("files_saved") > 0) | (F.col("bytes_freed") > 0))
    )

    def get_last_run_time(operation: str) -> Column:
        return F.max(F.when(F.col("operation") == operation, F.col("committed_at")))

    last_runs = (
        COMMIT_LOG.read(spark, data_dir)
        .filter(F.col("operation").isin("OPTIMIZE", "VACUUM"))
        .groupBy("table_id")
        .agg(
            get_last_run_time("OPTIMIZE").alias("compacted_at"),
            get_last_run_time("VACUUM").alias("cleaned_at"),
        )
    )
    return savings.join(last_runs, "table_id", "left")


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack each partition's small files into groups that each compact to one file.

    Groups never span partitions or exceed 128 MB, so each can be rewritten independently.
    Partitions with a single small file have nothing to merge and are excluded.
    """
    partition_keys = ["table_id", "partition_dir"]
    files = _read_live_files(spark, data_dir).select(
        "file_id", *partition_keys, "size_bytes"
    )
    return inventory.bin_pack_small_files(files, partition_keys, "file_id")


def file_skipping_plan(
    spark: SparkSession,
    data_dir: str,
    region: str = REGION,
    customer_id: int = CUSTOMER,
) -> DataFrame:
    """Report the files and bytes per table that a region and customer lookup would read and skip.

    A file is skipped only if a non-null min/max statistic rules out a lookup value. Tables with
    little data skipping are candidates for clustering or Z-ordering.
    """
    is_read = inventory.may_contain({"region": region, "customer_id": customer_id})
    files_by_table = _read_live_files(spark, data_dir).groupBy("table_id")
    return files_by_table.agg(*inventory.file_skipping_aggregates(is_read))


def clustering_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ``customer_id`` range overlap among each table's files, which limits data skipping.

    ``max_depth`` is the maximum number of files that a single-customer lookup must read, and is 1
    in a perfectly clustered table. Files missing a min or max statistic are excluded.
    """
    return inventory.compute_range_overlap(
        _read_live_files(spark, data_dir), ["table_id"], "customer_id"
    )


def vacuum_dry_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = INVENTORY_SNAPSHOT_TIME,
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """List replaced files and orphan files from failed writes that are past the retention period.

    Review this list before running vacuum. It never includes live files or replaced files with an
    unknown removal time.
    """
    reason = F.when(F.col("removed_version").isNull(), "uncommitted").otherwise(
        "replaced"
    )
    return (
        DATA_FILES.read(spark, data_dir)
        .filter(_unused_since() < timestamp_ntz_lit(now - retention))
        .select(
            "file_id",
            "table_id",
            "file_path",
            "size_bytes",
            reason.alias("reason"),
            _unused_since().alias("unused_since"),
        )
    )


def vacuum_time_travel_loss(
    spark: SparkSession,
    data_dir: str,
    now: datetime = INVENTORY_SNAPSHOT_TIME,
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Report per table how many versions vacuum would make unreadable and the space it would free.

    A version is lost if any of its files would be deleted. ``safe_from_version`` is the earliest
    version from which time travel remains possible without gaps.
    """
    commits = COMMIT_LOG.read(spark, data_dir).select("table_id", "version")
    expired_files = (
        DATA_FILES.read(spark, data_dir)
        .filter(F.col("removed_at") < timestamp_ntz_lit(now - retention))
        .dropna(subset=["added_version", "removed_version"])
    )
    lost_versions = (
        inventory.find_versions_referencing_files(commits, expired_files, ["table_id"])
        .groupBy("table_id")
        .agg(F.count("*").alias("lost_versions"), F.max("version").alias("last_lost"))
    )
    freed_bytes = expired_files.groupBy("table_id").agg(
        F.sum("size_bytes").alias("freed_bytes")
    )
    is_safe = ~holds(F.col("version") <= F.col("last_lost"))
    return (
        null_safe_join(commits, lost_versions, ["table_id"], "left")
        .groupBy("table_id")
        .agg(
            F.count("*").alias("versions"),
            F.max("lost_versions").alias("lost_versions"),
            F.min(F.when(is_safe, F.col("version"))).alias("safe_from_version"),
        )
        .join(freed_bytes, "table_id", "left")
        .fillna(0, ["lost_versions", "freed_bytes"])
    )


def _read_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return DATA_FILES.read(spark, data_dir).filter(_is_live())


def _is_live() -> Column:
    return F.col("added_version").isNotNull() & F.col("removed_version").isNull()


def _unused_since() -> Column:
    """Return a file's removal time if replaced, its write time if uncommitted, or null if live."""
    is_replaced = F.col("removed_version").isNotNull()
    is_uncommitted = F.col("added_version").isNull()
    return F.when(is_replaced, F.col("removed_at")).when(
        is_uncommitted, F.col("written_at")
    )
