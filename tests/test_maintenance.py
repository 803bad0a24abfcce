"""Tests for table compaction, clustering, file skipping, deletes and vacuum."""

import logging
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.functions.times import utc_now
from strata.operators.layouts import (
    TARGET_FILE_BYTES,
    cluster_by_range,
    write_partitioned,
)
from strata.tables import cleanup, maintenance
from strata.tables.file_reads import read_where
from strata.tables.versioned import VersionedTable
from tests.helpers import (
    to_multiset,
    get_source_files,
    get_max_partition_size,
    get_query_plan,
    corrupt_files,
)


@pytest.fixture
def grid(spark):
    return spark.range(1600, numPartitions=2).selectExpr(
        "id % 40 AS x",
        "format_string('y%02d', id div 40) AS y",
        "int(id % 3) AS batch_num",
    )


@pytest.fixture
def table(spark, target, grid):
    versioned_table = VersionedTable(spark, target, grid.schema)
    versioned_table.append_deliveries(grid)
    return versioned_table


def get_input_files(df):
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_compaction_is_idempotent_and_retains_old_files(table, grid, caplog):
    small_files = get_input_files(table.read())
    with caplog.at_level(logging.INFO, "strata"):
        maintenance.compact(table)
    maintenance.compact(table)

    assert (len(small_files), maintenance.describe(table).num_files, table.version) == (
        6,
        1,
        3,
    )
    assert to_multiset(table.read()) == to_multiset(table.read(2)) == to_multiset(grid)
    assert all(file.exists() for file in small_files)
    assert "6 files" in caplog.text and "1 files" in caplog.text


def test_compaction_skips_files_that_meet_target_size(table):
    maintenance.compact(table, target_bytes=1000)
    assert table.version == 2


def test_describe_reports_size_on_disk(table):
    detail = maintenance.describe(table)
    assert detail.size_bytes == sum(
        file.stat().st_size for file in get_input_files(table.read())
    )
    assert detail.has_small_files


def test_z_order_enables_file_skipping_on_either_column(table, grid):
    maintenance.z_order(table, ["x", "y"])
    assert to_multiset(table.read()) == to_multiset(grid)
    for filters in ({"x": 3}, {"y": "y35"}, {"x": 3, "y": "y35"}, {"x": 99}):
        scan = read_where(table, filters)
        expected = [
            row for row in grid.collect() if filters.items() <= row.asDict().items()
        ]
        assert to_multiset(scan.rows) == to_multiset(expected)
        assert len(get_input_files(scan.rows)) == scan.files_read <= scan.files_skipped


def test_read_where_skips_files_within_large_segment(spark, target):
    df = spark.range(1400, numPartitions=70).selectExpr(
        "id", "int(id div 20 % 33) AS shelf"
    )
    table = VersionedTable(spark, target, df.schema, bounded_columns=["shelf"])
    table.append(df)
    corrupt_files(
        get_input_files(table.read())
        - get_source_files(table.read().filter("shelf = 2"))
    )

    scan = read_where(table, {"shelf": 2})
    assert to_multiset(scan.rows) == to_multiset(df.filter("shelf = 2"))
    assert (scan.files_read, scan.files_skipped) == (3, 67)


def test_read_near_skips_files_by_key_range_and_sequence(spark, frame, target):
    df = spark.range(400, numPartitions=4).selectExpr(
        "nullif(id, 150) AS key", "1L AS turn"
    )
    table = VersionedTable(spark, target, df.schema, bounded_columns=["key", "turn"])
    table.append(df)
    table.append(df.withColumn("turn", F.lit(5).cast("bigint")))
    predicate = "key = 7 OR turn = 5 AND (key IS NULL OR key = 399)"
    expected = to_multiset(table.read().filter(predicate))
    corrupt_files(
        get_input_files(table.read()) - get_source_files(table.read().filter(predicate))
    )

    batch_df = frame("key int, turn bigint", (7, 0), (None, 5), (399, 2), (900, 9))
    assert (
        to_multiset(table.read_near(batch_df, "key", "turn").filter(predicate))
        == expected
    )


def test_filter_on_column_without_stats_skips_no_files(table):
    scan = read_where(table, {"x": 3})
    assert (scan.rows.count(), scan.files_skipped) == (40, 0)


def test_changing_clustering_columns_rewrites_only_new_rows(grid, target):
    table = maintenance.create_clustered(grid, target, ["x"], size_bytes=1)
    clustered_files = get_input_files(table.read())
    maintenance.set_clustering(table, ["y"])
    table.append(grid)
    maintenance.optimize(table)

    assert clustered_files < get_input_files(table.read())
    assert maintenance.describe(table).clustering_columns == ["y"]
    scan = read_where(table, {"y": "y07"})
    assert scan.rows.count() == 80
    assert scan.files_skipped >= 14


def test_clustering_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    assert get_max_partition_size(cluster_by_range(skewed_df, ["key"], 8)) < 2000


def test_large_partition_is_split_into_sorted_files(spark, target):
    df = spark.range(8000).selectExpr(
        "nullif(if(id % 2 = 0, 0, id % 20), 0) AS day", "id"
    )
    write_partitioned(df, target, "day", ["id"], size_bytes=8 * TARGET_FILE_BYTES)

    written_df = spark.read.schema(df.schema).parquet(target)
    assert to_multiset(written_df.select(*df.columns)) == to_multiset(df)
    assert "PartitionFilters: [isnotnull(day" in get_query_plan(
        written_df.filter("day = 3")
    )
    for partition_dir in Path(target).glob("day=*"):
        files = sorted(partition_dir.glob("*.parquet"))
        is_null_day = not partition_dir.name[-1].isdigit()
        assert (len(files) > 1) == is_null_day
        ids = [
            n for file in files for n in pq.ParquetFile(file).read()["id"].to_pylist()
        ]
        assert ids == sorted(ids)


def test_delete_rewrites_only_affected_segments_and_is_audited(table, grid):
    unaffected_files = get_input_files(table.read(1))
    batch_predicate = F.nullif("batch_num", F.lit(0)) == 2
    assert cleanup.delete_where(table, batch_predicate & (F.col("x") < 3)) == 40
    assert cleanup.delete_where(table, batch_predicate & (F.col("x") < 3)) == 0

    assert to_multiset(table.read()) == to_multiset(
        grid.filter("batch_num < 2 OR x >= 3")
    )
    assert unaffected_files < get_input_files(table.read())
    commit = table.history().filter("version = 3").first()
    assert (commit.operation, commit.operation_metrics["numDeletedRows"]) == (
        "DELETE",
        "40",
    )
    assert commit.user_name


def test_delete_rewrites_only_affected_files_and_preserves_clustering(grid, target):
    table = maintenance.create_clustered(grid, target, ["y", "x"], size_bytes=1)
    files_before = get_input_files(table.read())
    skipped_before = read_where(table, {"y": "y07"}).files_skipped
    predicate = F.col("y").isin("y07", "y33") & (F.col("x") == 3)
    assert cleanup.delete_where(table, predicate) == 2

    assert (
        len(files_before - get_input_files(table.read()))
        == len(get_input_files(table.read()) - files_before)
        == 2
    )
    assert to_multiset(table.read()) == to_multiset(grid.filter(~predicate))
    assert read_where(table, {"y": "y07"}).files_skipped == skipped_before >= 14
    assert {segment.layout for segment in table.head.segments} == {"cluster(y, x)"}
    for file in get_input_files(table.read()):
        sort_keys = [
            (row["y"], row["x"]) for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_vacuum_retains_restored_files(table, grid):
    maintenance.compact(table)
    table.restore(2)
    assert len(cleanup.vacuum(table, timedelta(0), force=True).removed) == 1
    assert to_multiset(table.read()) == to_multiset(grid)


def test_vacuum_reports_but_does_not_delete_files_from_earlier_run(
    spark, table, target
):
    replaced_files = get_input_files(table.read())
    reopened_table = VersionedTable(spark, target)
    maintenance.compact(reopened_table)
    result = cleanup.vacuum(reopened_table, timedelta(0), force=True)
    assert result == ([], sorted({str(file.parent) for file in replaced_files}))
    assert all(file.exists() for file in replaced_files)


def test_vacuum_purges_deleted_rows_from_storage(table, target):
    cleanup.delete_where(table, F.col("batch_num") == 2)
    cleanup.vacuum(table, timedelta(0), force=True)
    assert set(Path(target, "data").rglob("*.parquet")) == get_input_files(table.read())


def test_vacuum_removes_uncommitted_write_after_retention_period(table, grid):
    orphan_dir = Path(table.root.path, table.write(grid).segment.path)
    assert cleanup.vacuum(table) == ([], [])
    assert cleanup.vacuum(table, now=utc_now() + timedelta(days=8)).removed == [
        str(orphan_dir)
    ]
    assert not orphan_dir.exists()
    assert to_multiset(table.read()) == to_multiset(grid)
