"""Tests for query plan and workspace properties that only matter on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    prefilter_by_batch_keys,
)
from strata.operators.reachability import find_shortest_paths
from strata.plans import change_capture, payment_streams, quality, revenue, time_travel
from strata.session import overridden
from strata.workspace import SHARED_FOLDER_CONF, materialized, new_path
from tests.helpers import to_multiset, get_query_plan


@pytest.fixture
def no_automatic_broadcast(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_feeds):
    plan = get_query_plan(revenue.gold_tier_transitions(spark, sample_feeds))
    assert "EqualTo(status,COMPLETED)" in plan and "GreaterThan(amount,0.0)" in plan
    assert "order_time" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (change_capture.cdc_json_parse, 0),
        (quality.expectation_metrics, 1),
        (payment_streams.window_sums_backfill, 1),
        (time_travel.version_diff, 1),
    ],
)
def test_query_has_single_scan_and_no_extra_shuffles(
    spark, sample_feeds, query, shuffles
):
    plan = get_query_plan(query(spark, sample_feeds))
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, shuffles)
    assert plan.count("from_json") <= 1


@pytest.mark.parametrize(
    ("key", "row_count", "is_broadcast"),
    [("id", 1000, True), ("id", 10**9, False), ("string(id)", 1, False)],
)
def test_broadcasts_only_when_size_is_known_to_be_small(
    spark, no_automatic_broadcast, key, row_count, is_broadcast
):
    df = spark.range(10).selectExpr(f"{key} AS key")
    joined_df = df.alias("other").join(broadcast_if_small(df, row_count), "key")
    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast


def test_small_batch_prefilters_table_before_shuffle(spark):
    table_df = spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
    filtered_df = prefilter_by_batch_keys(
        table_df, 1000, spark.range(2).toDF("key"), 2, ["key"]
    )
    plan = get_query_plan(filtered_df)
    assert plan.index("- Exchange") < plan.index("BroadcastHashJoin LeftSemi")
    assert filtered_df.count() == 2


def test_large_batch_with_few_distinct_keys_prefilters_table(spark):
    batch_df = spark.range(100).select((F.col("id") % 2).alias("key"))
    assert (
        prefilter_by_batch_keys(
            spark.range(50).toDF("key"), 10**6, batch_df, 10**9, ["key"]
        ).count()
        == 2
    )


def test_sliced_scans_respect_broadcast_threshold(spark, odd_feeds_as_if_huge):
    plan = get_query_plan(
        revenue.orders_with_city_at_order_time(spark, odd_feeds_as_if_huge)
    )
    assert "_carried" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_shuffle_join_splits_skewed_partition(spark, no_automatic_broadcast, how):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with overridden(spark, skew_join_conf):
        joined_df = null_safe_join(
            df, df.filter("id % 2 = 0").groupBy("key").count(), ["key"], how
        )
        joined_df.collect()
        assert "skew=true" in get_query_plan(joined_df)


def test_shortest_paths_handle_hubs_and_cycles(frame):
    sources, sinks = range(10, 15), range(20, 29)
    cycle_edges = [(1, 2), (2, 3), (3, 1), (3, 3), (1, 2), (None, 1)]
    edges = [(n, 0) for n in sources] + [(0, n) for n in sinks] + [(10, 20)]
    paths_df = find_shortest_paths(
        frame("a int, b int", *edges, *cycle_edges), "a", "b", fan_out=2
    )
    hub_paths = [(a, b, 2) for a in sources for b in sinks if (a, b) != (10, 20)]
    cycle_paths = [(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 3, 2), (2, 1, 2), (3, 2, 2)]
    assert to_multiset(paths_df) == to_multiset(
        [(*edge, 1) for edge in edges] + hub_paths + cycle_paths
    )


def test_materialized_writes_to_shared_folder_and_cleans_up(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_CONF))
    with materialized(spark.range(3), "numbers") as materialized_df:
        assert materialized_df.count() == 3
        assert list(shared_folder.glob("numbers-*"))
    assert not list(shared_folder.glob("numbers-*"))


def test_new_path_raises_on_cluster_without_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF):
        new_path(mock_spark, "work")
