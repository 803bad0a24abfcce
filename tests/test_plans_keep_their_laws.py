"""Brute-force invariant checks for queries with approximate or writer-dependent results."""

import numpy as np
import pytest

from strata.operators import k_means
from strata.plans import (
    backlogs,
    backlogs_sql,
    lateness,
    medallion,
    profiling,
    revenue,
    sales_layout,
    storage_health,
)
from strata.plans.shared_sql import (
    COMPLETED_ORDERS,
    REGION_IS_KNOWN,
    SILVER_ORDERS,
    gold,
)
from tests.helpers import assert_same_result, load_feeds_into_duckdb, scalar

SALES_COLUMNS = "sale_id, customer_id, product_id, region, amount, sale_date, batch_num"
TARGET_BYTES = 134217728


def assert_no_rows(connection, sql):
    assert connection.sql(sql).fetchall() == []


def assert_all_sales_preserved(connection):
    assert_same_result(
        connection, f"SELECT {SALES_COLUMNS} FROM result", "FROM sales_raw"
    )


def assert_non_decreasing(connection, value_col, order_cols, relation="result"):
    """Assert that `value_col` never decreases between groups sorted by `order_cols`."""
    order_by = ", ".join(f"{column} NULLS FIRST" for column in order_cols)
    assert_no_rows(
        connection,
        f"""SELECT {", ".join(order_cols)} FROM {relation} GROUP BY {", ".join(order_cols)}
        QUALIFY lag(max({value_col})) OVER (ORDER BY {order_by}) > min({value_col})""",
    )


def assert_file_count(connection, min_files, max_files, relation="result"):
    file_nums = connection.sql(
        f"SELECT DISTINCT file_num FROM {relation} ORDER BY 1"
    ).fetchall()
    assert file_nums == [(file_num,) for file_num in range(len(file_nums))]
    assert not file_nums or min_files <= len(file_nums) <= max_files


def test_layer_report_counts_rows_per_layer(spark, data_dir):
    result = medallion.medallion_layer_report(spark, data_dir)
    connection = load_feeds_into_duckdb(data_dir, result=result)
    assert_same_result(
        connection,
        "SELECT * EXCLUDE (num_files, size_bytes) FROM result",
        f"""SELECT 'bronze' AS layer, count(*) AS row_count, 0 AS dropped_rows, 0 AS flagged_rows
        FROM order_feed HAVING count(*) > 0
        UNION ALL SELECT 'silver', count(*) FILTER (amount > 0),
            count(*) FILTER (amount > 0 IS NOT TRUE), count(*) FILTER (NOT {REGION_IS_KNOWN})
        FROM {COMPLETED_ORDERS} HAVING count(*) > 0
        UNION ALL SELECT 'gold', count(*), 0, 0 FROM ({gold(SILVER_ORDERS)}) HAVING count(*) > 0""",
    )
    assert_no_rows(
        connection, "FROM result WHERE num_files < 1 OR size_bytes < num_files"
    )


def test_maintenance_rewrites_files_and_preserves_rows(spark, data_dir):
    result = sales_layout.table_maintenance_run(spark, data_dir)
    assert_same_result(
        load_feeds_into_duckdb(data_dir, result=result),
        "SELECT stage, row_count, orders, revenue FROM result",
        """SELECT unnest(['load', 'compact', 'zorder', 'vacuum', 'cluster']) AS stage,
            count(*) AS row_count, count(*) FILTER (region = 'APAC') AS orders,
            sum(amount) FILTER (region = 'APAC') AS revenue FROM sales_raw""",
    )
    file_stats = {
        row.stage: (row.num_files, row.size_bytes) for row in result.collect()
    }
    assert file_stats["compact"][0] == min(1, file_stats["load"][0])
    assert file_stats["vacuum"] == file_stats["zorder"]


def test_maintenance_between_merges_compacts_to_one_file_and_preserves_rows(
    spark, data_dir
):
    connection = load_feeds_into_duckdb(
        data_dir, result=backlogs.scheduled_upkeep_run(spark, data_dir)
    )
    counts_sql = "SELECT * EXCLUDE (num_files, cleared_files) FROM result"
    assert_same_result(connection, counts_sql, backlogs_sql.ROWS_AFTER_EACH_MAINTENANCE)
    assert_no_rows(connection, "FROM result WHERE num_files <> 1")


def test_append_statistics_describe_each_batch(spark, data_dir):
    result = sales_layout.append_file_statistics(spark, data_dir)
    connection = load_feeds_into_duckdb(data_dir, result=result)
    assert_same_result(
        connection,
        "SELECT * EXCLUDE (num_files, size_bytes, avg_kb, small_files) FROM result",
        """SELECT batch_num, count(*) AS row_count, min(region) AS min_region,
            max(region) AS max_region, min(customer_id) AS min_customer_id,
            max(customer_id) AS max_customer_id FROM sales_raw GROUP BY batch_num""",
    )
    assert_no_rows(
        connection,
        """FROM result WHERE num_files < 1 OR avg_kb <> size_bytes / num_files / 1024
            OR small_files <> (avg_kb < 10240)""",
    )


def test_compaction_writes_all_rows_to_one_file(spark, data_dir):
    connection = load_feeds_into_duckdb(
        data_dir, result=sales_layout.compact_table(spark, data_dir)
    )
    assert_all_sales_preserved(connection)
    assert_file_count(connection, 1, 1)


def test_z_order_assigns_files_by_interleaved_bucket_bits(spark, data_dir):
    connection = load_feeds_into_duckdb(
        data_dir, result=sales_layout.zorder_table(spark, data_dir)
    )
    assert_all_sales_preserved(connection)
    assert_file_count(connection, 8, 16)
    assert_non_decreasing(connection, "file_num", ["z_key"])
    for column, bucket_col in (
        ("region", "region_bucket"),
        ("customer_id", "customer_bucket"),
    ):
        assert_non_decreasing(connection, bucket_col, [column])
        assert_no_rows(
            connection,
            f"""SELECT {column}, count(*) / sum(count(*)) OVER () AS own,
                sum(count(*)) OVER (ORDER BY {column} NULLS FIRST) / sum(count(*)) OVER () AS upto
            FROM result GROUP BY {column}
            QUALIFY min({bucket_col}) < max({bucket_col})
                OR min({bucket_col}) / 256 NOT BETWEEN upto - own - 0.05 AND upto + 0.05""",
        )
    bucket_keys = connection.sql(
        "SELECT DISTINCT region_bucket, customer_bucket, z_key FROM result"
    )
    for region_bucket, customer_bucket, z_key in bucket_keys.fetchall():
        assert f"{z_key:016b}" == "".join(
            map("".join, zip(f"{region_bucket:08b}", f"{customer_bucket:08b}"))
        )


def test_clustering_orders_rows_across_balanced_files(spark, data_dir):
    connection = load_feeds_into_duckdb(
        data_dir, result=sales_layout.cluster_table(spark, data_dir)
    )
    assert_all_sales_preserved(connection)
    assert_file_count(connection, 8, 16)
    assert_non_decreasing(connection, "file_num", ["region", "customer_id"])
    assert_no_rows(
        connection,
        """SELECT file_num FROM result GROUP BY 1
        HAVING count(*) * 4 > (SELECT count(*) FROM result)""",
    )
    catalog_df = spark.table("sales.sales_clustered")
    assert catalog_df.count() == scalar(connection, "SELECT count(*) FROM sales_raw")


def test_each_generation_is_clustered_by_its_own_columns(spark, data_dir):
    connection = load_feeds_into_duckdb(
        data_dir, result=sales_layout.cluster_incremental(spark, data_dir)
    )
    assert_all_sales_preserved(connection)
    assert_no_rows(
        connection, "FROM result WHERE generation <> if(batch_num <= 14, 1, 2)"
    )
    for generation, columns in ((1, ["region", "customer_id"]), (2, ["product_id"])):
        generation_sql = f"(FROM result WHERE generation = {generation})"
        assert_file_count(connection, 4, 16, generation_sql)
        assert_non_decreasing(connection, "file_num", columns, generation_sql)


def test_partition_by_date_writes_one_file_per_day(spark, data_dir):
    assert_same_result(
        load_feeds_into_duckdb(
            data_dir, result=sales_layout.partition_by_date(spark, data_dir)
        ),
        "FROM result",
        """SELECT sale_date::DATE AS sale_day, count(*) AS row_count, sum(amount) AS revenue,
            min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id,
            1::BIGINT AS num_files FROM sales_raw GROUP BY sale_day""",
    )


def test_sorted_layouts_scan_less_than_unsorted_layouts(spark, sample_feeds):
    result = sales_layout.layout_skipping_comparison(spark, sample_feeds)
    share_read = {
        (row.layout, row.filter_name): row.share_read for row in result.collect()
    }
    assert len(share_read) == 12
    assert share_read["clustered", "region"] < 0.5 < share_read["appended", "region"]
    for filter_name in ("region", "customer", "region_and_customer"):
        assert share_read["zordered", filter_name] < min(
            0.75, share_read["appended", filter_name]
        )


def test_compaction_plan_bin_packs_files_within_target_size(spark, data_dir):
    connection = load_feeds_into_duckdb(
        data_dir, result=storage_health.compaction_plan(spark, data_dir)
    )
    assert_same_result(
        connection,
        "SELECT * EXCLUDE (group_num) FROM result",
        f"""SELECT file_id, table_id, partition_dir, size_bytes FROM data_files
        WHERE added_version IS NOT NULL AND removed_version IS NULL AND size_bytes < {TARGET_BYTES}
        QUALIFY count(*) OVER (PARTITION BY table_id, partition_dir) > 1""",
    )
    assert_no_rows(
        connection,
        f"""SELECT table_id, partition_dir, group_num FROM result
        GROUP BY ALL HAVING sum(size_bytes) > {TARGET_BYTES}""",
    )
    assert_no_rows(
        connection,
        f"""SELECT table_id, partition_dir, count(DISTINCT group_num) AS made FROM result
        GROUP BY ALL HAVING min(group_num) <> 0 OR max(group_num) <> made - 1
            OR made > 1 + 2 * sum(size_bytes) / {TARGET_BYTES}""",
    )


def test_column_advice_estimates_cardinality(spark, data_dir):
    connection = load_feeds_into_duckdb(data_dir)
    advice = profiling.layout_column_advice(spark, data_dir).collect()
    assert len(advice) == 6
    for row in advice:
        column = "sale_date::DATE" if row.column_name == "sale_day" else row.column_name
        [(null_count, distinct_count)] = connection.sql(
            f"SELECT count(*) - count({column}), count(DISTINCT {column}) FROM sales_raw"
        ).fetchall()
        assert row.null_rows == null_count
        assert abs(row.distinct_values - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert row.advice == ("partition" if row.distinct_values < 1000 else "zorder")


def test_range_boundaries_are_approximate_quantiles(spark, data_dir):
    result = profiling.cluster_range_boundaries(spark, data_dir)
    connection = load_feeds_into_duckdb(data_dir, result=result)
    for column in ("customer_id", "product_id"):
        boundaries_sql = f"(FROM result WHERE column_name = '{column}')"
        cut_nums = connection.sql(
            f"SELECT cut_num FROM {boundaries_sql} ORDER BY 1"
        ).fetchall()
        non_null_count = scalar(connection, f"SELECT count({column}) FROM sales_raw")
        assert cut_nums == [(cut_num,) for cut_num in range(1, 16) if non_null_count]
        assert_non_decreasing(connection, "boundary", ["cut_num"], boundaries_sql)
        assert_no_rows(
            connection,
            f"""SELECT cut_num FROM {boundaries_sql} JOIN sales_raw ON {column} IS NOT NULL GROUP BY cut_num
            HAVING NOT bool_or({column} = boundary)
                OR avg(({column} < boundary)::INT) > cut_num / 16 + 0.01
                OR avg(({column} <= boundary)::INT) < cut_num / 16 - 0.01""",
        )


def test_hot_keys_include_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    connection = load_feeds_into_duckdb(
        data_dir, result=profiling.hot_keys(spark, data_dir)
    )
    for feed, key in profiling.FEED_KEYS.items():
        assert_no_rows(
            connection,
            f"""FROM (SELECT {key} AS key, count(*) AS n, sum(count(*)) OVER () AS total
                FROM {feed.name} GROUP BY {key})
            FULL JOIN (FROM result WHERE feed = '{feed.name}') ON key IS NOT DISTINCT FROM key_value
            WHERE if(feed IS NULL, n >= 0.01 * total, n IS NULL OR n < 0.005 * total
                OR abs(estimated_rows - n) > 0.002 * total OR feed_rows <> total)""",
        )


def test_lateness_quantiles_are_within_rank_tolerance(spark, data_dir):
    connection = load_feeds_into_duckdb(
        data_dir, result=lateness.lateness_quantiles(spark, data_dir)
    )
    delays_sql = """(SELECT batch_num, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay
        FROM spend_events WHERE event_time IS NOT NULL)"""
    assert_same_result(
        connection,
        "SELECT batch_num, event_count, max_seconds FROM result",
        f"SELECT batch_num, count(*) event_count, max(delay) max_seconds FROM {delays_sql} GROUP BY 1",
    )
    assert_no_rows(
        connection,
        "FROM result WHERE p95_seconds NOT BETWEEN p50_seconds AND p99_seconds",
    )
    for percentile in (50, 95, 99):
        assert_no_rows(
            connection,
            f"""SELECT batch_num FROM result JOIN {delays_sql} USING (batch_num) GROUP BY batch_num
            HAVING NOT bool_or(delay = p{percentile}_seconds)
                OR avg((delay < p{percentile}_seconds)::INT) > {percentile / 100 + 0.002}
                OR avg((delay <= p{percentile}_seconds)::INT) < {percentile / 100 - 0.002}""",
        )


def test_rollup_has_exact_sums_and_approximate_customer_counts(spark, data_dir):
    result = revenue.distinct_customers_rollup(spark, data_dir)
    connection = load_feeds_into_duckdb(data_dir, result=result)
    exact_sql = f"""(SELECT ['month_region', 'month', '', 'total'][grouping(order_month, region) + 1]
            AS grain, order_month, region, count(*) AS orders, sum(amount) AS revenue,
            count(DISTINCT customer_id) AS customers
        FROM (SELECT *, date_trunc('month', order_time)::DATE AS order_month FROM {SILVER_ORDERS})
        GROUP BY ROLLUP (order_month, region) HAVING orders > 0)"""
    select_prefix = "SELECT * EXCLUDE (customers) FROM"
    assert_same_result(
        connection, f"{select_prefix} result", f"{select_prefix} {exact_sql}"
    )
    assert_no_rows(
        connection,
        f"""FROM result AS r JOIN {exact_sql} AS e
        ON (r.grain, r.order_month, r.region)
            IS NOT DISTINCT FROM (e.grain, e.order_month, e.region)
        WHERE abs(r.customers - e.customers) > greatest(2, 0.05 * e.customers)""",
    )


def test_segments_converge_with_inertia_no_worse_than_revenue_quartiles(
    spark, data_dir
):
    connection = load_feeds_into_duckdb(
        data_dir, result=revenue.customer_segments(spark, data_dir)
    )
    assert_same_result(
        connection,
        "SELECT * EXCLUDE (segment) FROM result",
        f"""SELECT customer_id, sum(amount) AS total_revenue, count(*) AS total_orders
        FROM {SILVER_ORDERS} WHERE customer_id IS NOT NULL GROUP BY customer_id""",
    )
    customers = connection.sql(
        "SELECT total_revenue, total_orders, segment FROM result ORDER BY 1, customer_id"
    ).fetchall()
    if not customers:
        return
    revenues, order_counts, segments = np.array(customers).T
    features = np.log(
        np.column_stack(
            [np.nan_to_num(revenues, nan=np.nanmax(revenues)), order_counts]
        )
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(features)), labels.astype(int)], distances.min(
            axis=1
        )

    assigned_distances, nearest_distances = compute_squared_distances(segments)
    quartile_distances, _ = compute_squared_distances(
        np.arange(len(features)) * 4 // len(features)
    )
    assert set(segments) == {0, 1, 2, 3}
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95
    assert assigned_distances.sum() <= quartile_distances.sum()
    mean_revenue_sql = (
        "(SELECT segment, avg(total_revenue) AS mean FROM result GROUP BY segment)"
    )
    assert_non_decreasing(connection, "mean", ["segment"], mean_revenue_sql)


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(k_means, "_MAX_PASSES", 1)
    points_df = spark.range(100)
    with pytest.raises(ArithmeticError, match="did not settle"):
        k_means.fit_k_means(points_df, ["id"], points_df.id % 2, k=2)


@pytest.mark.parametrize("outliers", [[], [50.0], [1.0, 50.0, 900.0]])
def test_low_cardinality_revenue_yields_one_segment_per_value(
    spark, frame, target, outliers
):
    amounts = [10.0] * 60 + outliers
    orders = [
        (customer_id, amount, "COMPLETED") for customer_id, amount in enumerate(amounts)
    ]
    feed_df = frame("customer_id bigint, amount double, status string", *orders)
    feed_df.write.parquet(f"{target}/order_feed.parquet")
    segments_df = (
        revenue.customer_segments(spark, target)
        .select("segment", "total_revenue")
        .distinct()
    )
    assert sorted(segments_df.collect()) == list(enumerate(sorted(set(amounts))))
