"""Streaming tests on Spark's rate-micro-batch source, which has no files or ``batch_num``."""

import pytest
from pyspark.sql import functions as F

from strata.jobs import keyed_values, payments
from strata.jobs.customers import CUSTOMER_CHANGES
from strata.jobs.medallion import OrderLayers
from strata.streaming.changes import capture_changes
from strata.streaming.sinks import append_stream, merge_stream
from strata.streaming.windows import append_closed_windows, aggregate_with_watermark
from strata.tables.versioned import VersionedTable
from tests.helpers import to_multiset


@pytest.fixture
def counter(spark):
    """Provide a factory for streams that emit the next batch of sequential values on each run."""
    return lambda num_rows: spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=num_rows
    )


def test_each_run_appends_one_version(spark, counter, target):
    stream_df = counter(5).selectExpr(
        "value", "make_timestamp_ntz(2024, 1, 1, 0, 0, value) AS at"
    )
    table = VersionedTable(spark, f"{target}/table", stream_df.schema)
    for _ in range(2):
        append_stream(stream_df, table, f"{target}/checkpoint", clock="at")
    assert sorted(row.value for row in table.read().collect()) == list(range(10))
    assert table.read(0).count() == 5
    assert table.head.committed_at.second == 9


def test_merge_stream_deduplicates_by_id(spark, counter, target):
    stream_df = counter(12).selectExpr("value % 10 AS id", "value")
    table = keyed_values.get_or_create_values_table(spark, target)
    for _ in range(2):
        merge_stream(
            stream_df, table, f"{target}/checkpoint", keyed_values.set_value, ["value"]
        )
    rows = table.read().collect()
    assert sorted(row.value for row in rows) == list(range(14, 24))
    assert all(row.ingested_at < row.updated_at for row in rows)


def test_windows_accept_timezone_aware_timestamps(counter, target):
    stream_df = counter(150).selectExpr(
        "timestamp_seconds(value) AS event_time", "value % 2 AS user_id", "1d AS amount"
    )
    totals_df = aggregate_with_watermark(
        stream_df, payments.SPEND_WINDOWS, [payments.total_amount()]
    )
    closed_windows_df = append_closed_windows(totals_df, target, state_partitions=2)
    assert to_multiset(
        closed_windows_df.select(
            F.unix_seconds("window_end"), "user_id", "total_amount"
        )
    ) == to_multiset([(end, user_id, 15.0) for end in (30, 60) for user_id in (0, 1)])


def test_medallion_pipeline_aggregates_orders_into_gold(spark, counter, target):
    layers = OrderLayers(spark, target)
    layers.run(
        counter(1000).selectExpr(
            "value AS order_id",
            "timestamp AS order_time",
            "int(value % 20) AS customer_id",
            "value % 500 + 1d AS amount",
            "array('APAC', 'EMEA', 'AMER', 'LATAM')[value % 4] AS region",
            "if(value % 10 = 0, 'CANCELLED', 'COMPLETED') AS status",
        )
    )
    gold_by_customer = {
        row.customer_id: row[1:-1] for row in layers.gold.read().collect()
    }
    assert (layers.silver.row_count(), len(gold_by_customer)) == (900, 18)
    assert gold_by_customer[1] == ("EMEA", 12100.0, 50, 242.0, "PLATINUM")
    assert gold_by_customer[19] == ("LATAM", 13000.0, 50, 260.0, "PLATINUM")


def test_cdc_applies_repeated_upserts_and_deletes(counter, target):
    stream_df = counter(18).selectExpr(
        "int(value % 5) AS customer_id",
        "array('London', 'New York', 'Singapore')[value % 3] AS city",
        "if(value % 7 = 0, 'DELETE', 'INSERT') AS operation",
        "value AS sequence_num",
    )
    for _ in range(2):
        tables = capture_changes(stream_df, target, CUSTOMER_CHANGES)
    assert to_multiset(tables.current.read()) == to_multiset(
        [(1, "New York"), (2, "Singapore"), (3, "London"), (4, "New York")]
    )
    history_df = tables.history.read()
    assert history_df.count() == 30
    assert to_multiset(
        history_df.filter("customer_id = 2").select("__START_AT", "__END_AT")
    ) == to_multiset([(2, 7), (12, 17), (17, 22), (22, 27), (27, 32), (32, None)])
