"""Tests that windowed payment streams limit their state partitions to reduce driver load."""

from datetime import datetime, timedelta

import pytest
from pyspark import SparkContext

from strata.plans import payment_streams
from strata.session import SHUFFLE_PARTITIONS, overridden
from strata.sources.feeds import SPEND_EVENTS, Feed
from tests.helpers import to_multiset

EARLY = datetime(2024, 1, 1)
LATER = EARLY + timedelta(minutes=5)


@pytest.fixture
def run_as_if_128_mb(spark, frame, tmp_path, monkeypatch):
    """Provide a function that runs a query on two payments with the feed size mocked to 128 MB.

    The function returns the window totals and the number of state partitions.
    """
    payments = [(1, 7, 1.0, EARLY, LATER, 0), (2, 7, 2.0, LATER, LATER, 0)]
    frame(SPEND_EVENTS.schema, *payments).write.parquet(
        f"{tmp_path}/spend_events.parquet"
    )
    monkeypatch.setattr(Feed, "size_bytes", lambda *_: 128 << 20)
    monkeypatch.setattr(
        payment_streams, "new_path", lambda _, purpose: f"{tmp_path}/{purpose}"
    )

    def run_query(query):
        with overridden(spark, {SHUFFLE_PARTITIONS: "200"}):
            totals = to_multiset(
                query(spark, str(tmp_path)).select("window_start", "total_amount")
            )
        return totals, len(list(tmp_path.glob("*/checkpoint/state/0/[0-9]*")))

    return run_query


def test_watermarked_stream_limits_state_partitions_for_large_feed(
    spark, run_as_if_128_mb
):
    totals, num_partitions = run_as_if_128_mb(payment_streams.watermarked_window_sums)
    assert totals == to_multiset([(EARLY, 1.0)])
    assert 16 <= num_partitions <= max(16, spark.sparkContext.defaultParallelism)


def test_upsert_stream_limits_state_partitions_for_large_feed(spark, run_as_if_128_mb):
    totals, num_partitions = run_as_if_128_mb(payment_streams.window_sums_upsert_stream)
    assert totals == to_multiset([(EARLY, 1.0), (LATER, 2.0)])
    assert 16 <= num_partitions <= max(16, spark.sparkContext.defaultParallelism)


def test_upsert_stream_limits_state_partitions_with_high_parallelism(
    run_as_if_128_mb, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 64)
    totals, num_partitions = run_as_if_128_mb(payment_streams.window_sums_upsert_stream)
    assert totals == to_multiset([(EARLY, 1.0), (LATER, 2.0)])
    assert num_partitions == 16
