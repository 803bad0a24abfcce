"""Tests for the payment jobs: exactly-once appends, watermarks and late data across restarts."""

import logging
from datetime import datetime, timedelta

import pytest

from strata.jobs import payments
from tests.helpers import to_multiset

SCHEMA = """event_id bigint, user_id bigint, amount double, event_time timestamp_ntz,
    arrived_at timestamp_ntz"""


def at(seconds):
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


@pytest.fixture
def pay(frame, landing):
    """Return a function that lands one user's payment batch from {offset in seconds: amount}."""

    def write_batch(batch_num, amounts):
        rows = [
            (second, 1, amount, at(second), at(batch_num))
            for second, amount in amounts.items()
        ]
        landing.rows(batch_num, frame(SCHEMA, *rows))

    return write_batch


def test_archive_assigns_batch_num_to_files_outside_batch_directories(
    spark, frame, landing, target
):
    frame(SCHEMA, (1, 1, 1.0, at(0), at(0))).write.mode("append").parquet(landing.path)
    table = payments.archive_events(spark, landing.path, target)
    assert to_multiset(table.read().select("event_id", "batch_num")) == to_multiset(
        [(1, 0)]
    )


def test_window_is_emitted_once_then_evicted_from_state(
    spark, pay, landing, target, caplog
):
    def process_batch(batch_num, amounts):
        pay(batch_num, amounts)
        closed_df = payments.close_spend_windows(spark, landing.path, target)
        return to_multiset(closed_df.select("window_start", "total_amount"))

    assert not process_batch(0, {5: 1.0, 30: 2.0, 89: 4.0})
    assert process_batch(1, {29: 8.0, 90: 16.0}) == to_multiset([(at(0), 9.0)])
    with caplog.at_level(logging.INFO, "strata"):
        closed_windows = process_batch(2, {10: 32.0, 31: 64.0, 600: 0.5})
    assert closed_windows == to_multiset(
        [(at(0), 9.0), (at(30), 66.0), (at(60), 4.0), (at(90), 16.0)]
    )
    assert "1 dropped as late" in caplog.text
    assert "1 groups open" in caplog.messages[-1]


def test_pre_epoch_events_are_included_in_first_batch(spark, frame, landing, target):
    pre_epoch_times = [datetime(1, 1, 1), datetime(1969, 12, 31, 23, 59, 30)]
    landing.rows(
        0,
        frame(
            SCHEMA,
            *[
                (1, 1, 1.0, event_time, at(0))
                for event_time in [*pre_epoch_times, at(0)]
            ],
        ),
    )
    closed_df = payments.close_spend_windows(spark, landing.path, f"{target}/closed")
    live_df = payments.track_spend_windows(spark, landing.path, f"{target}/live").read()
    for windows_df, expected_starts in (
        (closed_df, pre_epoch_times),
        (live_df, [*pre_epoch_times, at(0)]),
    ):
        assert (
            sorted(windows_df.toArrow()["window_start"].to_pylist()) == expected_starts
        )
