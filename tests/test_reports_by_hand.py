"""Edge-case tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from strata.plans import discover_plans
from strata.sources.feeds import ALL_FEEDS
from strata.sources.literals import to_struct_type
from tests.helpers import to_multiset

MB = 1024 * 1024
TICK = timedelta(microseconds=1)
# A Monday, and the seven-day retention cutoff as of the file inventory snapshot.
MONDAY = datetime(2024, 8, 5)
CUTOFF = datetime(2024, 8, 25)
COMPLETED = "COMPLETED"


def at(seconds):
    return MONDAY + timedelta(seconds=seconds)


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes a feed with the given columns, leaving the others null."""

    def write_feed(feed_name, columns, *rows):
        [feed] = [feed for feed in ALL_FEEDS if feed.name == feed_name]
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(
            records, to_arrow_schema(to_struct_type(feed.schema))
        )
        pq.write_table(table, tmp_path / f"{feed_name}.parquet")

    return write_feed


@pytest.fixture
def expect(spark, tmp_path):
    def assert_report_rows(report_name, *expected_rows):
        assert to_multiset(
            discover_plans()[report_name](spark, str(tmp_path))
        ) == to_multiset(list(expected_rows))

    return assert_report_rows


def test_commit_summaries_ignore_invalid_metrics(given, expect):
    given(
        "commit_log",
        "table_id version committed_at operation user_name operation_metrics",
        (1, 0, at(0), "WRITE", "ann", {"numOutputRows": "007", "numAddedFiles": "-1"}),
        (1, 1, at(9), "DELETE", "ann", {"numDeletedRows": "5", "numRemovedFiles": "2"}),
        (1, 2, at(3), "DELETE", "ann", {"numDeletedRows": "1" * 16}),
        (1, 5, at(4), "DELETE", None, None),
        (1, 9, at(5), "delete", "bob", {"numDeletedRows": "1", "numoutputrows": "1"}),
    )
    expect(
        "delete_audit",
        (1, "ann", 2, 5, 1, at(3), at(9), 2),
        (1, None, 1, None, 1, at(4), at(4), 5),
    )
    expect(
        "history_operation_summary",
        (1, "WRITE", 1, 7, None, None, 0, at(0), "ann", 4),
        (1, "DELETE", 3, None, None, 2, 5, at(4), None, 1),
        (1, "delete", 1, None, None, None, 9, at(5), "bob", 0),
    )


def test_commit_is_flagged_only_when_more_than_10x_from_median(given, expect):
    # The fifth write has too little history; the sixth is exactly 10x the median of prior writes.
    row_counts = {0: 10, 1: 10, 2: 20, 3: 30, 4: 9000, 5: 200, 7: 251, 8: 3, 9: 2}
    merge_commits = [
        (1, v, at(v), "MERGE", {"numOutputRows": str(count)})
        for v, count in row_counts.items()
    ]
    optimize_commit = (1, 6, at(6), "OPTIMIZE", {"numOutputRows": "99999"})
    columns = "table_id version committed_at operation operation_metrics"
    given("commit_log", columns, *merge_commits, optimize_commit)
    expect(
        "suspect_commits",
        (1, 7, at(7), None, 251, 25.0, 6),
        (1, 9, at(9), None, 2, 25.0, 8),
    )


def test_run_events_are_deduplicated_and_highest_id_breaks_ties(given, expect):
    duplicate_event = (
        1,
        7,
        1,
        "flow_progress",
        at(0) - TICK,
        "RUNNING",
        5,
        [("a", 3, 1), (None, 0, 4)],
    )
    two_weeks_later = MONDAY + timedelta(days=14)
    given(
        "run_events",
        "event_id run_id table_id event_type logged_at status rows_written expectations",
        duplicate_event,
        duplicate_event,
        (2, 7, 1, "flow_progress", at(0), COMPLETED, None, [("a", None, 0)]),
        (3, 7, 1, "flow_progress", at(0), None, 2, [("A", None, 2)]),
        (4, 8, 1, "flow_progress", two_weeks_later, "FAILED", None, [("a", 1, 1)]),
        (5, 8, None, "flow_progress", at(0), COMPLETED, 9, None),
        (6, 8, 1, "update_progress", at(0), COMPLETED, 9, []),
    )
    expect(
        "event_log_flow_progress",
        (7, 1, at(0) - TICK, at(0), 7, 0, 7, None),
        (8, 1, two_weeks_later, two_weeks_later, 0, 0, 1, "FAILED"),
    )
    expect(
        "event_log_quality_trend",
        (1, "a", date(2024, 7, 29), 3, 1, 0.25, None),
        (1, "a", date(2024, 8, 5), 0, 0, None, 0.25),
        (1, "a", date(2024, 8, 19), 1, 1, 0.5, None),
        (1, "A", date(2024, 8, 5), 0, 2, 1.0, None),
    )


def test_failures_propagate_along_shortest_lineage_path(given, expect):
    edges = [(1, 2), (2, 3), (3, 2), (3, 3), (None, 1), (4, 3)]
    given(
        "run_events",
        "event_id run_id event_type input_table_id table_id logged_at status",
        *[
            (event_id, 7, "flow_definition", *edge, at(0), None)
            for event_id, edge in enumerate(edges)
        ],
        (10, 7, "flow_progress", None, 1, at(1), "FAILED"),
        (11, 7, "flow_progress", None, 4, at(1), "FAILED"),
        (12, 8, "flow_progress", None, 4, at(1), COMPLETED),
    )
    expect(
        "lineage_downstream",
        (1, 2, 1),
        (1, 3, 2),
        (2, 3, 1),
        (3, 2, 1),
        (4, 3, 1),
        (4, 2, 2),
    )
    expect(
        "failed_run_impact",
        *[(table_id, 1, 7, at(1), table_id - 1) for table_id in (1, 2, 3)],
    )


@pytest.fixture
def changes(given):
    april = datetime(2024, 4, 1)
    given(
        "cdc_events",
        "customer_id sequence_num operation city event_time batch_num",
        (1, 1, "INSERT", "Oslo", april - TICK, 0),
        (1, 3, "UPDATE", "Oslo", None, 6),
        (1, 2, "delete", "oslo", april, 7),
        (2, 1, "UPDATE", "Rome", april - TICK, 5),
        (2, 4, "UPDATE", "Bern", april, 7),
        (2, 4, "DELETE", None, april, 6),
        (2, 4, "DELETE", None, april, 7),
        (3, 1, "DELETE", None, april, 0),
        (4, 1, None, None, april, 6),
    )


def test_point_in_time_customer_state_follows_sequence_order(changes, expect):
    march_end = date(2024, 3, 31)
    june_end = date(2024, 6, 30)
    expect(
        "customer_city_on_date",
        (march_end, 1, None, "Oslo", 1),
        (march_end, 2, None, "Rome", 1),
        (june_end, 1, None, "oslo", 2),
        (june_end, 4, None, None, 1),
    )
    expect("city_changes_per_quarter", (date(2024, 4, 1), 1, 1), (None, 1, 1))


def test_late_duplicate_and_conflicting_cdc_events_are_counted(changes, expect):
    expect("cdc_tombstones", (2, 4, 6, 1, True), (3, 1, 0, 0, False))
    expect(
        "cdc_arrival_report",
        (0, 2, 2, 2, 0, 0),
        (5, 1, 1, 1, 0, 0),
        (6, 3, 3, 3, 0, 0),
        (7, 3, 2, 0, 1, 2),
    )
    expect(
        "cdc_operation_audit",
        ("INSERT", "absent", 1, 1, True),
        ("UPDATE", "absent", 1, 1, False),
        ("UPDATE", "live", 2, 2, True),
        ("DELETE", "live", 1, 1, True),
        ("DELETE", "absent", 1, 1, False),
        ("delete", "live", 1, 1, False),
        (None, "absent", 1, 1, False),
    )


def test_version_diff_includes_only_applied_changes(changes, expect):
    expect(
        "version_diff",
        (2, "delete", None, "Rome", None, None),
        (4, "insert", *[None] * 4),
    )
    expect(
        "change_feed_city_counts",
        (0, "Oslo", 1, 0, 1),
        (5, "Rome", 1, 0, 1),
        (6, "Rome", 0, 1, 0),
        (6, None, 1, 0, 1),
    )


@pytest.fixture
def orders(given):
    given(
        "order_feed",
        "order_id batch_num customer_id amount region status",
        (1, 0, 1, 250.0, "APAC", COMPLETED),
        (1, 0, 1, 250.0, "APAC", COMPLETED),
        (2, 0, 2, 0.0, "MARS", COMPLETED),
        (3, 0, None, 5.0, None, COMPLETED),
        (3, 1, None, 5.0, None, "completed"),
        (4, 3, 1, 4500.5, "APAC", COMPLETED),
        (4, 3, 1, 1.0, "APAC", None),
        (2, 3, 2, 2000.0, "", COMPLETED),
    )


def test_dedup_and_reconciliation_account_for_all_orders(orders, expect):
    expect(
        "silver_orders_dedup",
        (1, None, 1, 250.0, "APAC", 0, 2),
        (2, None, 2, 2000.0, "", 3, 2),
    )
    expect(
        "layer_reconciliation",
        (0, 4, 0, 1, 3, 1, 505.0, 2),
        (1, 1, 1, 0, 0, 0, 0.0, 0),
        (3, 3, 1, 0, 2, 1, 6500.5, 2),
    )


def test_expectations_are_evaluated_on_all_completed_orders(orders, expect):
    expect(
        "expectation_trend",
        (0, "order_id must not be null", 4, 0, 0.0, None, 0),
        (3, "order_id must not be null", 2, 0, 0.0, 0.0, 0),
        (0, "amount must be positive", 4, 1, 0.25, None, 1),
        (3, "amount must be positive", 2, 0, 0.0, 0.25, 1),
        (0, "region is known", 4, 2, 0.5, None, 2),
        (3, "region is known", 2, 1, 0.5, 0.5, 3),
    )
    expect("unknown_region_review", (None, 1, 5.0, 0, 0, 0), ("", 1, 2000.0, 1, 3, 3))


def test_revenue_at_threshold_stays_in_lower_tier(orders, changes, expect):
    expect(
        "gold_tier_transitions",
        (0, "NONE", "STANDARD", 2),
        (3, "STANDARD", "PLATINUM", 1),
        (3, "NONE", "SILVER", 1),
    )
    expect(
        "gold_with_current_customer",
        (1, "APAC", 5000.5, 3, "PLATINUM", "live", None, "Oslo"),
        (2, "", 2000.0, 1, "SILVER", "deleted", None, None),
        (None, None, 5.0, 1, "STANDARD", "unknown", None, None),
    )


@pytest.fixture
def payments(given):
    """Write payments whose first batch advances the watermark exactly to the first window's end."""
    given(
        "spend_events",
        "batch_num user_id amount event_time arrived_at",
        (0, 1, 1.0, at(0), at(29)),
        (0, 1, 2.0, at(90), at(90)),
        (1, 1, 4.0, at(30) - TICK, at(100)),
        (1, None, None, at(5), at(100)),
        (1, 1, 8.0, at(30), at(100.5)),
        (1, 1, 16.0, None, at(100)),
    )


def test_window_ending_at_watermark_is_closed(payments, expect):
    expect(
        "window_late_corrections", (at(0), 1, 1, 1.0, 5.0), (at(0), None, 1, None, None)
    )
    expect("watermark_progress", (0, 2, 0, at(30), 60.0, 1), (1, 4, 2, at(30), 70.5, 2))
    expect(
        "watermark_delay_tradeoff",
        (0, 3, 12.0, 3, 0.6),
        (30, 3, 12.0, 3, 0.6),
        (60, 2, 4.0, 2, 0.4),
        *[(delay, 0, 0.0, 0, 0.0) for delay in (120, 300, 900)],
    )


def test_event_time_and_arrival_time_windows_group_payments_differently(
    payments, expect
):
    expect(
        "event_vs_arrival_windows",
        (at(0), 3, 5.0, 1, 1.0, 1),
        (at(30), 1, 8.0, 0, 0.0, 0),
        (at(90), 1, 2.0, 4, 14.0, 1),
    )


def test_files_are_small_only_below_ten_megabytes(given, expect):
    given(
        "data_files",
        "table_id partition_dir size_bytes added_version removed_version",
        (1, "a", 20 * MB, 0, None),
        (1, "b", 0, 0, None),
        (2, "a", 2048, 0, None),
        (2, "b", 0, 0, None),
        (2, "c", 999 * MB, 0, 1),
        (2, "c", 999 * MB, None, None),
        (3, None, 128 * MB + 1024, 0, None),
    )
    expect(
        "small_file_report",
        (1, 2, 20 * MB, 10240.0, False, 1),
        (2, 2, 2048, 1.0, True, 1),
        (3, 1, 128 * MB + 1024, 131073.0, False, 2),
    )
    expect(
        "over_partitioning_report",
        (1, 2, 20 * MB, 20 * MB, 2, 1, False),
        (2, 2, 2048, 2048, 2, 1, True),
    )


def test_min_max_bounds_are_inclusive_and_missing_stats_skip_no_files(given, expect):
    given(
        "data_files",
        "table_id added_version size_bytes min_region max_region min_customer_id max_customer_id",
        (1, 0, 1, "APAC", "APAC", 1, 42),
        (1, 0, 2, None, None, 42, 50),
        (1, 0, 4, "apac", None, 42, 42),
        (1, 0, 8, None, "EMEA", None, 41),
        (1, 0, 16, None, None, 51, 60),
        (1, 0, 32, None, None, 45, 44),
        (1, None, 64, None, None, 1, 99),
    )
    expect("file_skipping_plan", (1, 2, 4, 3, 60))
    expect("clustering_overlap", (1, 4, 3, 3))


def test_vacuum_retains_file_replaced_exactly_at_cutoff(given, expect):
    before_cutoff = CUTOFF - TICK
    given(
        "data_files",
        "file_id table_id size_bytes written_at added_version removed_version removed_at",
        (1, 1, 1, MONDAY, 0, 2, before_cutoff),
        (2, 1, 2, MONDAY, 1, 2, before_cutoff),
        (3, 1, 4, MONDAY, 2, 3, CUTOFF),
        (4, 1, 8, MONDAY, 2, 3, None),
        (5, 1, 16, before_cutoff, None, None, None),
        (6, 1, 32, CUTOFF, None, None, None),
        (7, 2, 64, MONDAY, 5, None, None),
        (8, 2, 64, MONDAY, 5, None, None),
    )
    commits = [(1, version, "VACUUM", at(version)) for version in range(4)]
    given(
        "commit_log",
        "table_id version operation committed_at",
        *commits,
        (2, 5, "WRITE", at(0)),
    )
    expect(
        "vacuum_dry_run",
        (1, 1, None, 1, "replaced", before_cutoff),
        (2, 1, None, 2, "replaced", before_cutoff),
        (5, 1, None, 16, "uncommitted", before_cutoff),
    )
    expect("vacuum_time_travel_loss", (1, 4, 2, 2, 3), (2, 1, 0, 5, 0))
    expect("maintenance_due", (1, 0, 19, None, at(3)), (2, 1, 0, None, None))
