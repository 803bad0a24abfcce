"""Tests for KeyedTable merges, change feeds, restores, file pruning and replication."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from strata.operators.merge import (
    additive_merge_rule,
    delete_matched,
    insert_unmatched,
    update_matched,
)
from strata.tables import cleanup, maintenance
from strata.tables.keyed import KeyedTable, open_table
from strata.tables.replicas import sync_replica
from tests.helpers import to_multiset, get_source_files, get_query_plan, corrupt_files

SCHEMA = "id int, value int"
START = datetime(2024, 8, 1)
DAY = timedelta(days=1)

# Daily merge batches (a null value deletes the key) and the expected table state after each.
MERGE_BATCHES = [
    {1: 10, 2: 20, None: 0},
    {1: 11, 2: None, 3: 30},
    {1: 11, 2: 22, 4: None, None: 1},
]
EXPECTED_STATES = [
    {1: 10, 2: 20, None: 0},
    {1: 11, 3: 30, None: 0},
    {1: 11, 2: 22, 3: 30, None: 1},
]


def set_or_delete(stored, incoming):
    assignments = {"value": incoming["value"]}
    return [
        delete_matched(when=incoming["value"].isNull()),
        update_matched(assignments),
        insert_unmatched(assignments, when=incoming["value"].isNotNull()),
    ]


def assert_rows_match_state(df, expected_state):
    assert to_multiset(df) == to_multiset(list(expected_state.items()))


@pytest.fixture
def empty(spark, target):
    return KeyedTable(spark, f"{target}/table", SCHEMA, ["id"])


@pytest.fixture
def table(empty, frame):
    rows = [
        (*row, i, START + i * DAY)
        for i, batch in enumerate(MERGE_BATCHES)
        for row in batch.items()
    ]
    source_df = frame(f"{SCHEMA}, batch_num int, at timestamp_ntz", *rows)
    empty.merge_deliveries(source_df, set_or_delete, clock="at")
    return empty


def test_backlog_merge_produces_same_versions_as_sequential_merges(
    spark, table, frame, target
):
    sequential_table = KeyedTable(spark, f"{target}/other", SCHEMA, ["id"])
    for version, (batch, expected_state) in enumerate(
        zip(MERGE_BATCHES, EXPECTED_STATES)
    ):
        sequential_table.merge(frame(SCHEMA, *batch.items()), set_or_delete)
        assert_rows_match_state(table.read(version), expected_state)
    assert to_multiset(sequential_table.entries()) == to_multiset(table.entries())


def test_history_reports_row_counts_per_merge(table):
    metric_names = (
        "numSourceRows",
        "numInsertedRows",
        "numUpdatedRows",
        "numDeletedRows",
        "numTableRows",
    )
    commits = table.history().orderBy("version").collect()
    counts = [
        [int(commit.operation_metrics[name]) for name in metric_names]
        for commit in commits
    ]
    assert counts == [[3, 3, 0, 0, 3], [3, 1, 1, 1, 3], [4, 1, 2, 0, 4]]


def test_duplicate_source_keys_require_order_by(empty, frame):
    source_df = frame(f"{SCHEMA}, sent int", (1, 9, 1), (1, 5, 2), (1, 6, 2))
    with pytest.raises(PySparkException, match="same key"):
        empty.merge(source_df, set_or_delete)
    empty.merge(source_df, set_or_delete, order_by=["sent"])
    assert_rows_match_state(empty.read(), {1: 6})
    assert empty.version == 0


def test_change_feed_for_version_range_excludes_noop_changes(table):
    changes_df = table.change_feed(1, 2)
    assert to_multiset(
        changes_df.select("_commit_version", "_change_type", "id", "value")
    ) == to_multiset(
        [
            (1, "update_preimage", 1, 10),
            (1, "update_postimage", 1, 11),
            (1, "delete", 2, 20),
            (1, "insert", 3, 30),
            (2, "insert", 2, 22),
            (2, "update_preimage", None, 0),
            (2, "update_postimage", None, 1),
        ]
    )
    commit_times_df = changes_df.select(
        "_commit_version", "_commit_timestamp"
    ).distinct()
    assert_rows_match_state(commit_times_df, {1: START + DAY, 2: START + 2 * DAY})


def test_restore_creates_new_version_and_allows_further_merges(table, frame):
    table.restore(0)
    table.merge(frame(SCHEMA, (5, 50)), set_or_delete)
    assert_rows_match_state(table.read(), {**EXPECTED_STATES[0], 5: 50})
    assert_rows_match_state(table.read(2), EXPECTED_STATES[2])
    assert table.history().filter("operation = 'RESTORE'").first().version == 3


def test_small_merge_avoids_table_rewrite_and_shuffle(spark, empty, frame):
    empty.create_if_missing(
        spark.range(100).selectExpr("int(nullif(id, 0)) AS id", "0 AS value")
    )
    empty.merge(frame(SCHEMA, (None, 1), (2, None), (500, 5)), set_or_delete)

    assert empty.entries(first=1).count() == 3
    assert_rows_match_state(
        empty.read(), {1: 0, **dict.fromkeys(range(3, 100), 0), None: 1, 500: 5}
    )
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(empty.read())


def test_merge_prunes_snapshot_files_by_key(spark, empty, frame):
    empty.snapshot_file_bytes = 1000
    empty.create_if_missing(
        spark.range(900).selectExpr("int(nullif(id, 0)) AS id", "1 AS value")
    )
    empty.merge(frame(SCHEMA, (5, None)), set_or_delete)
    empty.compact()
    snapshot_df = empty.state()
    matching_files = get_source_files(
        snapshot_df.filter("id IS NULL OR id IN (5, 800)")
    )
    corrupt_files(get_source_files(snapshot_df) - matching_files)
    corrupt_files(get_source_files(empty.entries()))

    empty.merge(
        frame(SCHEMA, (None, 2), (5, 2), (800, 2)), additive_merge_rule("value")
    )
    new_entries_df = empty.entries(first=empty.version).drop("_version")
    assert to_multiset(new_entries_df) == to_multiset(
        [(None, 3, "update"), (5, 2, "insert"), (800, 3, "update")]
    )


def test_vacuum_retains_snapshots_in_use(table, frame):
    table.compact()
    table.merge(frame(SCHEMA, (5, 50)), set_or_delete)
    table.compact()
    assert len(cleanup.vacuum(table.log, timedelta(0), force=True).removed) == 1
    assert_rows_match_state(table.read(), {**EXPECTED_STATES[2], 5: 50})
    assert_rows_match_state(table.read(3), EXPECTED_STATES[2])


def test_merge_matches_source_keys_of_narrower_type(spark, frame, target):
    table = KeyedTable(spark, target, "id bigint, value int", ["id"])
    table.create_if_missing(spark.range(100).selectExpr("id", "1 AS value"))
    table.merge(frame(SCHEMA, (7, 5)), additive_merge_rule("value"))
    assert_rows_match_state(table.read().filter("value > 1"), {7: 6})


def test_row_count_is_preserved_across_metadata_only_commits(table, frame):
    table.log.set_properties(owner="sales")
    table.merge(frame(SCHEMA, (9, 90)), set_or_delete)
    assert table.log.head.operation_metrics["numTableRows"] == 5


def test_merge_deliveries_rejects_null_batch_num(empty, frame):
    with pytest.raises(ValueError, match="no batch_num"):
        empty.merge_deliveries(
            frame(f"{SCHEMA}, batch_num int", (1, 1, None)), set_or_delete
        )


def test_catalog_table_hides_internal_columns(spark, frame, target):
    table = KeyedTable(
        spark, target, f"{SCHEMA}, _hidden int", ["id"], name="keyed.pairs"
    )
    for batch in MERGE_BATCHES[:2]:
        table.merge(frame(SCHEMA, *batch.items()), set_or_delete)
    assert spark.table("keyed.pairs").columns == ["id", "value"]
    assert_rows_match_state(spark.table("keyed.pairs"), EXPECTED_STATES[1])
    assert_rows_match_state(open_table(spark, target).read(), EXPECTED_STATES[1])


def test_maintenance_compact_rejects_keyed_table_log(table):
    with pytest.raises(TypeError, match="keyed table"):
        maintenance.compact(table.log)
    assert_rows_match_state(table.read(), EXPECTED_STATES[2])


def test_sync_replica_applies_only_net_changes(table, target):
    assert_rows_match_state(
        sync_replica(table, f"{target}/copy", until=0).read(), EXPECTED_STATES[0]
    )
    assert_rows_match_state(
        sync_replica(table, f"{target}/copy", until=1).read(), EXPECTED_STATES[1]
    )
    sync_replica(table, f"{target}/copy")
    replica = sync_replica(table, f"{target}/copy")
    assert_rows_match_state(replica.read(), EXPECTED_STATES[2])
    assert replica.version == 2
    assert replica.entries(first=2).count() == 2


def test_sync_replica_rejects_existing_non_replica_target(table):
    with pytest.raises(ValueError, match="did not come from"):
        sync_replica(table, table.log.root.path)
