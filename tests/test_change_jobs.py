"""Tests for crash recovery and late data in the CDC and upsert jobs. Customer data is synthetic."""

import json
from datetime import datetime, timedelta

import pytest

from strata.jobs import customers, keyed_values
from strata.tables import cleanup, maintenance
from tests.helpers import to_multiset, get_source_files, corrupt_files

EVENTS_SCHEMA = "customer_id bigint, city string, operation string, sequence_num bigint"
UPDATES_SCHEMA = "id bigint, value bigint, sent_at timestamp_ntz"
MONDAY = datetime(2024, 8, 19)
TUESDAY = datetime(2024, 8, 20)


def collect_cities(table, *extra_columns):
    return to_multiset(table.read().select("customer_id", "city", *extra_columns))


def test_changing_scd_types_does_not_skip_events(spark, frame, landing, target):
    landing.rows(0, frame(EVENTS_SCHEMA, (1, "Oslo", "INSERT", 1)))
    customers.run_change_feed(spark, landing.path, target, scd_types=[2])
    landing.rows(1, frame(EVENTS_SCHEMA, (2, "Rome", "INSERT", 2)))
    tables = customers.run_change_feed(spark, landing.path, target, scd_types=[1])
    assert (
        collect_cities(tables.current)
        == collect_cities(tables.history)
        == to_multiset([(1, "Oslo"), (2, "Rome")])
    )


@pytest.fixture
def three_deliveries(spark, frame, landing, target):
    batches = [
        [(1, "Oslo", "INSERT", 1), (2, "Bern", "INSERT", 2)],
        [(1, "Rome", "UPDATE", 6), (2, None, "DELETE", 7)],
        [(1, "Nice", "UPDATE", 4), (3, "Graz", "INSERT", 8)],
    ]
    for batch_num, events in enumerate(batches):
        landing.rows(batch_num, frame(EVENTS_SCHEMA, *events))
        tables = customers.run_change_feed(spark, landing.path, target)
    return tables


def test_replay_excludes_rolled_back_events_and_includes_vacuumed_events(
    spark, landing, target, three_deliveries
):
    before = three_deliveries
    before.events.restore(1)
    maintenance.compact(before.events)
    cleanup.vacuum(before.events, timedelta(0), force=True)
    before.current.restore(0)
    before.history.restore(0)
    after = customers.run_change_feed(spark, landing.path, target)

    assert collect_cities(after.current) == to_multiset([(1, "Rome")])
    assert collect_cities(after.history, "__END_AT") == to_multiset(
        [(1, "Oslo", 6), (1, "Rome", None), (2, "Bern", 7)]
    )


def test_late_event_replay_prunes_event_files_by_key(
    spark, frame, landing, target, fixed_partitions
):
    landing.rows(
        0, frame(EVENTS_SCHEMA, *[(n, "Oslo", "INSERT", 10 + n) for n in range(80)])
    )
    events_df = customers.run_change_feed(
        spark, landing.path, target, scd_types=[2]
    ).events.read()
    corrupt_files(
        get_source_files(events_df)
        - get_source_files(events_df.filter("customer_id = 3"))
    )

    landing.rows(
        1, frame(EVENTS_SCHEMA, (3, "Bern", "UPDATE", 1), (70, "Rome", "UPDATE", 500))
    )
    history_df = customers.run_change_feed(
        spark, landing.path, target, scd_types=[2]
    ).history.read()
    assert to_multiset(
        history_df.filter("customer_id IN (3, 70)").select("city", "__END_AT")
    ) == to_multiset([("Bern", 13), ("Oslo", None), ("Oslo", 500), ("Rome", None)])


def test_processes_file_backlog_in_batches_and_quarantines_invalid_lines(
    spark, landing, target
):
    def make_line(**fields):
        return json.dumps({"customer_id": 1, "op": "u", **fields})

    landing.lines(0, make_line(city="Rome", ts_ms=7), make_line(city="Nice"), "{")
    landing.lines(
        0,
        make_line(city="Oslo", ts_ms=3),
        make_line(op="D", ts_ms=8),
        make_line(customer_id="1"),
    )
    tables = customers.run_change_files(
        spark, landing.path, target, name="crm.people", max_files=1
    )

    assert tables.current.version == 1
    assert to_multiset(spark.table("crm.people_current")) == to_multiset(
        [(1, None, "Rome", 7)]
    )
    assert to_multiset(
        spark.table("crm.people_history").select("city", "__START_AT", "__END_AT")
    ) == to_multiset([("Oslo", 3, 7), ("Rome", 7, None)])
    rejection_reasons = sorted(
        row.problem for row in spark.table("crm.people_rejected").collect()
    )
    assert rejection_reasons == ["bad_op", "no_key", "no_sequence", "not_object"]


def test_vacuum_does_not_affect_subsequent_upserts(spark, frame, landing, target):
    landing.rows(0, frame(UPDATES_SCHEMA, (1, 10, MONDAY)))
    cleanup.vacuum(keyed_values.run_upserts(spark, landing.path, target).log)
    landing.rows(1, frame(UPDATES_SCHEMA, (1, 11, TUESDAY), (2, 20, MONDAY)))
    table = keyed_values.run_upserts(spark, landing.path, target)
    assert to_multiset(table.read()) == to_multiset(
        [(1, 11, MONDAY, TUESDAY), (2, 20, TUESDAY, TUESDAY)]
    )
