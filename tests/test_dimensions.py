"""Tests for full rebuilds and incremental updates of SCD Type 1 and Type 2 tables."""

import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.operators import scd
from strata.tables.dimensions import ScdType1Table, ScdType2Table
from tests.helpers import to_multiset

SCHEMA = "key string, sequence int, city string"
DELETE_MARKER = "-"
SPEC = scd.ChangeSpec(
    ["key"], "sequence", f"city = '{DELETE_MARKER}'", except_columns=["sequence"]
)

# Maps each key to (events in arrival order, expected history).
SCENARIOS = {
    "late update after delete": ([(9, DELETE_MARKER), (5, "A")], [("A", 5, 9)]),
    "late split": (
        [(1, "A"), (9, "B"), (5, "C")],
        [("A", 1, 5), ("C", 5, 9), ("B", 9, None)],
    ),
    "late merge": ([(1, "A"), (9, "B"), (5, "B")], [("A", 1, 5), ("B", 5, None)]),
    "repeat turns change": (
        [(1, "A"), (9, "A"), (5, DELETE_MARKER)],
        [("A", 1, 5), ("A", 9, None)],
    ),
    "no change": ([(1, "A"), (2, "A"), (3, None)], [("A", 1, 3), (None, 3, None)]),
    "delete first": ([(1, DELETE_MARKER)], []),
    "back again": (
        [(1, "A"), (3, DELETE_MARKER), (4, DELETE_MARKER), (6, "A")],
        [("A", 1, 3), ("A", 6, None)],
    ),
    "exact copy": ([(1, "A"), (1, "A")], [("A", 1, None)]),
    "tie": ([(1, "A"), (1, "B"), (2, "C"), (2, DELETE_MARKER)], [("B", 1, 2)]),
    None: ([(2, "B"), (1, "A")], [("A", 1, 2), ("B", 2, None)]),
}
EVENTS = [(key, *event) for key, (events, _) in SCENARIOS.items() for event in events]
EXPECTED_HISTORY = [
    (key, *version) for key, (_, versions) in SCENARIOS.items() for version in versions
]


def get_current_versions(history):
    return [(key, city) for key, city, _, end in history if end is None]


def compute_reference_history(events):
    sorted_events = sorted(
        events,
        key=lambda event: (*event[:2], event[2] == DELETE_MARKER, event[2] or ""),
    )
    versions, open_versions = [], {}
    for (key, sequence), city in {
        event[:2]: event[2] for event in sorted_events
    }.items():
        if key in open_versions and open_versions[key][1] == city:
            continue
        if key in open_versions:
            open_versions.pop(key)[3] = sequence
        if city != DELETE_MARKER:
            open_versions[key] = [key, city, sequence, None]
            versions.append(open_versions[key])
    return versions


def assert_batches_produce_history(expected_history, batches, frame, target):
    received_events = []
    for batch in batches:
        received_events += batch
        events_df = frame(SCHEMA, *batch)
        scd1_table = ScdType1Table(f"{target}/current", events_df, SPEC)
        scd1_table.apply(events_df)
        scd2_table = ScdType2Table(f"{target}/history", events_df, SPEC)
        scd2_table.apply(events_df, all_events=frame(SCHEMA, *received_events))
    assert to_multiset(scd2_table.read()) == to_multiset(expected_history)
    assert to_multiset(scd1_table.read()) == to_multiset(
        get_current_versions(expected_history)
    )


def test_full_rebuild_orders_events_by_sequence(frame):
    events_df = frame(SCHEMA, *EVENTS)
    assert to_multiset(scd.history(events_df, SPEC)) == to_multiset(EXPECTED_HISTORY)
    assert to_multiset(scd.build_scd1_snapshot(events_df, SPEC)) == to_multiset(
        get_current_versions(EXPECTED_HISTORY)
    )
    deleted_keys = SCENARIOS.keys() - {
        key for key, _ in get_current_versions(EXPECTED_HISTORY)
    }
    assert to_multiset(scd.deleted_keys(events_df, SPEC)) == to_multiset(
        [(key,) for key in deleted_keys]
    )


def test_incremental_updates_match_full_rebuild(frame, target):
    batches = [
        [(key, *events[i]) for key, (events, _) in SCENARIOS.items() if i < len(events)]
        for i in range(4)
    ]
    assert_batches_produce_history(EXPECTED_HISTORY, batches, frame, target)


@pytest.mark.parametrize("sizes", [(130, 130, 140), (380, 10, 10)])
@pytest.mark.parametrize("huge", [False, True])
def test_result_is_independent_of_arrival_order_and_batching(
    request, frame, target, sizes, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(sizes[0])
    keys = ["hot"] * 10 + list("abcdefghijklmnopqrst")
    cities = [None, "A", "A", "B", DELETE_MARKER]
    batches = [
        [
            (rng.choice(keys), rng.randrange(150), rng.choice(cities))
            for _ in range(size)
        ]
        for size in sizes
    ]
    assert_batches_produce_history(
        compute_reference_history(sum(batches, [])), batches, frame, target
    )


def test_untracked_column_change_does_not_create_version(frame):
    events_df = frame(f"{SCHEMA}, note string", ("k", 1, "A", "x"), ("k", 2, "A", "y"))
    assert scd.history(events_df, SPEC).count() == 2
    assert to_multiset(
        scd.history(events_df, replace(SPEC, tracked=["city"]))
    ) == to_multiset([("k", "A", "x", 1, None)])


def test_effective_range_includes_start_and_excludes_end(frame):
    history_df = scd.history(
        frame(SCHEMA, ("k", 1, "A"), ("k", 5, "B"), ("k", 9, DELETE_MARKER)), SPEC
    )
    for sequence, expected_cities in {
        0: [],
        1: ["A"],
        4: ["A"],
        5: ["B"],
        9: [],
    }.items():
        effective_versions = history_df.filter(
            scd.is_effective_at(F.lit(sequence))
        ).collect()
        assert [version.city for version in effective_versions] == expected_cities


def test_supports_composite_key_and_timestamp_sequence(frame, target):
    spec = scd.ChangeSpec(["shop", "item"], "at", except_columns=["at"])
    schema = "shop int, item string, at timestamp_ntz, price int"
    t1, t2, t3 = (datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 3))
    initial_df = frame(schema, (1, "tea", t1, 3), (1, "tea", t3, 5), (2, "tea", t1, 9))
    late_df = frame(schema, (1, "tea", t2, 4))
    table = ScdType2Table(target, initial_df, spec)
    table.apply(initial_df, all_events=initial_df)
    table.apply(late_df, all_events=initial_df.union(late_df))
    assert to_multiset(table.read()) == to_multiset(
        [
            (1, "tea", 3, t1, t2),
            (1, "tea", 4, t2, t3),
            (1, "tea", 5, t3, None),
            (2, "tea", 9, t1, None),
        ]
    )
    assert table.entries(first=table.version).count() == 2


def test_null_sequence_raises(frame):
    with pytest.raises(PySparkException, match="has no sequence"):
        scd.build_scd1_snapshot(frame(SCHEMA, ("k", None, "A")), SPEC).collect()
