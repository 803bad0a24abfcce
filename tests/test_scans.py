"""Tests that ordered scans match standard window functions while splitting hot keys across tasks."""

import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.as_of import as_of_join
from strata.operators.cut_points import CutPoints
from strata.operators.scans import KeyedScan
from tests.helpers import to_multiset, get_max_partition_size, get_query_plan

SCHEMA = "key string, place bigint, value int"


def generate_skewed_rows(num_rows=600):
    """Generate rows with two hot keys (one of them null) and long runs of null values."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", None, f"cold-{position % 40}"]),
            position,
            None if position // 100 % 2 else rng.choice([None, *range(-5, 6)]),
        )
        for position in range(num_rows)
    ]


def known(values):
    return [value for value in values if value is not None]


REFERENCE_SCANS = {
    "previous": lambda values, i: values[i - 1] if i else None,
    "following": lambda values, i: values[i + 1] if i + 1 < len(values) else None,
    "running_sum": lambda values, i: sum(v) if (v := known(values[: i + 1])) else None,
    "running_max": lambda values, i: max(known(values[: i + 1]), default=None),
    "running_min": lambda values, i: min(known(values[: i + 1]), default=None),
}


@pytest.mark.parametrize("method", REFERENCE_SCANS)
def test_sliced_scan_matches_sequential_scan_per_key(frame, as_if_huge, method):
    data = generate_skewed_rows()
    df = frame(SCHEMA, *data)
    scan = KeyedScan.fit(df, ["key"], ["place"])
    assert scan.cuts

    expected = {}
    for key in {row[0] for row in data}:
        _, positions, values = zip(*[row for row in data if row[0] == key])
        expected |= {
            position: REFERENCE_SCANS[method](values, i)
            for i, position in enumerate(positions)
        }
    result_df = getattr(scan, method)(df, "result", F.col("value"))
    assert to_multiset(result_df.select("place", "result")) == to_multiset(
        list(expected.items())
    )


def test_trailing_window_spans_multiple_slices(frame, as_if_huge):
    data = generate_skewed_rows()
    df = frame(SCHEMA, *data)
    result_df = KeyedScan.fit(df, ["key"], ["place"]).trailing(
        df, "last", F.col("place"), 25
    )
    for row in result_df.collect():
        preceding = [
            position
            for key, position, _ in data
            if key == row.key and position < row.place
        ]
        assert row.last == preceding[-25:]


def test_hot_key_is_split_across_partitions(spark, as_if_huge, fixed_partitions):
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, -1, id) AS key", "id AS place")
    result_df = KeyedScan.fit(df, ["key"], ["place"]).previous(
        df, "before", F.col("place")
    )
    assert get_max_partition_size(result_df) < 20_000 / 3


@pytest.mark.parametrize("copies", [2, 600])
def test_breaks_and_groups_ties_regardless_of_duplicate_count(
    frame, as_if_huge, copies
):
    data = [*generate_skewed_rows(), *[("hot", 700, i % 7) for i in range(copies)]]
    df = frame(SCHEMA, *data)
    scan = KeyedScan.fit(df, ["key"], ["place"])
    assert scan.cuts.has_repeats == (copies > 2)

    deduplicated_df = scan.break_ties(df, ["value"]).select(*df.columns)
    assert to_multiset(deduplicated_df) == to_multiset(
        [*generate_skewed_rows(), ("hot", 700, min(copies - 1, 6))]
    )
    expected_counts = Counter(row[:2] for row in data)
    counts_df = scan.group_ties(df).count().select("key", "place", "count")
    assert to_multiset(counts_df) == to_multiset(
        [(*group, count) for group, count in expected_counts.items()]
    )


def test_chained_scans_shuffle_once_without_hot_keys(frame):
    df = frame(SCHEMA, *generate_skewed_rows())
    scan = KeyedScan.fit(df, ["key"], ["place"])
    lagged_df = scan.previous(scan.break_ties(df, []), "before", F.col("value"))
    chained_df = scan.following(lagged_df.filter("before > 0"), "after", F.col("value"))
    assert get_query_plan(chained_df).count(") Exchange") == 1


@pytest.mark.parametrize("cuts", [[], [3], [1, 1, 4, 6, 6, 6, 9], [None, None, 2, 5]])
def test_range_index_equals_count_of_lower_cut_points(frame, cuts):
    def sort_key(value):
        return -1 if value is None else value

    values = [None, *range(11)]
    cut_points = CutPoints.collect(frame("at int", *[(cut,) for cut in cuts]))
    result_df = cut_points.with_range(
        frame("v int", *[(v,) for v in values]), "range", [F.col("v")]
    )
    assert to_multiset(result_df) == to_multiset(
        [(v, bisect_left(cuts, sort_key(v), key=sort_key)) for v in values]
    )


def test_range_filter_plan_stays_small_with_many_cut_points(spark):
    cut_points = CutPoints.collect(spark.range(0, 1000, 2))
    filtered_df = cut_points.with_range(
        spark.range(1000), "range", [F.col("id")]
    ).filter("range = 7")
    assert get_query_plan(filtered_df).count("if (") < 20
    assert to_multiset(filtered_df) == to_multiset([(13, 7), (14, 7)])


def test_as_of_join_matches_brute_force_lookup(frame, as_if_huge):
    rng = random.Random(2)

    def generate_rows(num_rows):
        keys = [1, 1, 1, 2, 3, None]
        times = [None, 50, 50, *range(0, 100, 5)]
        return [
            (rng.choice(keys), rng.choice(times), row_id) for row_id in range(num_rows)
        ]

    def get_latest_change_number(key, time):
        valid_changes = [
            change for change in changes if None not in (*change, key, time)
        ]
        return max(
            (n for k, t, n in valid_changes if k == key and t <= time), default=None
        )

    facts = generate_rows(500)
    changes = generate_rows(60)
    joined_df = as_of_join(
        frame("key int, at int, id int", *facts),
        frame("key int, since int, number int", *changes),
        ["key"],
        fact_time="at",
        change_time="since",
        match=F.col("number"),
        name="latest",
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*fact, get_latest_change_number(*fact[:2])) for fact in facts]
    )
