"""Tests for per-source target sizes and the Pareto sampling used to meet them."""

from collections import Counter
from random import Random

import pytest

from strata.llm import queries
from strata.llm.mixing import cyclic_weights, named_weights, plan_mix, random_number
from tests.helpers import to_multiset, get_max_partition_size, get_query_plan
from tests.llm.texts import read_parquet_rows, with_clashing_columns

SIZES_SCHEMA = "doc_id long, source string, size long"


def collect_sampled_by_source(rows):
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.copies * (row.size or 0)
    return sampled_sizes


def test_redistributes_excess_and_approximates_source_targets(frame, as_if_huge):
    rng = Random(0)
    counts = {"B": 100, "a": 3000, "b": 700, "é": 2000, None: 1000}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (n, source, int(rng.lognormvariate(5, 1))) for n, source in enumerate(sources)
    ]
    docs_df = frame(SIZES_SCHEMA, *docs)
    mixed_rows = (
        plan_mix(docs_df, cyclic_weights([3, 1, 2]), 1.5, 2)
        .with_copies(docs_df)
        .collect()
    )

    # Every source except "a" is capped at twice its size, although only "B" and "b"
    # exceed the cap before redistribution.
    sizes = {
        name: sum(size for _, source, size in docs if source == name) for name in counts
    }
    targets = {name: 2 * size for name, size in sizes.items() if name != "a"}
    targets["a"] = 1.5 * sum(sizes.values()) - sum(targets.values())
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert collect_sampled_by_source(mixed_rows) == pytest.approx(targets, rel=0.01)
    assert {row.copies for row in mixed_rows if row.source == "a"} == {0, 1}


def test_samples_lowest_odds_ratios_within_stratum(frame):
    docs = [(n, "only", 128 + n % 50) for n in range(400)]
    docs_df = (
        frame(SIZES_SCHEMA, *docs)
        .repartition(5)
        .withColumn("uniform", random_number(seed=7))
    )
    mixed_rows = (
        plan_mix(docs_df, cyclic_weights([1]), 1.3, 2, seed=7)
        .with_copies(docs_df)
        .collect()
    )

    total = sum(row.size for row in mixed_rows)
    quota = round(0.3 * total**2 / sum(row.size**2 for row in mixed_rows))

    def odds(probability):
        return probability / (1 - probability)

    ranked_rows = sorted(
        mixed_rows, key=lambda row: odds(row.uniform) / odds(quota * row.size / total)
    )
    assert [row.copies for row in ranked_rows] == [2] * quota + [1] * (
        len(docs) - quota
    )


def test_handles_duplicate_empty_and_unweighted_rows(frame):
    docs = [
        *[(None, "a", 10)] * 20,
        (1, "a", None),
        (2, "b", 0),
        (3, "c", 100),
        (4, None, 0),
    ]
    docs_df = with_clashing_columns(
        frame(SIZES_SCHEMA, *docs), "target", "copies", "_rank", "row", "weight"
    )
    mix = plan_mix(docs_df, named_weights({"a": 1, "b": 5}), share=1, max_epochs=3)
    extra_values = ["clash"] * 5
    assert to_multiset(mix.apply(docs_df)) == {
        (None, "a", 10, *extra_values): 30,
        (1, "a", None, *extra_values): 1,
    }
    targets = {row.source: row.target for row in mix.with_copies(docs_df).collect()}
    assert targets == {"a": 300, "b": 0, "c": 0, None: 0}


def test_sample_cutoff_within_duplicates_avoids_partition_skew(spark, fixed_partitions):
    docs_df = spark.range(8000, numPartitions=16).selectExpr(
        "7 doc_id", "'a' source", "10 size"
    )
    mixed_df = plan_mix(docs_df, named_weights({"a": 1}), 1.25, 2).with_copies(docs_df)
    assert to_multiset(mixed_df.select("copies")) == {(1,): 6000, (2,): 2000}
    assert get_max_partition_size(mixed_df) <= 3000


def test_mix_scans_text_column_once_without_shuffle(spark, target):
    columns = ["id doc_id", "'a' source", "100 + id % 9 size", "'some text' text"]
    spark.range(500).selectExpr(*columns).write.parquet(target)
    docs_df = spark.read.parquet(target)
    plan = get_query_plan(
        plan_mix(docs_df, named_weights({"a": 1}), 1.3, 2).apply(docs_df)
    )
    assert plan.count("text:string") == 1 and ") Exchange" not in plan


def test_empty_input_returns_empty_mix(frame):
    assert (
        plan_mix(frame(SIZES_SCHEMA), cyclic_weights([1]), 1.5, 2)
        .apply(frame(SIZES_SCHEMA))
        .collect()
        == []
    )


def test_source_mix_query_meets_targets_and_is_deterministic(
    spark, sample_feeds, fixed_partitions
):
    sizes = Counter()
    for row in read_parquet_rows(sample_feeds, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))}
    targets = {}
    remaining_budget = 1.5 * sizes.total()
    for name in sorted(sizes, key=lambda name: sizes[name] / weights[name]):
        remaining_weight = sum(
            weight for source, weight in weights.items() if source not in targets
        )
        targets[name] = min(
            2 * sizes[name], remaining_budget * weights[name] / remaining_weight
        )
        remaining_budget -= targets[name]

    mixed_rows = queries.source_mix(spark, sample_feeds).collect()
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert all(
        row.source_size == sizes[row.source] and row.taken <= 2 * row.size
        for row in mixed_rows
    )
    for name, sampled_size in collect_sampled_by_source(mixed_rows).items():
        max_doc_size = max(row.size for row in mixed_rows if row.source == name)
        assert abs(sampled_size - targets[name]) <= max_doc_size / 2
    assert to_multiset(queries.source_mix(spark, sample_feeds)) == to_multiset(
        mixed_rows
    )
