"""Tests for bin packing with multiple bin capacities."""

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import queries
from strata.llm.packing import (
    pack_best_fit_decreasing,
    pack_documents,
    estimate_training_costs,
)
from strata.llm.recipe import SEQUENCE_LENGTHS
from tests.helpers import to_multiset
from tests.llm.texts import with_clashing_columns

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
# The middle capacity has the lowest cost per token.
COSTS = {8: 12, 16: 18, 32: 40}


def assert_bins_are_valid(chunks, capacities):
    bins = defaultdict(list)
    for chunk in chunks:
        bins[chunk.bin_id].append((chunk.bin_offset, chunk.n_tokens, chunk.capacity))
    for contents in bins.values():
        offsets, lengths, sizes = zip(*sorted(contents))
        assert list(offsets) == [sum(lengths[:i]) for i in range(len(lengths))]
        assert set(sizes) == {min(size for size in capacities if size >= sum(lengths))}


def test_opens_cheapest_bin_and_shrinks_it_to_fit():
    # Length 20 needs the largest bin, 13 opens a bin of capacity 16, and 3 fills that bin exactly.
    assert pack_best_fit_decreasing([20, 13, 3, 2], COSTS) == (
        [0, 1, 1, 0],
        [0, 0, 13, 20],
        [32, 16],
    )
    # The second bin opens at capacity 12 based on the total remaining length, but only one item fits.
    assert pack_best_fit_decreasing([7, 7, 7], {8: 9, 12: 10}).capacities == [8, 8, 8]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32)))
def test_bin_assignments_match_brute_force(lengths):
    lengths, free_space, expected = sorted(lengths, reverse=True), [], []
    for i, length in enumerate(lengths):
        if max(free_space, default=0) < length:
            sizes = [size for size in COSTS if size >= length]
            free_space.append(
                min(sizes, key=lambda size: COSTS[size] / min(size, sum(lengths[i:])))
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= length))
        )
        free_space[expected[-1]] -= length
    assert pack_best_fit_decreasing(lengths, COSTS).bins == expected


def test_multiple_sequence_lengths_cost_less_than_max_length_only():
    rng = Random(0)
    costs = estimate_training_costs(SEQUENCE_LENGTHS)
    lengths = sorted(
        min(8192, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(5000)
    )[::-1]
    mixed_capacities, fixed_capacities = (
        pack_best_fit_decreasing(lengths, bin_costs).capacities
        for bin_costs in (costs, {8192: 1})
    )
    assert sum(map(costs.get, mixed_capacities)) < 0.95 * sum(
        map(costs.get, fixed_capacities)
    )
    assert sum(lengths) > 0.99 * sum(mixed_capacities)


def test_packs_each_token_exactly_once_for_edge_cases(frame):
    docs = [
        (1, None),
        (2, 0),
        (3, -4),
        (None, 5),
        (4, 32),
        (5, 33),
        (6, 5000),
        *[(7, 9)] * 40,
    ]
    docs_df = with_clashing_columns(
        frame(LENGTHS_SCHEMA, *docs), "count", "copy", "shard", "capacity"
    )
    chunks = pack_documents(docs_df, COSTS, shard_pieces=30).collect()

    assert_bins_are_valid(chunks, COSTS)
    packed_tokens = Counter(
        (chunk.doc_id, chunk.doc_offset + n)
        for chunk in chunks
        for n in range(chunk.n_tokens)
    )
    assert packed_tokens == Counter(
        (doc_id, n) for doc_id, length in docs for n in range(length or 0)
    )
    assert to_multiset(
        pack_documents(docs_df.repartition(3), COSTS, shard_pieces=30)
    ) == to_multiset(chunks)


def test_accepts_empty_input_and_rejects_empty_capacities(frame):
    assert pack_documents(frame(LENGTHS_SCHEMA), COSTS).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(frame(LENGTHS_SCHEMA), {})


def test_packing_query_token_counts_match_token_files(spark, sample_feeds):
    chunks_df = queries.best_fit_packing(spark, sample_feeds)
    assert_bins_are_valid(chunks_df.collect(), SEQUENCE_LENGTHS)
    expected_df = queries.token_files(spark, sample_feeds).select("doc_id", "n_tokens")
    assert to_multiset(chunks_df.groupBy("doc_id").sum("n_tokens")) == to_multiset(
        expected_df
    )
