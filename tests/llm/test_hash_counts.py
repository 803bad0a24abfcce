"""Tests for count aggregation by hash, using a Counter as the reference implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.hash_counts import (
    pack_bucket_counts,
    unpack_repeated_counts,
    unpack_repeated_positions,
    sum_lists,
)

HASHES = st.sampled_from([0, 1, 2**63 - 1, 2**63, 2**64 - 1]) | st.integers(
    0, 2**64 - 1
)
GROUPS = st.lists(
    st.dictionaries(HASHES, st.sampled_from([0, 1, 2, 2**31])), min_size=1
)


@settings(deadline=None, database=None)
@given(GROUPS, st.integers(1, 5), st.sampled_from([3, 40, 64]))
def test_returns_global_counts_of_repeated_hashes_per_group(
    groups, num_buckets, hash_bits
):
    packed_tables, expected_totals = [], Counter()
    for group_id, group in enumerate(groups):
        hashes, counts = np.array(sorted(group.items()), np.uint64).reshape(-1, 2).T
        packed = pack_bucket_counts(
            hashes, counts, np.arange(len(group)), num_buckets, hash_bits
        )
        packed_tables.append(
            pa.table({"group": pa.repeat(group_id, len(packed["bucket"])), **packed})
        )
        for hash_value, count in group.items():
            expected_totals[hash_value >> 64 - hash_bits] += count

    combined = pa.concat_tables(packed_tables)
    actual_by_group = [{} for _ in groups]
    for bucket in combined["bucket"].unique():
        bucket_totals = sum_lists(combined.filter(pc.field("bucket") == bucket))
        for group_id, actual in enumerate(actual_by_group):
            group_totals = bucket_totals.filter(pc.field("group") == group_id)
            actual.update(
                zip(
                    unpack_repeated_positions(group_totals),
                    unpack_repeated_counts(group_totals),
                )
            )

    for group, actual in zip(groups, actual_by_group):
        expected = [
            expected_totals[hash_value >> 64 - hash_bits]
            for hash_value in sorted(group)
        ]
        assert actual == {
            position: total for position, total in enumerate(expected) if total > 1
        }
