"""Tests for SimHash fingerprints, tiled comparison and connected components.

Results are checked against a brute-force comparison of all pairs.
"""

from random import Random

import pytest
from xxhash import xxh64_intdigest

from strata.llm import queries
from strata.llm.components import EDGE_SCHEMA, find_component_roots
from strata.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    build_blocking_masks,
)
from tests.helpers import to_multiset
from tests.llm.texts import (
    DOCS_SCHEMA,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
)

ALL_BITS = 2**64 - 1


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, radius):
    """Map each fingerprint to its component, connecting pairs within Hamming distance `radius`."""
    groups = []
    for fingerprint in fingerprints:
        matching_groups = [
            g
            for g in groups
            if any(
                ((fingerprint ^ member) & ALL_BITS).bit_count() <= radius
                for member in g
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return {member: group for group in groups for member in group}


def test_simhash_dedup_query_matches_brute_force(spark, sample_feeds):
    docs = read_parquet_rows(sample_feeds, "documents")
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"]) for row in docs
    }
    groups = find_connected_components(fingerprints.values(), 3)
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert to_multiset(queries.simhash_dedup(spark, sample_feeds)) == to_multiset(
        expected
    )


def test_sharding_and_tiling_preserve_connected_components(frame, as_if_huge):
    rng, fingerprints = Random(0), [0, ALL_BITS]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints[-20:]) ^ flip_mask)
    signed_fingerprints = {fp - (fp >> 63 << 64) for fp in fingerprints}
    edges_df = find_near_duplicate_edges(
        frame("fingerprint long", *zip(signed_fingerprints)),
        3,
        shard_rows=100,
        tile_rows=4,
    )
    roots = {
        fp: min(group)
        for fp, group in find_connected_components(signed_fingerprints, 3).items()
    }
    expected = [(fp, root) for fp, root in roots.items() if fp != root]
    assert to_multiset(find_component_roots(edges_df)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("shards", "routes"), [(1, 1), (100, 4), (10**5, 10), (10**7, 20)]
)
def test_near_duplicates_share_blocking_key_for_any_shard_count(shards, routes):
    rng = Random(1)
    masks = build_blocking_masks(shards, 3)
    assert len(masks) == routes
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert not all(differing_bits & mask for mask in masks)


def test_merges_chain_and_star_components_across_tasks(frame):
    chain = Random(2).sample(range(300), 300)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1200)]
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in (*range(1001, 1200), 2000)]
    assert to_multiset(
        find_component_roots(frame(EDGE_SCHEMA, *edges), task_links=100)
    ) == to_multiset(expected)


def test_groups_edge_case_rows_and_keeps_one_per_group(frame):
    long_text = generate_prose(30_000, 1)
    docs = [
        (4, None),
        (5, ""),
        (None, " \n"),
        *[(1, "Two Words")] * 2,
        (2, "two\twords"),
    ]
    docs += [
        (3, "É"),
        (6, "é"),
        (None, "alone"),
        (8, long_text),
        (7, f"{long_text} more"),
    ]
    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, *docs), "key", "row", "fingerprint", "leader"
    )

    expected_components = [4, 4, 4, 1, 1, 1, 3, 6, None, 7, 7]
    groups = find_near_duplicate_groups(docs_df).collect()
    actual = [(doc_id, fp & ALL_BITS, component) for doc_id, fp, component in groups]
    assert to_multiset(actual) == to_multiset(
        [
            (d, compute_reference_fingerprint(t), c)
            for (d, t), c in zip(docs, expected_components)
        ]
    )
    expected_rows = [(*docs[i], *["clash"] * 4) for i in (0, 3, 6, 7, 8, 10)]
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(expected_rows)


def test_empty_input_returns_no_groups(frame):
    assert find_near_duplicate_groups(frame(DOCS_SCHEMA)).collect() == []
