"""Tests for nearest neighbour search over sharded HNSW graphs, checked against brute force."""

import math

import numpy as np
import pytest

from strata.llm import queries
from strata.llm.hnsw import NO_NODE, HnswGraph
from strata.llm.neighbours import build_index, search_index
from tests.helpers import to_multiset
from tests.llm.texts import read_parquet_rows, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, points):
    """Validate the ranks and scores of the search results and return recall@10."""
    hits, query_ids = 0, range(0, len(points), 100)
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = math.inf
        ranks, ids, scores = zip(
            *sorted(row[1:] for row in results if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11))
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        np.testing.assert_allclose(scores, distances[list(ids)], rtol=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_nearest_neighbours_query_reaches_90_percent_recall(spark, sample_feeds):
    rows = sorted(
        read_parquet_rows(sample_feeds, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, sample_feeds).collect(), points
        )
        >= 0.9
    )


def test_recall_across_shards_with_duplicates_and_tight_clusters(
    spark, frame, target, as_if_huge
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4500, 32))
    points[::3] = points[0]
    points[1::3] = points[rng.integers(9, size=1500)] + rng.normal(0, 0.01, (1500, 32))
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(points.tolist()))
    build_index(vectors_df, target, shard_rows=1500)
    results = search_index(
        vectors_df.filter("vec_id % 100 = 0"), target, block_bytes=10_000
    ).collect()

    assert compute_recall(results, points) >= 0.95
    ids_per_shard = [
        row.ids for row in spark.read.parquet(target).select("ids").collect()
    ]
    assert len(ids_per_shard) == 3 and sorted(sum(ids_per_shard, [])) == list(
        range(len(points))
    )


def test_hnsw_layers_shrink_and_edges_stay_within_layer():
    graph = HnswGraph.build(
        np.random.default_rng(2).normal(size=(600, 8)), degree=8, beam=32
    )
    assert [layer.shape for layer in graph.layers] == [
        (600, 16),
        (75, 8),
        (9, 8),
        (1, 8),
    ]
    for layer in graph.layers[:-1]:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE].tolist()
            assert (
                node not in neighbours
                and len(set(neighbours)) == len(neighbours)
                and max(neighbours) < len(layer)
            )


@pytest.mark.parametrize(
    "scale, shift", [(1, 0), (2.0**-100, 0), (2.0**100, 0), (1e-9, 1)]
)
def test_recall_and_distances_hold_within_and_beyond_single_precision(scale, shift):
    float32_points = np.random.default_rng(3).standard_normal((1550, 16), np.float32)
    query_points, points = np.split(float32_points.astype(float) * scale + shift, [50])
    nodes, sq_distances = HnswGraph.build(points, degree=16, beam=64).search(
        query_points, beam=40
    )

    exact_sq_distances = np.square(query_points[:, None] - points).sum(axis=2)
    np.testing.assert_allclose(
        sq_distances, np.take_along_axis(exact_sq_distances, nodes, axis=1), rtol=1e-12
    )
    hits = [
        np.isin(expected, actual)
        for expected, actual in zip(np.argsort(exact_sq_distances)[:, :10], nodes)
    ]
    assert np.mean(hits) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(frame, target):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (9, [1.0, 1.0]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (100, [5.0]),
        (5, [7.0]),
        *zip(range(200, 900, 100), invalid_vectors),
    ]
    vectors_df = with_clashing_columns(
        frame(VECTORS_SCHEMA, *rows), "shard", "dimension", "score", "rank"
    )
    build_index(vectors_df, target)
    assert to_multiset(
        search_index(vectors_df.filter("vec_id % 100 = 0"), target)
    ) == to_multiset([(0, 1, 9, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0), (100, 1, 5, 2.0)])


def test_merges_results_for_same_query_id_across_blocks(frame, target):
    build_index(frame(VECTORS_SCHEMA, *[(n, [10.0 * n]) for n in range(1, 9)]), target)
    queries_df = frame(
        VECTORS_SCHEMA, *[(0, [10.0 * n + n / 8]) for n in range(1, 9)] * 50
    )
    result_df = search_index(queries_df, target, k=8, block_bytes=400)
    expected = [(0, n, n, n / 8) for n in range(1, 9)]
    assert to_multiset(result_df) == to_multiset(expected)
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) > 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(frame, target, rows):
    build_index(frame(VECTORS_SCHEMA, *rows), target)
    assert search_index(frame(VECTORS_SCHEMA, *rows), target).collect() == []
