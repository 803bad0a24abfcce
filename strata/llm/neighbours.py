"""Approximate nearest neighbour search that merges results from one HNSW graph per shard."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import changes, lengths_to_offsets, concat_ranges, find_runs
from strata.llm.hnsw import NO_NODE, HnswGraph
from strata.llm.tasks import LARGE_ROW_OPTIONS, Batches, map_batches, map_groups
from strata.operators.joins import broadcast_if_small
from strata.workspace import materialize, materialized, new_path

_INDEX_SCHEMA = """dimension int, shard long, degree long, layer_sizes array<long>,
    neighbours array<int>, vectors array<double>, id_offsets array<long>, ids array<long>"""
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
# Per-query overhead in a block, on top of the vector components: id, offsets and null bits.
_QUERY_OVERHEAD_BYTES = 64


def build_index(
    vectors: DataFrame,
    path: str,
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 64,
) -> None:
    """Index each ``embedding`` by ``vec_id``, writing one Parquet row per shard to a new directory.

    Rows are hash-partitioned, so shards are balanced for any vector distribution. Larger shards
    make searches cheaper and tasks longer. Identical vectors share one node so that duplicates
    cannot degrade the graph, and duplicate rows count once. Each dimension is indexed separately.
    A row is skipped if its id is null, or its vector is null, empty, zero, or has a null or
    non-finite component.
    """
    sharded = _assign_shards(_filter_valid_vectors(vectors), shard_rows)
    build = partial(_build_shard, degree=degree, beam=beam)
    shards = map_groups(sharded, ["dimension", "shard"], build, _INDEX_SCHEMA)
    shards.write.options(**LARGE_ROW_OPTIONS).parquet(path)


def search_index(
    queries: DataFrame,
    path: str,
    k: int = 10,
    beam: int = 160,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The index is never shuffled. Queries are broadcast to the shards in size-bounded blocks. Each
    block's results are written before the next starts, so losing an executor only requires
    recomputing part of one block.

    Queries have the same schema and validity rules as indexed rows. The score is the exact
    Euclidean distance, with ties broken by the smaller id. Rows with the query's own id are
    excluded, and queries with the same id share one result list. A wider ``beam`` improves recall.
    The result is empty if the index or the queries are empty.
    """
    spark = queries.sparkSession
    shards = spark.read.schema(_INDEX_SCHEMA).parquet(path)
    search = partial(_search_shards, k=k, beam=max(beam, k + 1))
    query_list = F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    results_path = new_path(spark, "answers")
    with materialized(
        _filter_valid_vectors(queries).distinct(), "queries"
    ) as valid_queries:
        num_blocks = _count_query_blocks(valid_queries, block_bytes)
        for block_id in range(num_blocks):
            block = (
                valid_queries.filter(_hash_partition_id(num_blocks) == block_id)
                .groupBy("dimension")
                .agg(query_list)
            )
            matches = map_batches(
                shards.join(F.broadcast(block), "dimension"), search, _MATCHES_SCHEMA
            )
            _select_top_k(matches, k).write.parquet(f"{results_path}/block={block_id}")
    return _select_top_k(spark.read.schema(_MATCHES_SCHEMA).parquet(results_path), k)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector, and add ``dimension``."""

    def is_finite(component: Column) -> Column:
        return F.abs(component) < math.inf

    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda component: component != 0)
    ).withColumn("dimension", F.size("embedding"))


def _hash_partition_id(num_partitions: Column | int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions))


def _assign_shards(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Assign each vector a ``shard`` id within its dimension."""
    shard_counts = vectors.groupBy("dimension").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    shard_counts = materialize(shard_counts, "dimensions")
    joined = vectors.join(
        broadcast_if_small(shard_counts, shard_counts.count()), "dimension"
    )
    return joined.select(
        *vectors.columns, _hash_partition_id(F.col("shards")).alias("shard")
    )


def _count_query_blocks(queries: DataFrame, block_bytes: int) -> int:
    """Find a block count at which no block measures more than ``block_bytes`` plus one query."""
    query_bytes = 8 * F.col("dimension").cast("long") + _QUERY_OVERHEAD_BYTES
    num_blocks = 1
    while True:
        sizes = queries.groupBy(_hash_partition_id(num_blocks)).agg(
            (F.sum(query_bytes) - F.max(query_bytes)).alias("size")
        )
        [max_size] = sizes.agg(F.max("size")).first()
        if not max_size or max_size <= block_bytes:
            return num_blocks
        num_blocks = math.ceil(num_blocks * max(max_size / block_bytes, 1.1))


def _build_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = HnswGraph.build(unique_vectors[order], degree, beam)
    nodes, ids = np.unique(
        [np.argsort(order)[inverse], rows["vec_id"].to_numpy()], axis=1
    )
    return pa.table(
        {
            "dimension": rows["dimension"][:1],
            "shard": rows["shard"][:1],
            "degree": [degree],
            "layer_sizes": [graph.layer_sizes],
            "neighbours": [graph.neighbours],
            "vectors": [graph.vectors.ravel()],
            "id_offsets": [lengths_to_offsets(np.bincount(nodes))],
            "ids": [np.ascontiguousarray(ids)],
        }
    )


def _search_shards(batches: Batches, k: int, beam: int) -> Batches:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        layer_sizes, neighbours, vectors, id_offsets, ids = (
            shard[name].values.to_numpy()
            for name in ("layer_sizes", "neighbours", "vectors", "id_offsets", "ids")
        )
        dimension = shard["dimension"].as_py()
        graph = HnswGraph(
            vectors.reshape(-1, dimension),
            layer_sizes,
            neighbours,
            shard["degree"].as_py(),
        )
        block = shard["queries"].values
        for start in range(0, len(block), graph.batch_rows):
            query_ids, query_vectors = block[start : start + graph.batch_rows].flatten()
            nodes, squared_distances = graph.search(
                query_vectors.flatten().to_numpy().reshape(-1, dimension), beam
            )
            # A node's ids are sorted, so only the first k are needed, plus one for a self-match.
            counts = np.where(
                nodes == NO_NODE, 0, np.minimum(np.diff(id_offsets)[nodes], k + 1)
            )
            matches = {
                "query_id": np.repeat(query_ids.to_numpy(), counts.sum(axis=1)),
                "vec_id": ids[concat_ranges(id_offsets[nodes.ravel()], counts.ravel())],
                "score": np.repeat(np.sqrt(squared_distances.ravel()), counts.ravel()),
            }
            top_indices = _top_k_per_query(**matches, k=k)
            yield pa.record_batch(
                {name: values[top_indices] for name, values in matches.items()}
            )


def _top_k_per_query(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> np.ndarray:
    order = np.lexsort((vec_id, score, query_id))
    is_distinct = (
        changes(query_id[order]) | changes(vec_id[order]) | changes(score[order])
    )
    order = order[is_distinct & (vec_id != query_id)[order]]
    starts, counts = find_runs(query_id[order])
    return order[concat_ranges(starts, np.minimum(counts, k))]
