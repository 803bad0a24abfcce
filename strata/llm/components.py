"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tasks import Batches, map_batches
from strata.storage import ManagedDirectory
from strata.workspace import materialized, allocate_temp_folder

EDGE_SCHEMA = "node long, parent long"


def find_component_roots(edges: DataFrame, task_links: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, returned as ``parent``.

    Every input edge must point from a node to a smaller one. Two steps alternate until the graph
    is a forest of stars: pointer jumping redirects each edge to the grandparent, then each task
    contracts the edges in its partition. Edges are partitioned by their larger endpoint to avoid
    skew from the hub of a large component. Each iteration is materialized, replacing the last.
    """
    temp_dir, edges = _stored(edges)
    while num_edges := _count_edges_if_unconverged(edges):
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        # Materializing drops this side's partitioning, which lets Spark split skewed join keys.
        with materialized(grandparents, "parents") as grandparents:
            shortcut_edges = edges.join(grandparents, "parent", "left").select(
                "node", F.coalesce("grandparent", "parent").alias("parent")
            )
            partitioned_edges = shortcut_edges.repartition(
                math.ceil(num_edges / task_links), "node"
            )
            next_temp_dir, edges = _stored(
                map_batches(partitioned_edges, _contract_partition, EDGE_SCHEMA)
            )
        temp_dir.remove()
        temp_dir = next_temp_dir
    return edges


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[parent[is_child]]})


def _contract_partition(batches: Batches) -> Batches:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _stored(edges: DataFrame) -> tuple[ManagedDirectory, DataFrame]:
    temp_dir = allocate_temp_folder(edges.sparkSession, "components")
    edges.write.parquet(temp_dir.path)
    return temp_dir, edges.sparkSession.read.schema(EDGE_SCHEMA).parquet(temp_dir.path)


def _count_edges_if_unconverged(edges: DataFrame) -> int | None:
    """Return the edge count if any node has both a parent and another edge, otherwise None."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count_if(F.col("side") == 0).alias("parents"), F.count("*").alias("degree")
    )
    is_unconverged = (F.col("parents") > 0) & (F.col("degree") > 1)
    return degrees.agg(F.when(F.bool_or(is_unconverged), F.sum("parents"))).first()[0]
