"""Reachability and shortest paths in a directed graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.winners import get_min_row_per_key
from strata.workspace import materialize, materialized, allocate_temp_folder


def find_shortest_paths(
    edges: DataFrame, source: str, target: str, fan_out: int = 256
) -> DataFrame:
    """Return the minimum ``hops`` for each pair of distinct nodes connected by a path.

    Each iteration extends only the previous iteration's pairs by one edge and appends the new
    pairs to storage, so no pair is written twice and the search terminates on cyclic graphs. To
    mitigate skew, the edges of high-degree nodes are salted into buckets of about ``fan_out``.
    """
    spark = edges.sparkSession
    folder = allocate_temp_folder(edges.sparkSession, "paths")
    direct_edges = (
        edges.filter(F.col(source) != F.col(target)).select(source, target).distinct()
    )

    def append_and_reload(pairs: DataFrame, hops: int) -> DataFrame:
        pairs.write.parquet((folder / f"hops={hops}").path)
        return spark.read.schema(f"{direct_edges.schema.toDDL()}, hops int").parquet(
            folder.path
        )

    paths = append_and_reload(direct_edges, 1)
    out_edges = paths.select(F.col(source).alias("_via"), target)
    bucket_counts = out_edges.groupBy("_via").agg(
        F.ceil(F.count("*") / fan_out).alias("_bundles")
    )
    salt = F.pmod(F.xxhash64(target), "_bundles").alias("_bundle")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_bundles") - 1)).alias("_bundle")
    with (
        materialized(bucket_counts, "hubs") as bucket_counts,
        materialized(
            out_edges.join(bucket_counts, "_via").select("_via", salt, target), "links"
        ) as salted_edges,
    ):
        for hops in count(1):
            frontier = paths.filter(F.col("hops") == hops).withColumnRenamed(
                target, "_via"
            )
            if frontier.isEmpty():
                return paths
            extended = (
                frontier.join(bucket_counts, "_via")
                .select(source, "_via", all_salts)
                .join(salted_edges, ["_via", "_bundle"])
                .select(source, target)
                .filter(F.col(source) != F.col(target))
            )
            paths = append_and_reload(
                extended.distinct().join(paths, [source, target], "left_anti"), hops + 1
            )


def find_reachable_nodes(
    origins: DataFrame, edges: DataFrame, source: str, target: str
) -> DataFrame:
    """Return one row per node reachable from ``origins``, whose node IDs are in ``target``.

    Each node gets its minimum ``hops`` and the other columns of its nearest origin, with ties going
    to the smallest origin row. The search is breadth-first, so each edge is traversed once.
    """
    distinct_edges = materialize(
        edges.select(source, target).dropna().distinct(), "links"
    )
    visited = frontier = materialize(origins.withColumn("hops", F.lit(0)), "frontier")
    while not frontier.isEmpty():
        neighbours = frontier.withColumnRenamed(target, source).join(
            distinct_edges, source
        )
        nearest = get_min_row_per_key(
            neighbours.select(*frontier.columns), [target], ()
        )
        new_nodes = nearest.join(visited, target, "left_anti").withColumn(
            "hops", F.col("hops") + 1
        )
        frontier = materialize(new_nodes, "frontier")
        visited = visited.unionByName(frontier)
    return visited
