"""SimHash near-duplicate detection using exact, tiled comparison of fingerprints.

A tile holds distinct fingerprints with the same popcount. Two tiles are compared exhaustively using
XOR and popcount, unless their popcounts differ by more than the Hamming radius.

This prunes only about half of all pairs, so the work is still quadratic. Tiles are therefore built
within fixed-size shards. Fingerprints are assigned to shards by several blocking keys, chosen so
that any two within the radius share at least one shard. No matches are missed.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import EDGE_SCHEMA, find_component_roots, build_star_edges
from strata.llm.corpus import doc_id_from_key, row_key
from strata.llm.tasks import Batches, map_batches, map_texts
from strata.operators.joins import broadcast_if_small
from strata.workspace import materialize

_BITS = 64
_HASH_SEED = 42
# Number of tile rows compared at once, sized to keep the XOR results in the CPU cache.
_STRIP_ROWS = 64


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each document.

    Fingerprints that differ in at most ``radius`` bits are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts have fingerprint zero, and
    long texts are never truncated. Duplicate rows and ids are preserved. Rows with a null id are
    matched as usual but never supply the component id, so it is null if all ids in the group are.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return fingerprints.join(
        _find_group_representatives(fingerprints, radius).drop("key"), "fingerprint"
    ).select(
        doc_id_from_key("key").alias("doc_id"),
        "fingerprint",
        doc_id_from_key("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), radius
    )
    keys_to_keep = representatives.filter(F.col("key") == F.col("leader")).select(
        "key.*"
    )
    # Flatten the key so that the deduplication and the join share one shuffle of the texts.
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row")).select(
        "key.*", "row"
    )
    return (
        keyed_docs.dropDuplicates(keys_to_keep.columns)
        .join(keys_to_keep, keys_to_keep.columns, "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_rows: int = 16_384,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges between distinct fingerprints that belong to the same near-duplicate group.

    The edges give the same connected components as the full set of pairs within ``radius``.
    """
    num_fingerprints = fingerprints.count()
    shards = max(1, math.ceil(num_fingerprints / shard_rows))
    shard_exprs = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(shards))
        + mask_index * shards
        for mask_index, mask in enumerate(build_blocking_masks(shards, radius))
    ]
    sharded = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*shard_exprs)).alias("shard"),
        F.bit_count("fingerprint").alias("ones"),
    )
    tile_counts = materialize(
        sharded.groupBy("shard", "ones").agg(
            F.ceil(F.count("*") / tile_rows).alias("tiles")
        ),
        "tiles",
    )
    tile_id = F.struct(
        "shard", "ones", F.pmod(F.hash("fingerprint"), "tiles").alias("number")
    )
    tiles = (
        sharded.join(
            broadcast_if_small(tile_counts, tile_counts.count()), ["shard", "ones"]
        )
        .groupBy(tile_id.alias("tile"))
        .agg(F.collect_list("fingerprint"))
    )
    tile_pairs = (
        _find_candidate_tile_pairs(tile_counts, radius)
        .join(tiles.toDF("low", "low_prints"), "low")
        .join(tiles.toDF("high", "high_prints"), "high")
        .select("low_prints", "high_prints")
    )
    return map_batches(tile_pairs, partial(_compare_tiles, radius=radius), EDGE_SCHEMA)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = map_texts(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    return materialize(
        docs.select(row_key().alias("key"), fingerprint_col.alias("fingerprint")),
        "prints",
    )


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct fingerprint's smallest ``key`` and its group's smallest (``leader``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct"
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "key", F.coalesce("parent", "fingerprint").alias("root")
    )
    # Materialized inputs are shuffled only for the join, so Spark can split skewed partitions.
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("key").alias("leader")), "leaders"
    )
    return materialize(with_roots.join(representatives, "root").drop("root"), "groups")


def build_blocking_masks(shards: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Differing bits fall in at most ``radius`` blocks, so each mask omits that many blocks. The block
    size is reduced until each mask retains enough bits to balance the shards.
    """
    if shards == 1 or radius >= _BITS:
        return [0]
    min_mask_bits = shards.bit_length() + 2
    valid_block_counts = (
        n
        for n in range(radius + 1, _BITS)
        if _BITS * (n - radius) // n >= min_mask_bits
    )
    num_blocks = next(valid_block_counts, _BITS)
    boundaries = [_BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, num_blocks - radius)],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def _find_candidate_tile_pairs(tile_counts: DataFrame, radius: int) -> DataFrame:
    """Return unique pairs of tile ids in the same shard with popcounts within ``radius``."""
    tile_ids = tile_counts.select(
        "shard",
        "ones",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("number"),
    )
    candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + radius))
    low = tile_ids.select(
        F.struct("*").alias("low"), "shard", candidate_popcount.alias("ones")
    )
    high = tile_ids.select(F.struct("*").alias("high"), "shard", "ones")
    return low.join(high, ["shard", "ones"]).filter("low <= high").select("low", "high")


def _compare_tiles(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for low_tile, high_tile in zip(batch["low_prints"], batch["high_prints"]):
            low = low_tile.values.to_numpy()
            high = high_tile.values.to_numpy()
            matches = []
            for start in range(0, len(low), _STRIP_ROWS):
                differing_bits = (low[start : start + _STRIP_ROWS, None] ^ high).view(
                    np.uint64
                )
                flat_indices = np.flatnonzero(
                    np.bitwise_count(differing_bits) <= radius
                )
                matches.append(flat_indices + start * len(high))
            rows, columns = np.divmod(np.concatenate(matches), len(high))
            if len(rows):
                yield build_star_edges(low[rows], high[columns])
