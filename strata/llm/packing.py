"""Best-fit packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import sum_or_zero
from strata.llm.tasks import map_groups
from strata.workspace import materialize

_CHUNK_COLUMNS = ["doc_id", "doc_tokens", "copy", "doc_offset", "n_tokens"]
_BIN_COLUMNS = ["bin_id", "bin_offset", "capacity"]


class PackingResult(NamedTuple):
    """The bin and offset assigned to each item, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def estimate_training_costs(
    lengths: Iterable[int], overhead_tokens: int = 128, attention_tokens: int = 32_768
) -> dict[int, float]:
    """Estimate the cost of a sequence of each length: fixed overhead plus token and attention costs.

    ``attention_tokens`` is the length at which attention costs as much as the rest of the model.
    """
    return {n: overhead_tokens + n + n * n / attention_tokens for n in lengths}


def pack_documents(
    docs: DataFrame, costs: Mapping[int, float], shard_pieces: int = 10_000
) -> DataFrame:
    """Pack rows with a ``doc_id`` and ``n_tokens`` into bins whose capacities are keys of ``costs``.

    Only documents longer than the largest capacity are split, into full chunks and a remainder. The
    result has one row per chunk: ``n_tokens`` tokens starting at ``doc_offset`` in a document of
    length ``doc_tokens``, placed at ``bin_offset`` in bin ``bin_id`` of size ``capacity``.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` chunks. Shards are packed
    independently, which wastes at most a few bins each. Ties are broken by id for determinism. Rows
    with the same id and length are all packed and distinguished by ``copy``. Null ids are packed
    normally. Rows with a null or non-positive length are skipped. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError("at least one capacity is needed, and all must be positive")
    max_capacity = max(costs)
    length = F.col("doc_tokens")
    doc_lengths = docs.select(
        F.col("doc_id").cast("long"), F.col("n_tokens").cast("long").alias("doc_tokens")
    )
    doc_counts = materialize(
        doc_lengths.groupBy("doc_id", length).count(), "lengths"
    ).filter(length > 0)
    [num_chunks] = doc_counts.agg(
        sum_or_zero(F.ceil(length / max_capacity) * F.col("count"))
    ).first()
    shards = max(1, math.ceil(num_chunks / shard_pieces))
    chunks = (
        doc_counts.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        )
        .withColumn(
            "doc_offset",
            F.explode(F.sequence(F.lit(0), length - 1, F.lit(max_capacity))),
        )
        .withColumn(
            "n_tokens", F.least(length - F.col("doc_offset"), F.lit(max_capacity))
        )
        .select(
            *_CHUNK_COLUMNS,
            F.pmod(F.xxhash64(*_CHUNK_COLUMNS), F.lit(shards)).alias("shard"),
        )
    )
    schema = ", ".join(f"{name} long" for name in _CHUNK_COLUMNS + _BIN_COLUMNS)
    return map_groups(
        chunks, ["shard"], partial(_pack_shard, costs=costs, shards=shards), schema
    )


def pack_best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> PackingResult:
    """Place each item, given longest first, in the tightest-fitting open bin of any capacity.

    If no bin fits, open one with the lowest cost per token, counting only tokens still to be
    packed. Finally, shrink each bin to the cheapest capacity that fits its contents.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets, bin_loads = [], [], []
    remaining_tokens = sum(lengths)

    def get_feasible_capacities(tokens: int) -> list[int]:
        return [capacity for capacity in sorted(costs) if capacity >= tokens]

    def cost_per_token(capacity: int) -> float:
        return costs[capacity] / min(capacity, remaining_tokens)

    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = min(get_feasible_capacities(length), key=cost_per_token)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return PackingResult(
        bins,
        offsets,
        [min(get_feasible_capacities(tokens), key=costs.get) for tokens in bin_loads],
    )


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float], shards: int) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in _CHUNK_COLUMNS[:-1]]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    bins, offsets, capacities = map(
        np.array, pack_best_fit_decreasing(pieces["n_tokens"].to_pylist(), costs)
    )
    bin_arrays = [bins * shards + pieces["shard"][0].as_py(), offsets, capacities[bins]]
    return pa.table(
        pieces.select(_CHUNK_COLUMNS).columns + bin_arrays,
        _CHUNK_COLUMNS + _BIN_COLUMNS,
    )
