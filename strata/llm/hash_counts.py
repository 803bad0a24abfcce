"""Compressed per-hash counts that can be summed across tasks with a small shuffle.

Each task emits one row per bucket, containing hashes, their counts and their positions in the
task's local array. Results identify hashes by position only, and include only totals above one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from strata.llm.arrays import lengths_to_offsets, find_runs

HASH_BITS = 64


def pack_bucket_counts(
    hashes: np.ndarray,
    counts: np.ndarray,
    positions: np.ndarray,
    buckets: int,
    key_bits: int = HASH_BITS,
) -> dict[str, pa.Array]:
    """Pack the keys and counts at ``positions`` by bucket. Hashes must be unsigned and ascending.

    A key is the leading ``key_bits`` of a hash. Truncated keys may overcount, but never undercount.
    """
    dropped_bits = HASH_BITS - key_bits
    keys, counts = hashes[positions] >> dropped_bits, counts[positions]
    bucket_ids = ((keys << dropped_bits >> 32) * buckets >> 32).astype(np.int64)
    starts, lengths = find_runs(bucket_ids)
    segments = list(map(slice, starts, starts + lengths))
    return {
        "bucket": pa.array(bucket_ids[starts]),
        "keys": pa.array(
            [_pack(_delta_encode(keys[segment])) for segment in segments], pa.binary()
        ),
        "places": pa.array(
            [_pack(_delta_encode(positions[segment])) for segment in segments],
            pa.binary(),
        ),
        "counts": pa.array(
            [_pack(counts[segment]) for segment in segments], pa.binary()
        ),
    }


def sum_lists(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts by key, and return each row's positions and totals for repeated keys.

    Rows with no total above one are dropped. Columns identifying the source task are preserved.
    """
    keys = [np.cumsum(deltas) for deltas in _unpack_all(bucket["keys"])]
    key_indices = np.unique(np.concatenate(keys), return_inverse=True)[1]
    sums = np.bincount(key_indices, np.concatenate(_unpack_all(bucket["counts"])))[
        key_indices
    ]
    totals_per_row = np.split(
        sums, lengths_to_offsets([len(row_keys) for row_keys in keys])[1:-1]
    )
    rows, positions, counts = [], [], []
    for row, (deltas, totals) in enumerate(
        zip(_unpack_all(bucket["places"]), totals_per_row)
    ):
        if (is_repeated := totals > 1).any():
            rows.append(row)
            positions.append(_pack(_delta_encode(np.cumsum(deltas)[is_repeated])))
            counts.append(_pack(totals[is_repeated]))
    return (
        bucket.drop_columns(["bucket", "keys", "places", "counts"])
        .take(pa.array(rows, pa.int64()))
        .append_column("places", pa.array(positions, pa.binary()))
        .append_column("counts", pa.array(counts, pa.binary()))
    )


def unpack_repeated_positions(results: pa.Table) -> np.ndarray:
    """Decode the positions from rows returned by :func:`sum_lists`, ignoring null rows."""
    return np.concatenate(
        [np.zeros(0, np.int64), *map(np.cumsum, _unpack_all(results["places"]))]
    )


def unpack_repeated_counts(results: pa.Table) -> np.ndarray:
    """Decode the total counts, in the same order as :func:`unpack_repeated_positions`."""
    return np.concatenate([np.zeros(0, np.int64), *_unpack_all(results["counts"])])


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    deltas = sorted_values.copy()
    deltas[1:] -= sorted_values[:-1]
    return deltas


def _pack(values: np.ndarray) -> bytes:
    """Compress values one byte plane at a time, lowest first, as each has its own distribution."""
    byte_width = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(1).compressobj(planes.size)
    chunks = [bytes([byte_width])]
    for plane in planes:
        chunks += compressor.compress(plane.tobytes()), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, compressor.flush()])


def _unpack_all(packed_column: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    unpacked = []
    for packed in packed_column.drop_null().to_pylist():
        planes = np.frombuffer(decompressor.decompress(packed[1:]), np.uint8).reshape(
            packed[0], -1
        )
        values = np.zeros((planes.shape[1], 8), np.uint8)
        values[:, : len(planes)] = planes.T
        unpacked.append(values.view("<i8").ravel())
    return unpacked
