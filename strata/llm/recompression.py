"""Recompression: starting from words, repeatedly merge runs and pairs into new symbols.

A symbol's ``name`` is a hash of the symbols it replaces, and one bit of that hash determines
whether it is the left or right side of a pair. All tasks therefore assign consistent hashes without
a shared dictionary, and identical passages produce identical symbols except near their boundaries.

Each symbol tracks its *context*, the range of words that determined it: any text with the same
words in that range produces the same symbol. A window's *anchor* is the best-ranked symbol whose
context lies inside the window. It depends only on that window, so identical windows are guaranteed
to have the same anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from strata.llm.arrays import changes

# Each round merges a quarter of all adjacent pairs, so symbol length grows by this factor.
_GROWTH_FACTOR = 4 / 3
# A symbol spanning this fraction of a window is rare enough; requiring longer ones adds anchors.
_SUFFICIENT_FRACTION = 1 / 7
_LENGTH_BITS = 4


class Symbols(NamedTuple):
    """A sequence of symbols as parallel arrays of hashes, word ranges and context ranges."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(field.take(indices) for field in self))


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window starting at each position, given 64-bit word hashes.

    The last ``window - 1`` values do not correspond to a full window and should be ignored.
    """
    target_length = min(
        math.ceil(window * _SUFFICIENT_FRACTION), (1 << _LENGTH_BITS) - 1
    )
    num_rounds = math.ceil(math.log(target_length, _GROWTH_FACTOR))
    # Sparse table: level k holds the best known rank valid for all 2**k windows from each position.
    min_ranks = np.full(
        (window.bit_length(), len(word_hashes)), np.iinfo(np.uint64).max, np.uint64
    )
    for symbols in _generate_symbols(word_hashes, num_rounds):
        range_start = np.maximum(symbols.context_end - window, 0)
        eligible = np.flatnonzero(range_start <= symbols.context_start)
        symbols = symbols.take(eligible)
        range_start = range_start.take(eligible)
        length_penalty = np.maximum(
            target_length - (symbols.end - symbols.start), 0
        ).astype(np.uint64)
        rank = length_penalty << 64 - _LENGTH_BITS | symbols.name >> _LENGTH_BITS
        range_end = symbols.context_start + 1
        level = np.frexp(range_end - range_start)[1].astype(np.int64) - 1
        np.minimum.at(min_ranks.ravel(), level * len(word_hashes) + range_start, rank)
        np.minimum.at(
            min_ranks.ravel(), level * len(word_hashes) + range_end - (1 << level), rank
        )
    for level in reversed(range(len(min_ranks) - 1)):
        half = 1 << level
        parent_ranks = min_ranks[level + 1]
        child_ranks = min_ranks[level]
        np.minimum(child_ranks, parent_ranks, out=child_ranks)
        np.minimum(child_ranks[half:], parent_ranks[:-half], out=child_ranks[half:])
    return min_ranks[0]


def _generate_symbols(word_hashes: np.ndarray, num_rounds: int) -> Iterator[Symbols]:
    """Yield the single-word symbols, then the new symbols from each compression step."""
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start + 1, start, start + 1)
    yield symbols
    for round_number in range(num_rounds if len(word_hashes) else 0):
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, round_number)
        yield symbols.take(new_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. One word of context usually proves that a neighbour differs."""
    needs_left = word_hashes.take(symbols.start - 1) == word_hashes.take(
        symbols.end - 1
    )
    needs_right = word_hashes.take(symbols.end, mode="wrap") == word_hashes.take(
        symbols.start
    )
    symbols = _extend_contexts(symbols, needs_left, needs_right)
    np.minimum(symbols.context_start, symbols.start - 1, out=symbols.context_start)
    np.maximum(symbols.context_end, symbols.end + 1, out=symbols.context_end)
    return _merge_symbols(symbols, changes(symbols.name))


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent pair of a left symbol followed by a right symbol."""
    is_left = (symbols.name & 1 << round_number) != 0
    is_start = np.ones(len(is_left), bool)
    is_start[1:] = is_left[1:] | ~is_left[:-1]
    is_end = np.append(is_start[1:], True)
    return _merge_symbols(
        _extend_contexts(symbols, is_start & ~is_left, is_end & is_left), is_start
    )


def _extend_contexts(
    symbols: Symbols, needs_left: np.ndarray, needs_right: np.ndarray
) -> Symbols:
    """Extend each symbol's context to cover the contexts of the neighbours it depends on.

    If a required neighbour is missing, the context extends past the text boundary.
    """
    start = symbols.context_start.copy()
    end = symbols.context_end.copy()
    for needs_neighbour, offset in ((needs_left[1:], -1), (needs_right[:-1], 1)):
        indices = np.flatnonzero(needs_neighbour) + (offset < 0)
        start[indices] = np.minimum(
            start[indices], symbols.context_start[indices + offset]
        )
        end[indices] = np.maximum(end[indices], symbols.context_end[indices + offset])
    if needs_left[0]:
        start[0] = -1
    if needs_right[-1]:
        end[-1] = symbols.end[-1] + 1
    return symbols._replace(context_start=start, context_end=end)


def _merge_symbols(
    symbols: Symbols, is_start: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each group of adjacent symbols; return the result and the indices of new symbols."""
    group_starts = np.flatnonzero(is_start)
    continuations = np.flatnonzero(~is_start)
    group_ids = continuations - np.arange(1, len(continuations) + 1)
    merged = symbols.take(group_starts)
    np.maximum.at(merged.end, group_ids, symbols.end.take(continuations))
    np.minimum.at(
        merged.context_start, group_ids, symbols.context_start.take(continuations)
    )
    np.maximum.at(
        merged.context_end, group_ids, symbols.context_end.take(continuations)
    )
    new_indices = group_ids[changes(group_ids)]
    lengths = (merged.end.take(new_indices) - merged.start.take(new_indices)).astype(
        np.uint64
    )
    second_hashes = symbols.name.take(group_starts.take(new_indices) + 1)
    merged.name[new_indices] = _splitmix64_finalize(
        _splitmix64_finalize(merged.name.take(new_indices) + lengths) + second_hashes
    )
    return merged, new_indices


def _splitmix64_finalize(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31
