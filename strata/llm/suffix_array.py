"""Find long substrings shared across pages, using a suffix array over all their tokens."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from strata.llm.arrays import changes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, sorting on each suffix's first ``depth`` tokens.

    Also returns each suffix's rank. Two ranks are equal if and only if those tokens match.
    """
    sort_keys, prefix_length = tokens, 1
    while True:
        suffixes = np.argsort(sort_keys)
        ranks = np.empty(len(tokens), np.int64)
        ranks[suffixes] = np.cumsum(changes(sort_keys.take(suffixes)))
        if prefix_length >= depth:
            return suffixes, ranks
        step = min(prefix_length, depth - prefix_length)
        sort_keys = ranks * (len(tokens) + 1)
        sort_keys[:-step] += ranks[step:]
        prefix_length += step


def count_pages_per_substring(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct pages containing the ``length``-token substring at each position.

    ``page_ids`` holds each token's page and must be sorted in ascending order. Substrings that
    cross a page boundary get a count of zero.
    """
    suffixes, ranks = sort_suffixes(tokens, length)
    page_ends = np.cumsum(np.bincount(page_ids))
    valid_starts = suffixes[suffixes + length <= page_ends[page_ids[suffixes]]]
    substring_ids = ranks[valid_starts]
    occurrences = np.sort(substring_ids * len(page_ends) + page_ids[valid_starts])
    ids_deduped_by_page = occurrences[changes(occurrences)] // max(len(page_ends), 1)
    page_counts = np.zeros(len(tokens), np.int64)
    page_counts[valid_starts] = np.bincount(ids_deduped_by_page)[substring_ids]
    return page_counts


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word consistently across texts. Every word must be followed by a single space.

    Hashing is vectorized across words, eight bytes at a time. The few long words are hashed
    individually.
    """
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    starts = np.append(0, ends + 1)[:-1]
    lengths = ends - starts
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    remaining = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = (8 * np.maximum(offset + 8 - lengths[remaining], 0)).astype(
            np.uint64
        )
        mixed = hashes[remaining] ^ (
            uint64_view[starts[remaining] + offset] << excess_bits
        )
        for shift in (32, 29):
            mixed ^= mixed >> shift
            mixed *= _HASH_MULTIPLIER
        hashes[remaining] = mixed ^ (mixed >> 32)
        remaining = np.flatnonzero(lengths > offset + 8)
    for word_index in remaining:
        hashes[word_index] = xxh3_64_intdigest(
            text[starts[word_index] : ends[word_index]]
        )
    return hashes


def hash_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each ``length``-token substring within a single page.

    Hashes are consistent across token streams.
    """
    num_windows = max(len(tokens) - length + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(length):
        hashes ^= tokens[offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    starts = np.flatnonzero(page_ids[:num_windows] == page_ids[length - 1 :])
    return starts, hashes[starts].view(np.int64)
