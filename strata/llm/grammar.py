"""Re-Pair compression of a sequence of token ids, with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from strata.llm.arrays import lengths_to_offsets, find_runs

# A rule takes as much space as four symbols, so it needs at least five uses to save any.
_MIN_PAIR_COUNT = 5
# Each pass lowers the frequency threshold for replacing a pair by at least this factor.
_FREQUENCY_STEP = 6
# At the minimum threshold, stop once a pass shortens the sequence by less than this fraction.
_MIN_GAIN = 0.03
_TABLE_BITS = 18
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A straight-line grammar. Symbol ids index the ``terminals`` first, then the ``rules``.

    A terminal represents a token id, and a rule a pair of earlier symbols. ``lengths`` holds each
    rule's expanded length, and ``sequence`` holds the symbols that expand to the whole input.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the overlapping symbols."""
        total_length = int(self._positions[-1])
        stop = total_length if stop is None else min(stop, total_length)
        token_ids = np.empty(max(stop - start, 0), np.uint32)
        first, last = self._positions.searchsorted([start + 1, stop])
        symbols = self.sequence[first - 1 : last]
        positions = self._positions[first - 1 : last] - start
        while len(token_ids) and len(symbols):
            if len(token_ids) < total_length:
                in_range = (positions < len(token_ids)) & (
                    positions + self._symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_rule = symbols >= len(self.terminals)
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            token_ids[positions.take(terminal_indices)] = self.terminals.take(
                symbols.take(terminal_indices)
            )
            left, right = self.rules.take(
                symbols.take(rule_indices) - len(self.terminals), axis=0
            ).T
            positions = positions.take(rule_indices)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths.take(left)]
            )
        return token_ids

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    @cached_property
    def _positions(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths.take(self.sequence))


def compress(token_ids: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with new symbols, most frequent first.

    Pairs of similar frequency are replaced in one pass, preferring the more frequent on overlap.
    Symbols are 16-bit unless the distinct token ids alone would use over half of that range.
    """
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present).astype(np.uint32)
    symbol_dtype = np.uint16 if len(terminals) <= 1 << 15 else np.uint32
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(token_ids)
    rules = [np.empty((0, 2), symbol_dtype)]
    lengths = np.ones(len(terminals), np.uint32)
    threshold = len(sequence)
    while len(sequence) > _MIN_PAIR_COUNT and (
        max_new_rules := np.iinfo(symbol_dtype).max - len(lengths)
    ):
        pairs = _encode_pairs(sequence)
        sorted_pairs = np.sort(pairs)
        starts, counts = find_runs(sorted_pairs)
        threshold = max(
            _MIN_PAIR_COUNT, min(threshold, counts.max()) // _FREQUENCY_STEP
        )
        frequent = np.flatnonzero(counts >= threshold)
        frequent = frequent[
            np.argsort(-counts[frequent], kind="stable")[:max_new_rules]
        ]
        positions, ranks = _remove_overlaps(
            *_find_occurrences(pairs, sorted_pairs[starts[frequent]])
        )

        saves_space = np.bincount(ranks) >= _MIN_PAIR_COUNT
        positions = positions[saves_space[ranks]]
        rule_ids = (np.cumsum(saves_space) - 1)[ranks[saves_space[ranks]]]
        sample_positions = np.empty(np.count_nonzero(saves_space), np.int64)
        sample_positions[rule_ids] = positions
        rules.append(
            np.stack(
                [sequence[sample_positions], sequence[sample_positions + 1]], axis=1
            )
        )
        sequence[positions] = len(lengths) + rule_ids
        sequence = np.delete(sequence, positions + 1)
        lengths = np.concatenate(
            [lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)]
        )
        if threshold == _MIN_PAIR_COUNT and len(positions) < _MIN_GAIN * len(sequence):
            break
    return Grammar(
        terminals, np.concatenate(rules), lengths[len(terminals) :], sequence
    )


def _encode_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the bit width."""
    codes = sequence[:-1].astype(f"u{2 * sequence.itemsize}")
    codes <<= 8 * sequence.itemsize
    codes |= sequence[1:]
    return codes


def _find_occurrences(
    pairs: np.ndarray, selected_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of all occurrences of ``selected_pairs``.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    bit_width = 8 * pairs.itemsize

    def hash_to_slots(codes: np.ndarray) -> np.ndarray:
        return codes * (_GOLDEN_RATIO_64 >> 64 - bit_width) >> bit_width - _TABLE_BITS

    used_slots, first_ranks = np.unique(
        hash_to_slots(selected_pairs), return_index=True
    )
    hash_table = np.full(1 << _TABLE_BITS, -1, np.int32)
    hash_table[used_slots] = first_ranks
    ranks = hash_table.take(hash_to_slots(pairs))
    positions = np.flatnonzero(ranks >= 0)
    ranks = ranks.take(positions)
    exact_matches = np.flatnonzero(selected_pairs.take(ranks) == pairs.take(positions))
    return positions.take(exact_matches), ranks.take(exact_matches)


def _remove_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve overlaps by keeping the more frequent pair, or the even position within a run."""
    left = np.flatnonzero(np.diff(positions) == 1)
    keep_right = ranks[left] + (positions[left] & 1) > ranks[left + 1]
    drop_indices = left + ~keep_right
    return np.delete(positions, drop_indices), np.delete(ranks, drop_indices)
