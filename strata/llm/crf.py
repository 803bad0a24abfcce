"""A linear-chain conditional random field in which tag 0 means "outside any span".

The outside tag has a fixed emission score of zero, so scores cover only the other tags. It also
precedes and follows every sequence. ``transitions[a, b]`` scores moving from tag ``a`` to ``b``.
"""

from __future__ import annotations

import numpy as np

from strata.llm.arrays import lengths_to_offsets

OUTSIDE_TAG = 0


def gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the true tags' negative log-likelihood using forward-backward.

    ``scores`` is indexed by position, tag and sequence, and ``tags`` by position and sequence. The
    loss includes a per-position cross-entropy term. This makes the scores discriminative without
    the transitions, so :func:`find_span_candidates` can prune nearly all of a typical text.
    """
    exp_scores = np.exp(np.pad(scores, ((0, 0), (1, 0), (0, 0))), dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward, backward = np.empty((2, *exp_scores.shape))
    forward_msg = exp_transitions[OUTSIDE_TAG, :, None]
    backward_msg = exp_transitions[:, OUTSIDE_TAG, None]
    for step in range(len(exp_scores)):
        forward[step] = _normalize(forward_msg * exp_scores[step])
        backward[~step] = _normalize(backward_msg * exp_scores[~step])
        forward_msg = exp_transitions.T @ forward[step]
        backward_msg = exp_transitions @ backward[~step]

    marginals = _normalize(forward * backward / exp_scores)
    normalizers = (forward[:-1] * (exp_transitions @ backward[1:])).sum(
        axis=1, keepdims=True
    )
    d_transitions = exp_transitions * (
        forward[:-1] / normalizers @ backward[1:].mT
    ).sum(axis=0)
    d_transitions[OUTSIDE_TAG] += marginals[0].sum(axis=1)
    d_transitions[:, OUTSIDE_TAG] += marginals[-1].sum(axis=1)
    padded_tags = np.pad(tags, ((1, 1), (0, 0)))
    np.subtract.at(d_transitions, (padded_tags[:-1], padded_tags[1:]), 1)
    one_hot_tags = tags[:, None] == np.arange(len(exp_transitions))[:, None]
    d_scores = marginals + _normalize(exp_scores) - 2 * one_hot_tags
    return d_scores[:, 1:].astype(scores.dtype), d_transitions


def max_transition_gain(transitions: np.ndarray) -> np.ndarray:
    """Return an upper bound on each span tag's transition score relative to staying outside."""
    relative = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    return relative[:, 1:].max(axis=0) + np.maximum(relative[1:, OUTSIDE_TAG], 0)


def find_span_candidates(max_gains: np.ndarray) -> np.ndarray:
    """Return a mask of positions that may be in a span, given each one's maximum score gain.

    The best path only contains spans with a non-negative total gain. Positions in no such range
    must have the outside tag, so the segments between them can be decoded independently.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(max_gains, dtype=float)])
    return np.maximum.accumulate(prefix_sums[:0:-1])[::-1] >= np.minimum.accumulate(
        prefix_sums[:-1]
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi paths of sequences concatenated along the rows of ``scores``."""
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    scores = np.pad(scores, ((0, 0), (1, 0)))
    path_scores = np.full((len(lengths), len(transitions)), -np.inf)
    path_scores[:, OUTSIDE_TAG] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for step, count in enumerate(active_counts):
        candidate_scores = path_scores[:count, :, None] + transitions
        backpointers[starts[:count] + step] = candidate_scores.argmax(axis=1)
        path_scores[:count] = (
            candidate_scores.max(axis=1) + scores[starts[:count] + step]
        )

    tags = np.empty(len(scores), np.int64)
    current_tags = (path_scores + transitions[:, OUTSIDE_TAG]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers[starts[:count] + step, current_tags[:count]]
    return tags


def _normalize(potentials: np.ndarray) -> np.ndarray:
    return potentials / potentials.sum(axis=-2, keepdims=True)
