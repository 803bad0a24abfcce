"""A character-level BiLSTM-CRF for tagging PII spans.

Uses BIO tagging, with a begin tag and an inside tag for each PII kind. The network processes text
in overlapping windows and keeps only the scores from the middle of each, where it has context on
both sides. The CRF then decodes the best path over the whole text, so spans can cross windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strata.llm import crf
from strata.llm.arrays import lengths_to_offsets, find_runs
from strata.llm.bilstm import BiLSTM
from strata.llm.pii_patterns import PII_KINDS, Span

TRAINING_CHARS = 80

_WINDOW_STRIDE_CHARS = 384
_CONTEXT_CHARS = 32
_WINDOW_BATCH_SIZE = 512
_NUM_TAGS = 1 + 2 * len(PII_KINDS)
_FORBIDDEN_SCORE = -50.0

# Map each ASCII code to an input id; all other characters map to 127. Case, digits and whitespace
# are normalized before they reach the network.
_CHAR_NORMALIZATION = bytes.maketrans(b"123456789\t\r", b"000000000 \n")
_CHAR_IDS = np.frombuffer(
    bytes(range(128)).lower().translate(_CHAR_NORMALIZATION), np.uint8
)
_SPACE_ID = _CHAR_IDS[ord(" ")]


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class Tagger:
    network: BiLSTM
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the PII spans in each text, independently of the other texts in the batch."""
        # Align each text to a window and pad with spaces to keep it out of the next text's context.
        window_counts = [
            -(-(len(text) + _CONTEXT_CHARS) // _WINDOW_STRIDE_CHARS) for text in texts
        ]
        offsets = lengths_to_offsets(window_counts) * _WINDOW_STRIDE_CHARS
        char_ids = np.full(offsets[-1], _SPACE_ID)
        is_text = np.zeros(offsets[-1], bool)
        for offset, text in zip(offsets, texts):
            char_ids[offset : offset + len(text)] = _encode_chars(text)
            is_text[offset : offset + len(text)] = True

        scores, gains = self._window_scores(char_ids)
        positions = np.flatnonzero(crf.find_span_candidates(gains) & is_text)
        window, column = np.divmod(positions, _WINDOW_STRIDE_CHARS)
        _, lengths = find_runs(positions - np.arange(len(positions)))
        tags = crf.viterbi_decode(scores[column, :, window], lengths, self.transitions)

        positions = positions[tags != crf.OUTSIDE_TAG]
        tags = tags[tags != crf.OUTSIDE_TAG]
        start_indices = np.flatnonzero(
            (tags % 2 == 1) | (np.diff(positions, prepend=-2) > 1)
        )
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for start_index, length in zip(
            start_indices, np.diff(start_indices, append=len(tags)).tolist()
        ):
            text_index = offsets.searchsorted(positions[start_index], "right") - 1
            start = int(positions[start_index] - offsets[text_index])
            spans_by_text[text_index].append(
                Span(PII_KINDS[(tags[start_index] - 1) // 2], start, start + length)
            )
        return spans_by_text

    def _window_scores(self, char_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return scores indexed by (column, tag, window) and each character's maximum span gain."""
        padded = np.pad(char_ids, _CONTEXT_CHARS, constant_values=_SPACE_ID)
        windows = sliding_window_view(
            padded, _WINDOW_STRIDE_CHARS + 2 * _CONTEXT_CHARS
        )[::_WINDOW_STRIDE_CHARS]
        transition_gain = crf.max_transition_gain(self.transitions)[:, None]
        scores, gains = [], []
        for batch in np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE)):
            batch_scores = self.network.scores(
                batch.T.copy(), self.network.blank_state(len(batch))
            )
            scores.append(batch_scores[_CONTEXT_CHARS:-_CONTEXT_CHARS])
            gains.append((scores[-1] + transition_gain).max(axis=1).T)
        return np.concatenate(scores, axis=2), np.concatenate(gains).ravel()


def train_tagger(
    examples: Sequence[Example],
    hidden_size: int = 12,
    num_steps: int = 400,
    batch_size: int = 32,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Train a tagger with Adam to maximise the likelihood of the labelled spans.

    Training is deterministic. The hidden state carries over between batches so that the network
    generalizes to windows much longer than its training sequences.
    """
    rng = np.random.default_rng(seed)
    char_ids, tags = np.concatenate(
        [_build_training_rows(example) for example in examples], axis=1
    )
    network = BiLSTM.random(len(_CHAR_IDS), 7, hidden_size, _NUM_TAGS - 1, rng)
    prev_tag, next_tag = np.indices((_NUM_TAGS, _NUM_TAGS))
    is_allowed = (
        (next_tag % 2 == 1)
        | (next_tag == crf.OUTSIDE_TAG)
        | np.isin(next_tag - prev_tag, (0, 1))
    )
    transitions = np.where(is_allowed, 0, _FORBIDDEN_SCORE).astype(np.float32)

    weights = [*network, transitions]
    state = network.blank_state(batch_size)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        rows = rng.integers(len(char_ids), size=batch_size)
        trace = []
        scores = network.scores(char_ids[rows].T, state, trace)
        score_grads, transition_grads = crf.gradients(scores, tags[rows].T, transitions)
        grads = [
            *network.gradients(char_ids[rows].T, trace, score_grads),
            transition_grads * is_allowed,
        ]
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads)) + 1e-9
        lr = learning_rate * min(1, 2 * (1 - step / num_steps) + 0.02)
        for weight, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad / grad_norm - m)
            v += 0.01 * ((grad / grad_norm) ** 2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Tagger(network, transitions)


def _encode_chars(text: str) -> np.ndarray:
    return _CHAR_IDS.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")


def _build_training_rows(example: Example) -> np.ndarray:
    """Split an example into rows of character ids and tags, keeping spans intact where possible."""
    labelled = np.stack(
        [_encode_chars(example.text), np.zeros(len(example.text), np.uint8)]
    )
    for kind, start, end in example.spans:
        if not labelled[1, start:end].any():
            labelled[1, start:end] = 2 * PII_KINDS.index(kind) + 2
            labelled[1, start] -= 1
    rows, start = [], 0
    while start < len(example.text) or not rows:
        end = start + TRAINING_CHARS
        end = min(
            (s.start for s in example.spans if start < s.start < end < s.end),
            default=end,
        )
        row = np.repeat(
            np.uint8([[_SPACE_ID], [crf.OUTSIDE_TAG]]), TRAINING_CHARS, axis=1
        )
        row[:, : min(end, len(example.text)) - start] = labelled[:, start:end]
        rows.append(row)
        start = end
    return np.stack(rows, axis=1)
