"""Text tokenization using a serialized tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from strata.llm.arrays import lengths_to_offsets, concat_ranges
from strata.llm.tasks import as_utf8, map_text_slices

# Bytes of text encoded per slice; large enough for most words to repeat within a slice.
SLICE_BYTES = 4 << 20

_MEMORY_BYTES = 32 << 20
_WORDS_PER_LINE = 256
# UTF-8 leading bytes that never start a whitespace character.
_NON_WHITESPACE_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


def read_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read a tokenizer's JSON definition from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def token_count(tokenizer: str, text: str = "text") -> Column:
    """Return the untruncated token count of each text, or zero for null."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder_for(tokenizer).encode(texts)[1]))

    return map_text_slices(count_tokens, "long", text, SLICE_BYTES)


@lru_cache(maxsize=1)
def encoder_for(tokenizer: str) -> Encoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return Encoder(tokenizer)


class Encoder:
    """Encodes texts to the same token IDs as the tokenizer, without adding special tokens.

    A byte-level tokenizer always starts a token at a space followed by a non-whitespace character.
    Texts are split at these boundaries and each distinct word is tokenized once and cached, which
    is several times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        vocabulary = tokenizer.get_vocab()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(char in vocabulary for char in ByteLevel.alphabet())
            and all(_is_plain_token(token) for token in added_tokens)
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._starts_word = np.zeros(256, bool)
        self._starts_word[_NON_WHITESPACE_BYTES] = True
        self._starts_word[[token.content.encode()[0] for token in added_tokens]] = False
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return self._encode_whole(texts.fill_null("").to_pylist())
        words, first_word_indices = self._cut(as_utf8(texts))
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        dict_indices = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts).take(dict_indices)
        return (
            self._ids.take(concat_ranges(starts.take(dict_indices), lengths)),
            lengths_to_offsets(lengths)[first_word_indices],
        )

    def _cut(self, texts: pa.LargeBinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words; return a zero-copy view and each text's first word index."""
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = self._starts_word.take(
            data[1:].take(space_offsets)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            texts.type, len(word_offsets) - 1, buffers
        ), word_offsets.searchsorted(text_offsets)

    def _entries(self, distinct: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        self._make_room()
        matches = pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode words batched into lines, split the IDs by word byte length, and cache them."""
        lines: list[list[str]] = []
        for word in words.to_numpy(zero_copy_only=False):
            can_append = (
                len(word) > 1 and word[0] == ord(" ") and self._starts_word[word[1]]
            )
            if not (can_append and lines and len(lines[-1]) < _WORDS_PER_LINE):
                lines.append([])
            lines[-1].append(word.decode(errors="replace"))
        ids, _ = self._encode_whole(["".join(line) for line in lines])
        word_bytes = pc.binary_length(
            pa.array(chain.from_iterable(lines), pa.large_string())
        )
        end_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            np.cumsum(word_bytes.to_numpy())
        )
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + end_offsets])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            lengths
        )

    def _make_room(self) -> None:
        """Enforce the cache size limit by evicting the newest words, which are the rarest."""
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]


def _is_plain_token(token: AddedToken) -> bool:
    """Return whether an added token is ASCII, contains no spaces and strips no whitespace."""
    return token.content.isascii() and not (
        token.lstrip or token.rstrip or " " in token.content
    )
