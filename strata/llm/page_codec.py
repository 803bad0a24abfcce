"""Serialize and compress parsed pages to reduce shuffle size."""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import null_to_empty
from strata.llm.html_blocks import parse_page

_SAMPLE_PAGES, _SAMPLE_CHARS = 256, 1 << 16
_DICTIONARY_BYTES = 1 << 16


@dataclass(frozen=True)
class PageCodec:
    """Compresses pages individually, using a shared dictionary because pages are short."""

    dictionary: bytes = b""

    def pack(self, html: bytes) -> bytes:
        return self._writer.compress(
            _parse_and_serialize(html.decode(errors="replace"))
        )

    def unpack(self, compressed: pa.ChunkedArray) -> pa.Array:
        """Decompress each page to a pickled :class:`Page`. Duplicates yield identical bytes."""
        return pa.array(
            map(self._reader.decompress, compressed.to_pylist()), pa.large_binary()
        )

    @cached_property
    def _writer(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(self.dictionary)
        )

    @cached_property
    def _reader(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


def fit_codec(pages: DataFrame) -> PageCodec:
    """Train a dictionary on sample pages. Compression is lossless, so the sample only affects size."""
    sample = pages.select(F.substring(null_to_empty("html"), 1, _SAMPLE_CHARS)).take(
        _SAMPLE_PAGES
    )
    serialized = [_parse_and_serialize(html) for (html,) in sample]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, serialized, k=200, d=8
        )
    except zstandard.ZstdError:
        # Not enough text to train a dictionary.
        return PageCodec()
    return PageCodec(dictionary.as_bytes())


def _parse_and_serialize(html: str) -> bytes:
    return pickle.dumps(parse_page(html))
