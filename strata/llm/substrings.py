"""Substring deduplication: remove long passages that already appear in an earlier document.

1. Recompression assigns each window of words an anchor symbol, shared by identical windows.
   Consecutive windows with the same anchor form a *segment*, and tasks emit only segments.
2. A segment whose anchor is unique contains no duplicates. This rules out most of the corpus.
3. A segment with the same content as one in an earlier document is a duplicate in full.
4. If segments share an anchor but differ, their first occurrences are compared window by window.

Each comparison computes a minimum per key and joins it back. A passage shared by millions of
documents is therefore aggregated map-side, without generating pairs or skewing one partition.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from strata.llm.arrays import changes, covered, lengths_to_offsets, concat_ranges
from strata.llm.corpus import doc_id_from_key, row_key
from strata.llm.recompression import window_anchors
from strata.llm.tasks import Batches, as_utf8, map_batches, slice_batches
from strata.operators.joins import null_safe_join
from strata.session import overridden
from strata.workspace import materialize, materialized

_SLICE_BYTES = 256 << 10
_KEY_SCHEMA = "key struct<no_id:boolean,id:long,text_hash:long>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"
# Each step is materialized, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the
    remaining words joined by single spaces). All windows are matched against the original input.
    Null text is treated as empty. Duplicates within a document, or across rows with the same id,
    are kept. Rows with a null id are excluded from matching, so they neither lose words nor cause
    removals elsewhere. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(row_key().alias("key"), F.col("text").cast("string"))
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        segments, segments_to_verify = _find_shared_segments(texts, window)
        with materialized(
            _expand_to_windows(texts, segments_to_verify, window), "windows"
        ) as windows:
            first_doc_ids = windows.groupBy("digest").agg(_min_doc_id())
            candidate_spans = segments.unionByName(
                null_safe_join(windows, first_doc_ids, ["digest"]), True
            )
            duplicate_spans = materialize(
                _collect_spans_by_document(candidate_spans.filter("key.id > first_id")),
                "repeats",
            )
    texts_with_spans = (
        texts.join(duplicate_spans, "key", "left")
        .withColumn("doc_id", doc_id_from_key("key"))
        .drop("key")
    )
    return map_batches(texts_with_spans, _remove_spans, _RESULT_SCHEMA)


def _find_shared_segments(texts: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return the segments with a repeated anchor, and the subset to verify window by window.

    Each segment includes ``first_id``, the smallest document id with the same anchor and content.
    """
    schema = f"{_KEY_SCHEMA}, symbol long, wording long, start long, end long"
    extracted = map_batches(
        texts.filter("NOT key.no_id"), partial(_extract_segments, window=window), schema
    )
    with materialized(extracted, "pieces") as segments:
        repeated_anchors = segments.groupBy("symbol").count().filter("count > 1")
        shared_segments = materialize(
            null_safe_join(segments, repeated_anchors, ["symbol"], "left_semi"),
            "shared-pieces",
        )
    first_doc_ids = materialize(
        shared_segments.groupBy("symbol", "wording").agg(_min_doc_id()), "wordings"
    )
    with_first_id = materialize(
        null_safe_join(shared_segments, first_doc_ids, ["symbol", "wording"]),
        "placed-pieces",
    )
    is_ambiguous = (F.min("first_id") < F.max("first_id")).alias("is_contested")
    ambiguous_anchors = (
        first_doc_ids.groupBy("symbol").agg(is_ambiguous).filter("is_contested")
    )
    return with_first_id, null_safe_join(
        with_first_id.filter("key.id = first_id"),
        ambiguous_anchors,
        ["symbol"],
        "left_semi",
    )


def _expand_to_windows(texts: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    texts_to_verify = texts.join(_collect_spans_by_document(segments), "key")
    hash_func = partial(_hash_windows, window=window)
    windows = map_batches(
        texts_to_verify, hash_func, f"{_KEY_SCHEMA}, digest binary, start long"
    )
    return windows.withColumn("end", F.col("start") + window)


def _min_doc_id() -> Column:
    return F.min("key.id").alias("first_id")


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _extract_segments(batches: Batches, window: int) -> Batches:
    for docs in slice_batches(batches, "text", _SLICE_BYTES):
        words = [text.split() for text in as_utf8(docs["text"]).to_pylist()]
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
        )
        offsets = lengths_to_offsets([len(doc_words) for doc_words in words])
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        starts, rows = concat_ranges(offsets[:-1], window_counts), np.repeat(
            np.arange(len(docs)), window_counts
        )
        anchors = window_anchors(word_hashes, window).take(starts)
        first_windows = np.flatnonzero(changes(anchors) | changes(rows))
        ends = (
            starts[first_windows]
            + np.diff(first_windows, append=len(starts))
            + window
            - 1
        )
        starts, rows = starts[first_windows], rows[first_windows]
        content_hashes = [
            xxh3_64_intdigest(word_hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "key": docs["key"].take(rows),
                "symbol": anchors[first_windows].view(np.int64),
                "wording": np.array(content_hashes, np.uint64).view(np.int64),
                "start": starts - offsets[rows],
                "end": ends - offsets[rows],
            }
        )


def _hash_windows(batches: Batches, window: int) -> Batches:
    """Compute a 128-bit digest for each window of words within a document's spans."""
    for docs in slice_batches(batches, "text", _SLICE_BYTES):
        rows, starts, digests = [], [], []
        for row, text in enumerate(as_utf8(docs["text"]).to_pylist()):
            words, (span_starts, span_ends) = text.split(), _get_span_bounds(
                docs["spans"][row]
            )
            window_starts = concat_ranges(
                span_starts, span_ends - span_starts - window + 1
            ).tolist()
            digests += [
                xxh3_128_digest(b" ".join(words[i : i + window])) for i in window_starts
            ]
            starts += window_starts
            rows += [row] * len(window_starts)
        yield pa.record_batch(
            {"key": docs["key"].take(rows), "digest": digests, "start": starts}
        )


def _remove_spans(batches: Batches) -> Batches:
    for docs in slice_batches(batches, "text", _SLICE_BYTES):
        word_counts, removed_counts, texts = [], [], []
        for text, spans in zip(as_utf8(docs["text"]).to_pylist(), docs["spans"]):
            kept_words = words = text.split()
            if spans.is_valid:
                kept_words = list(
                    compress(
                        words, (~covered(len(words), *_get_span_bounds(spans))).tolist()
                    )
                )
            word_counts.append(len(words))
            removed_counts.append(len(words) - len(kept_words))
            texts.append(b" ".join(kept_words))
        kept_text = pa.array(texts, pa.binary()).view(pa.string())
        yield pa.record_batch(
            [docs["doc_id"], word_counts, removed_counts, kept_text],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _get_span_bounds(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = spans.values.flatten()
    return starts.to_numpy(), ends.to_numpy()
