"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A BiLSTM-CRF tagger also scans every text in full and adds what
they miss, such as national phone numbers, obfuscated addresses and numbers that run together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.pii_examples import build_labelled_examples
from strata.llm.pii_patterns import Span, in_order, is_plausible, find_pattern_spans
from strata.llm.tagger import TRAINING_CHARS, Tagger, train_tagger
from strata.llm.tasks import ddl_to_arrow_type, as_utf8, map_text_slices

_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
_PASSAGE_CHARS = 2 * TRAINING_CHARS


def fit_tagger(docs: DataFrame, sample_rows: int = 512) -> Tagger:
    """Train a tagger on one short passage from each of at most ``sample_rows`` documents.

    Documents are sampled by hash for determinism. Each passage is taken around the first digit or
    ``@``, if any. Only these passages are collected to the driver. If annotated spans are
    available, pass them to :func:`strata.llm.tagger.train_tagger` instead.
    """
    sample_interval = docs.count() // sample_rows + 1
    sampled_docs = docs.filter(
        (F.col("text") != "") & (F.xxhash64("text") % sample_interval == 0)
    )
    start = F.greatest(
        F.regexp_instr("text", F.lit("[0-9@]")) - TRAINING_CHARS // 2, F.lit(1)
    )
    passages = sampled_docs.select(
        F.substring("text", start, F.lit(_PASSAGE_CHARS)).alias("passage")
    )
    sample = passages.distinct().orderBy(F.xxhash64("passage")).take(sample_rows)
    return train_tagger(build_labelled_examples([passage for (passage,) in sample]))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII ``spans`` found in ``text``, sorted by start and kind. Requires no shuffle.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``by_pattern`` flag
    for regex matches. Tagger spans are added only if they overlap no regex match and are plausible;
    for example, a card must still pass the Luhn check. Null and empty texts have no spans. Each row
    is scanned independently and in full, regardless of length or duplicates. An existing ``spans``
    column is replaced.
    """
    result_type = ddl_to_arrow_type(_SPANS_SCHEMA)

    def find_spans(texts: pa.Array) -> pa.Array:
        detections = _read(texts, tagger)
        span_lists = [
            [(*span, span not in tagger_spans) for span in spans]
            for _, spans, tagger_spans in detections
        ]
        return pa.array(span_lists, result_type)

    return docs.withColumn("spans", map_text_slices(find_spans, _SPANS_SCHEMA))


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and labelled with the kind of the first.
    """

    def mask_texts(texts: pa.Array) -> pa.Array:
        masked = [_mask_spans(text, spans) for text, spans, _ in _read(texts, tagger)]
        return pa.array(masked, pa.string(), mask=texts.is_null())

    return docs.withColumn("text", map_text_slices(mask_texts, "string"))


def _read(
    column: pa.Array, tagger: Tagger
) -> Iterator[tuple[str, list[Span], set[Span]]]:
    """Yield each text, all of its PII spans, and the subset found only by the tagger."""
    texts = [text.decode(errors="replace") for text in as_utf8(column).to_pylist()]
    for text, predicted_spans in zip(texts, tagger.spans(texts)):
        pattern_spans, is_covered = find_pattern_spans(text), bytearray(len(text))
        for _, start, end in pattern_spans:
            is_covered[start:end] = b"\1" * (end - start)
        non_overlapping = (
            span
            for span in predicted_spans
            if not any(is_covered[span.start : span.end])
        )
        tagger_spans = {span for span in non_overlapping if is_plausible(text, span)}
        yield text, in_order([*pattern_spans, *tagger_spans]), tagger_spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
