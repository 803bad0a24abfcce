"""Detect license notices in documents using conditional compression.

The block of text around each keyword is compressed once on its own and once with each template as a
raw zstandard dictionary. The templates that save the most bytes overlap most with the block. These
candidates are aligned with it word by word, then accepted or rejected based on the exact diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from strata.llm.tasks import map_texts

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_NEGATION_PATTERN = re.compile(r"\b(not|never|no longer)( \w+){0,2} \Z")
_NEGATION_LOOKBACK_CHARS = 50
# Equivalent spellings, mapped to their canonical form.
_SPELLING_VARIANTS = {"licence": "license", "licenced": "licensed", "v": "version"}
_WORD_SEPARATOR_PATTERN = re.compile(r"(?<=[^\W_])[\W_]+(?=[^\W_])")
# Maximum distance from a keyword to any word of a standard notice. Separator runs count as one.
_CONTEXT_CHARS = 240
_CONTEXT_PATTERN = re.compile(rf"(?:[^\W_]|[\W_]+){{0,{_CONTEXT_CHARS}}}")
# A short notice saves only a few bytes, so noise must stay low. Negative levels disable entropy
# coding, long blocks are compressed in overlapping segments, and compressible padding prevents
# zstandard from storing a segment uncompressed.
_COMPRESSION_LEVEL = -1
_SEGMENT_WORDS = 64
_PADDING = bytes(64)
# Templates that reach at least this fraction of the best savings are compared word by word.
_BEST_MATCH_RATIO = 0.7
# Skip a template if it saves less than this fraction of what it saves on its own text.
_MIN_MATCH_RATIO = 0.15
_NOTICES_SCHEMA = """array<struct<license:string,start:long,end:long,saved_bytes:long,similarity:double,
    missing:array<string>,added:array<string>>>"""


class LicenseNotice(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add columns for the ``notices`` found in ``text`` and their sorted, distinct ``licenses``.

    Each notice records its code point offsets, the bytes its template saved, the fraction of the
    template that needed no edits, and the ``missing`` and ``added`` words. Matching ignores case,
    whitespace and punctuation. A match is rejected if it is negated or names a different version or
    license.

    Null and empty texts have no notices. Each row is scanned independently and in full, without a
    shuffle, regardless of length or duplicates. Ties go to the first template. Existing ``notices``
    and ``licenses`` columns are overwritten.
    """
    scanner_args = (tuple(templates), tuple(cues), min_similarity)
    notices_col = map_texts(
        lambda text: _get_scanner(*scanner_args).scan(text), _NOTICES_SCHEMA
    )
    scanned_df = docs.withColumn("notices", notices_col)
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct("notices.license"))
    )


class LicenseScanner:
    """Scan text for license notices using one compressor per template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: Sequence[str],
        min_similarity: float,
    ):
        self._licenses = [template.license for template in templates]
        self._wordings = [
            _normalize_words(_WORD_PATTERN.findall(t.wording.lower()))
            for t in templates
        ]
        self._compressors = [_build_compressor(words) for words in self._wordings]
        self._plain = _build_compressor([])
        exact_match_savings = [
            self.savings(words)[i] for i, words in enumerate(self._wordings)
        ]
        self._least_savings = np.maximum(
            _MIN_MATCH_RATIO * np.array(exact_match_savings), 1
        )
        self._cues = {_compile_keyword_pattern(keyword) for keyword in cues}
        self._min_similarity = min_similarity

    def scan(self, text: bytes) -> list[LicenseNotice]:
        lower_text = text.lower().decode(errors="replace")
        blocks = self._candidate_blocks(lower_text)
        notices = [
            notice for block in blocks for notice in self._notices(lower_text, *block)
        ]
        return sorted(notices, key=lambda notice: notice.start)

    def savings(self, words: Sequence[str]) -> np.ndarray:
        """Return the maximum bytes each template dictionary saves on any segment of ``words``."""
        words = list(filter(None, words))
        stride = _SEGMENT_WORDS // 2
        segment_savings = []
        for start in range(0, max(len(words) - stride, 1), stride):
            segment = _encode_words(words[start : start + _SEGMENT_WORDS]) + _PADDING
            sizes = [
                len(compressor.compress(segment)) for compressor in self._compressors
            ]
            segment_savings.append(len(self._plain.compress(segment)) - np.array(sizes))
        return np.max(segment_savings, axis=0)

    def _candidate_blocks(self, text: str) -> list[list[int]]:
        blocks: list[list[int]] = []
        offsets = sorted(
            match.start() for regex in self._cues for match in regex.finditer(text)
        )
        reversed_text = text[::-1] if offsets else ""
        for offset in offsets:
            start = (
                len(text)
                - _CONTEXT_PATTERN.match(reversed_text, len(text) - offset).end()
            )
            if not blocks or start > blocks[-1][1]:
                blocks.append([start, 0])
            blocks[-1][1] = _CONTEXT_PATTERN.match(text, offset).end()
        return blocks

    def _notices(
        self, text: str, block_start: int, block_end: int
    ) -> Iterator[LicenseNotice]:
        """Yield the best verified template's notices, mask them, and re-rank until none remain."""
        tokens = list(_WORD_PATTERN.finditer(text, block_start, block_end))
        words = _normalize_words([token[0] for token in tokens])
        savings, is_rejected = self.savings(words), np.zeros(len(self._wordings), bool)
        while (
            scores := savings * (savings >= self._least_savings) * ~is_rejected
        ).any():
            candidates = np.flatnonzero(scores >= _BEST_MATCH_RATIO * scores.max())
            verified = {
                i: hits
                for i in candidates
                if (hits := self._confirm(i, words, savings[i]))
            }
            if not verified:
                is_rejected[candidates] = True
                continue

            def score_alignment(index: int) -> float:
                return (2 * verified[index][0].similarity - 1) * len(
                    self._wordings[index]
                )

            for notice in verified[max(verified, key=score_alignment)]:
                words[notice.start : notice.end] = [""] * (notice.end - notice.start)
                start = tokens[notice.start].start()
                end = tokens[notice.end - 1].end()
                if not _NEGATION_PATTERN.search(
                    text, max(start - _NEGATION_LOOKBACK_CHARS, 0), start
                ):
                    yield notice._replace(start=start, end=end)
            savings = self.savings(words)

    def _confirm(
        self, template_idx: int, words: list[str], saved_bytes: int
    ) -> list[LicenseNotice]:
        """Return the word ranges that match a template with an acceptable diff, closest first."""
        template_words = self._wordings[template_idx]
        notices = []
        distances = _compute_edit_distances(template_words, words)
        candidate_ends = np.flatnonzero(
            1 - distances / len(template_words) >= self._min_similarity
        )
        is_visited = np.zeros(len(words), bool)
        for end in candidate_ends[
            np.lexsort((-candidate_ends, distances[candidate_ends]))
        ].tolist():
            if is_visited[end - 1]:
                continue
            window = words[max(end - 2 * len(template_words), 0) : end]
            rev_distances = _compute_edit_distances(
                template_words[::-1], window[::-1], skip_cost=1
            )
            start = end - int(np.flatnonzero(rev_distances <= distances[end])[-1])
            is_disjoint = not is_visited[start:end].any()
            is_visited[start:end] = True
            missing, added = _diff_words(template_words, words[start:end])
            if is_disjoint and _is_acceptable_diff(missing, added):
                similarity = 1 - float(distances[end]) / len(template_words)
                license_id = self._licenses[template_idx]
                notices.append(
                    LicenseNotice(
                        license_id,
                        start,
                        end,
                        int(saved_bytes),
                        similarity,
                        missing,
                        added,
                    )
                )
        return notices


@lru_cache(maxsize=1)
def _get_scanner(
    templates: tuple, cues: tuple, min_similarity: float
) -> LicenseScanner:
    return LicenseScanner(templates, cues, min_similarity)


def _compile_keyword_pattern(keyword: str) -> re.Pattern[str]:
    return re.compile(
        r"[\W_]+".join(map(re.escape, _WORD_SEPARATOR_PATTERN.split(keyword)))
    )


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(template_words: Sequence[str]) -> zstandard.ZstdCompressor:
    """Build a compressor that uses the template as its dictionary.

    The dictionary is padded because a match cannot start in its last eight bytes.
    """
    content = _encode_words(template_words) + b"-" * 8
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


def _normalize_words(words: list[str]) -> list[str]:
    """Normalize spelling variants and version numbers, e.g. ``v3.0`` to ``3``."""
    canonical = (_SPELLING_VARIANTS.get(word, word) for word in words)
    return [
        w.removeprefix("v").removesuffix(".0") if w[-1].isdigit() else w
        for w in canonical
    ]


def _compute_edit_distances(
    template_words: Sequence[str], words: Sequence[str], skip_cost: int = 0
) -> np.ndarray:
    """Return the minimum edit distance from the template to a word span ending at each position.

    Each word skipped before the span adds ``skip_cost``.
    """
    word_array = np.array(words, object)
    positions = np.arange(len(words) + 1)
    distances = positions * skip_cost
    for word in template_words:
        distances, prev_row = distances + 1, distances
        np.minimum(
            distances[1:], prev_row[:-1] + (word_array != word), out=distances[1:]
        )
        distances = np.minimum.accumulate(distances - positions) + positions
    return distances


def _diff_words(
    template_words: list[str], words: list[str]
) -> tuple[list[str], list[str]]:
    missing, added = [], []
    for op, *bounds in SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_opcodes():
        if op != "equal":
            missing += template_words[slice(*bounds[:2])]
            added += words[slice(*bounds[2:])]
    return missing, added


def _is_acceptable_diff(missing: list[str], added: list[str]) -> bool:
    is_version_missing = any(word[0].isdigit() for word in missing)
    return not (is_version_missing or DISTINGUISHING_WORDS & {*missing, *added})
