"""Extract the main text of web pages by removing content that repeats across their host.

Each host's pages are concatenated into bounded streams of markup and word tokens. A suffix array
counts the pages containing each long substring in a stream, and the counts are aggregated per host.
Blocks covered by substrings shared between distinct pages are boilerplate.
Markup heuristics then remove what repetition cannot detect, such as reader comments or the menu of
a single-page host.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.arrays import covered, lengths_to_offsets
from strata.llm.corpus import null_to_empty
from strata.llm.hash_counts import (
    pack_bucket_counts,
    unpack_repeated_counts,
    unpack_repeated_positions,
    sum_lists,
)
from strata.llm.html_blocks import Page
from strata.llm.page_codec import PageCodec, fit_codec
from strata.llm.suffix_array import (
    count_pages_per_substring,
    hash_substrings,
    hash_words,
)
from strata.llm.tasks import map_groups, map_cogroups, map_texts
from strata.operators.joins import broadcast_if_small
from strata.workspace import materialize

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/:?#]*)"
# Boost the score of prose that starts within a few blocks of the title, to outrank long comments.
_TITLE_BONUS, _TITLE_REACH = 10, 3
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? )?(comments|replies|kommentare|commentaires|comentarios)[ (\d):]*",
    re.IGNORECASE,
)
_RESULT_SCHEMA = "page_id long, url string, text string, n_chars long, n_blocks long, n_repeated long"
_DIGESTS_SCHEMA = "host long, group long, digest long"
_COUNTS_SCHEMA = (
    "host long, group long, bucket long, keys binary, places binary, counts binary"
)
_SHARED_COUNTS_SCHEMA = "host long, group long, places binary, counts binary"
_SLOT_SUM_COLUMNS = (
    "blocks",
    "covered",
    "covered_pages",
    "own_words",
    "original",
    "original_covered",
)
_SLOTS_SCHEMA = ", ".join(
    f"{name} long" for name in ("host", "groups", "slot", *_SLOT_SUM_COLUMNS)
)
_GROUP_KEYS = ("host", "group")
# Each group emits one row per bucket of its host. To limit this fan-out, beyond the first few
# buckets a host gets only one bucket per several maximum-size groups' worth of bytes.
_FIRST_BUCKETS, _GROUPS_PER_BUCKET = 16, 4
# Bits in a truncated hash beyond the bit length of the host's size in bytes.
_SPARE_BITS = 2


@dataclass(frozen=True)
class BoilerplatePolicy:
    """Thresholds for classifying repeated text as boilerplate.

    A block is *covered* if shared substrings of ``min_tokens`` tokens make up ``covered_share`` of
    it. Articles also quote and copy each other, so a covered block is removed only if it appears on
    ``template_share`` of all pages, or if that fraction of the blocks in its template slot is
    covered. Either condition must hold on at least ``min_pages`` pages.

    If ``template_share`` of a host's article blocks are covered, template slots are inferred from
    its original pages. Copied pages lose only those slots, never their article slot or headings.
    """

    min_tokens: int = 6
    covered_share: float = 0.8
    template_share: float = 0.7
    min_pages: int = 3


def extract_main_text(
    pages: DataFrame,
    policy: BoilerplatePolicy = BoilerplatePolicy(),
    group_pages: int = 128,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each input row.

    The output also has the page's block count, ``n_blocks``, and its repeated boilerplate block
    count, ``n_repeated``. Pages are parsed first and shuffled as compressed blocks. Large hosts are
    hash-partitioned into groups of about ``group_pages`` pages and at most about ``group_bytes``
    bytes, each with its own suffix array. These limits bound task size without affecting the
    result: duplicates, substrings and slots are counted across the whole host. Most substrings are
    unique and are filtered out using truncated hashes. Only the remaining candidates are shuffled
    with their full 64-bit hashes, which determine the final counts.

    Null or empty ``html`` produces empty text, and pages are never truncated. Pages without a
    ``url`` are treated as one host. Duplicate pages are counted once and all keep their text. IDs
    may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    host_key = F.xxhash64(
        F.regexp_extract(F.lower(null_to_empty("url")), _HOST_PATTERN, 1)
    ).alias("host")
    keyed_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "html", host_key
    )
    host_bytes = F.sum(F.octet_length("html"))
    num_groups = F.ceil(
        F.greatest(F.count("*") / group_pages, host_bytes / group_bytes)
    )
    num_buckets = F.ceil(host_bytes / group_bytes / _GROUPS_PER_BUCKET)
    hosts_df = keyed_df.groupBy("host").agg(
        host_bytes.alias("host_bytes"),
        num_groups.alias("groups"),
        F.greatest(num_buckets, F.least(num_groups, F.lit(_FIRST_BUCKETS))).alias(
            "buckets"
        ),
    )
    large_hosts_df = materialize(hosts_df.filter("groups > 1"), "large-hosts")
    codec = fit_codec(pages)
    parsed_df = keyed_df.select(
        "page_id",
        "url",
        "host",
        F.xxhash64("page_id", "url", "html").alias("draw"),
        map_texts(codec.pack, "binary", "html").alias("blocks"),
    )
    grouped_df = (
        parsed_df.join(
            broadcast_if_small(large_hosts_df, large_hosts_df.count()), "host", "left"
        )
        .fillna(1, ["host_bytes", "groups", "buckets"])
        .withColumn("group", F.pmod("draw", "groups"))
        .drop("draw")
    )

    def apply_per_group(
        step: Callable[..., pa.Table], schema: str, *facts: DataFrame
    ) -> DataFrame:
        side_input_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), facts
        )
        step_fn = partial(step, policy=policy, codec=codec)
        return map_cogroups(grouped_df, side_input_df, _GROUP_KEYS, step_fn, schema)

    def find_repeated(counts_df: DataFrame) -> DataFrame:
        return map_groups(
            counts_df, ["host", "bucket"], sum_lists, _SHARED_COUNTS_SCHEMA
        )

    # Keep all steps in one query plan so that they reuse the same shuffle of the pages.
    digests_df = _deduplicate_pages(grouped_df, codec)
    candidates_df = find_repeated(
        apply_per_group(_prefilter_substrings, _COUNTS_SCHEMA, digests_df)
    ).drop("counts")
    shared_df = find_repeated(
        apply_per_group(
            _count_candidate_substrings, _COUNTS_SCHEMA, candidates_df, digests_df
        )
    )
    slot_stats_df = apply_per_group(
        _aggregate_slot_stats, _SLOTS_SCHEMA, shared_df, digests_df
    )
    return apply_per_group(
        _extract_group,
        _RESULT_SCHEMA,
        shared_df,
        _detect_templates(slot_stats_df, digests_df, policy),
    )


class _TokenStream:
    """A group's distinct pages as one token stream, with hashes of each page's substrings."""

    def __init__(
        self, group: pa.Table, policy: BoilerplatePolicy, codec: PageCodec
    ) -> None:
        self._policy = policy
        self.copies = codec.unpack(group["blocks"]).dictionary_encode()
        self.pages = [pickle.loads(page) for page in self.copies.dictionary.to_pylist()]
        blocks = [f"< {text} > ".encode() for page in self.pages for text in page.texts]
        self.lengths = np.array([block.count(b" ") for block in blocks], np.int64)
        self.blocks_per_page = np.array(
            [len(page.texts) for page in self.pages], np.int64
        )
        self.page_of = np.repeat(np.arange(len(self.pages)), self.blocks_per_page)
        slots = np.fromiter(
            chain.from_iterable(page.slots for page in self.pages), np.uint64
        )
        self.slots = slots.view(np.int64)
        # Mix the slot into each word hash so that a teaser does not match the article it quotes.
        self.tokens = hash_words(b"".join(blocks)) ^ np.repeat(slots, self.lengths)
        self.token_pages = np.repeat(self.page_of, self.lengths)
        self.starts, hashes = hash_substrings(
            self.tokens, self.token_pages, policy.min_tokens
        )
        # Hashes are sorted so that their indices are stable across steps, regardless of page order.
        self.hashes, self.places = np.unique(
            hashes.view(np.uint64), return_inverse=True
        )

    def counted(self, facts: pa.Table) -> np.ndarray:
        """Flag the pages assigned to this group by host-level deduplication."""
        return np.isin(
            _compute_digests(self.copies.dictionary), _flatten(facts["counted"])
        )

    def sharing(self, facts: pa.Table) -> np.ndarray:
        """Return each substring's page count across the host, or 0 if it is on only one page."""
        counts = np.zeros(len(self.hashes), np.int64)
        counts[unpack_repeated_positions(facts)] = unpack_repeated_counts(facts)
        return counts[self.places]

    def covered_by(self, substring_mask: np.ndarray) -> np.ndarray:
        """Flag the blocks covered by the selected substrings."""
        starts = self.starts[substring_mask]
        token_mask = covered(len(self.tokens), starts, starts + self._policy.min_tokens)
        covered_counts = np.add.reduceat(
            token_mask, lengths_to_offsets(self.lengths)[:-1]
        )
        return covered_counts >= self._policy.covered_share * self.lengths

    def on_original(self, is_covered: np.ndarray) -> np.ndarray:
        """Flag the blocks of pages whose article is original by both block and word coverage."""
        is_original = np.ones(len(self.page_of), bool)
        for weights in (self.in_article_slot, self.in_article_slot * self.lengths):
            limit = self._policy.template_share * np.bincount(self.page_of, weights)
            is_original &= (np.bincount(self.page_of, weights * is_covered) < limit)[
                self.page_of
            ]
        return is_original

    @cached_property
    def is_furniture(self) -> np.ndarray:
        return np.concatenate([_flag_boilerplate_elements(page) for page in self.pages])

    @cached_property
    def is_heading(self) -> np.ndarray:
        mask = np.zeros(len(self.page_of), bool)
        for start, page in zip(lengths_to_offsets(self.blocks_per_page), self.pages):
            mask[start:][page.titles + page.subheadings] = True
        return mask

    @cached_property
    def in_article_slot(self) -> np.ndarray:
        """Flag the blocks in each page's slot with the most words outside boilerplate elements."""
        slot_ids = np.unique(self.slots, return_inverse=True)[1]
        slot_page_ids = np.unique(
            slot_ids * len(self.pages) + self.page_of, return_inverse=True
        )[1]
        word_counts = np.bincount(slot_page_ids, self.lengths * ~self.is_furniture)[
            slot_page_ids
        ]
        max_word_counts = np.zeros(len(self.pages))
        np.maximum.at(max_word_counts, self.page_of, word_counts)
        return word_counts == max_word_counts[self.page_of]


def _deduplicate_pages(grouped_df: DataFrame, codec: PageCodec) -> DataFrame:
    """Assign each distinct page to its first group and list each group's digests as ``counted``."""
    digests_df = map_groups(
        grouped_df,
        _GROUP_KEYS,
        partial(_list_page_digests, codec=codec),
        _DIGESTS_SCHEMA,
    )
    deduplicated_df = digests_df.groupBy("host", "digest").agg(
        F.min("group").alias("group")
    )
    return deduplicated_df.groupBy(*_GROUP_KEYS).agg(
        F.collect_list("digest").alias("counted")
    )


def _list_page_digests(group: pa.Table, codec: PageCodec) -> pa.Table:
    return _build_table_with_keys(
        group,
        _GROUP_KEYS,
        digest=_compute_digests(codec.unpack(group["blocks"]).unique()),
    )


def _prefilter_substrings(
    group: pa.Table, facts: pa.Table, policy: BoilerplatePolicy, codec: PageCodec
) -> pa.Table:
    """Return each substring's truncated hash and count, capped at 2. Skip single-group hosts."""
    if group["groups"][0].as_py() == 1:
        empty = np.zeros(0, np.uint64)
        return _build_table_with_keys(
            group, _GROUP_KEYS, **pack_bucket_counts(empty, empty, empty, buckets=1)
        )
    stream = _TokenStream(group, policy, codec)
    num_buckets = group["buckets"][0].as_py()
    is_counted = stream.counted(facts)[stream.token_pages[stream.starts]]
    counts = np.bincount(stream.places[is_counted], minlength=len(stream.hashes)).clip(
        max=2
    )
    hash_bits = group["host_bytes"][0].as_py().bit_length() + _SPARE_BITS
    packed_counts = pack_bucket_counts(
        stream.hashes, counts, np.arange(len(counts)), num_buckets, hash_bits
    )
    return _build_table_with_keys(group, _GROUP_KEYS, **packed_counts)


def _count_candidate_substrings(
    group: pa.Table, facts: pa.Table, policy: BoilerplatePolicy, codec: PageCodec
) -> pa.Table:
    """Count a group's deduplicated pages for each substring that may repeat across the host."""
    stream = _TokenStream(group, policy, codec)
    num_buckets = group["buckets"][0].as_py()
    is_counted = stream.counted(facts)[stream.token_pages]
    page_counts = np.zeros(len(stream.tokens), np.int32)
    page_counts[is_counted] = count_pages_per_substring(
        stream.tokens[is_counted], stream.token_pages[is_counted], policy.min_tokens
    )
    counts = np.zeros(len(stream.hashes), np.int32)
    np.maximum.at(counts, stream.places, page_counts[stream.starts])
    is_candidate = counts > 1
    is_candidate[unpack_repeated_positions(facts)] = True
    packed_counts = pack_bucket_counts(
        stream.hashes, counts, np.flatnonzero(is_candidate), num_buckets
    )
    return _build_table_with_keys(group, _GROUP_KEYS, **packed_counts)


def _aggregate_slot_stats(
    group: pa.Table, facts: pa.Table, policy: BoilerplatePolicy, codec: PageCodec
) -> pa.Table:
    """Compute partial per-slot sums over a group's deduplicated pages."""
    stream = _TokenStream(group, policy, codec)
    is_counted = stream.counted(facts)[stream.page_of]
    is_covered = stream.covered_by(stream.sharing(facts) > 1)
    is_original = stream.on_original(is_covered)
    slots, slot_ids = np.unique(stream.slots, return_inverse=True)
    slot_page_keys = np.where(
        is_covered, slot_ids * len(stream.pages) + stream.page_of, -1
    )
    is_first = np.zeros(len(slot_ids), bool)
    is_first[np.unique(slot_page_keys, return_index=True)[1]] = True
    block_stats = {
        "blocks": 1,
        "covered": is_covered,
        "covered_pages": is_covered & is_first,
        "own_words": stream.lengths * ~(is_covered | stream.is_furniture),
        "original": is_original,
        "original_covered": is_original & is_covered,
    }
    sums = {
        name: np.bincount(slot_ids, values * is_counted).astype(np.int64)
        for name, values in block_stats.items()
    }
    return _build_table_with_keys(group, ["host", "groups"], slot=slots, **sums)


def _detect_templates(
    slot_stats_df: DataFrame, digests_df: DataFrame, policy: BoilerplatePolicy
) -> DataFrame:
    """Return each host's distinct ``pages`` count and ``template`` slots, with one row per group."""
    totals_df = slot_stats_df.groupBy("host", "groups", "slot").agg(
        *(F.sum(c).alias(c) for c in _SLOT_SUM_COLUMNS)
    )
    is_template = (F.try_divide("covered", "blocks") >= policy.template_share) & (
        F.col("covered_pages") >= policy.min_pages
    )
    repeats_on_originals = (
        F.try_divide("original_covered", "original") >= policy.template_share
    )
    hosts_df = totals_df.groupBy("host", "groups").agg(
        F.collect_list(F.when(is_template, F.col("slot"))).alias("template"),
        F.collect_list(F.when(is_template & repeats_on_originals, F.col("slot"))).alias(
            "confirmed"
        ),
        F.max(F.struct("own_words", "slot", is_template.alias("is_template"))).alias(
            "article"
        ),
    )
    page_counts_df = digests_df.groupBy("host").agg(
        F.sum(F.size("counted")).alias("pages")
    )
    has_few_words = F.col("article.own_words") < policy.min_tokens * F.col("pages")
    is_copied = has_few_words | F.col("article.is_template")
    return hosts_df.join(page_counts_df, "host").select(
        "host",
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"),
        "pages",
        F.when(is_copied, F.col("confirmed"))
        .otherwise(F.col("template"))
        .alias("template"),
        is_copied.alias("is_copied"),
    )


def _extract_group(
    group: pa.Table, facts: pa.Table, policy: BoilerplatePolicy, codec: PageCodec
) -> pa.Table:
    stream = _TokenStream(group, policy, codec)
    is_template = _flag_template_blocks(stream, facts, policy)
    offsets = lengths_to_offsets(stream.blocks_per_page)[1:-1]
    template_masks = np.split(is_template, offsets)
    content_masks = np.split(~(is_template | stream.is_furniture), offsets)
    texts = [
        _extract_article(page, mask) for page, mask in zip(stream.pages, content_masks)
    ]
    result = pa.table(
        {
            "text": texts,
            "n_chars": [len(text) for text in texts],
            "n_blocks": [len(mask) for mask in template_masks],
            "n_repeated": [np.count_nonzero(mask) for mask in template_masks],
        }
    ).take(stream.copies.indices)
    return result.add_column(0, "url", group["url"]).add_column(
        0, "page_id", group["page_id"]
    )


def _flag_template_blocks(
    stream: _TokenStream, facts: pa.Table, policy: BoilerplatePolicy
) -> np.ndarray:
    """Flag the blocks that belong to the host's page template."""
    if not len(stream.slots):
        return np.zeros(0, bool)
    [host_stats] = facts.filter(facts["pages"].is_valid()).to_pylist()
    page_counts = stream.sharing(facts)
    page_threshold = max(policy.min_pages, policy.template_share * host_stats["pages"])
    is_covered = stream.covered_by(page_counts > 1)
    on_most_pages = stream.covered_by(page_counts >= page_threshold)
    in_template = is_covered & np.isin(stream.slots, host_stats["template"])
    if not host_stats["is_copied"]:
        return on_most_pages | in_template
    # A copied article may itself appear on most pages, so page frequency is not a usable signal.
    non_article_template = in_template & ~(stream.in_article_slot | stream.is_heading)
    return np.where(
        stream.on_original(is_covered),
        on_most_pages | in_template,
        non_article_template,
    )


def _compute_digests(serialized_pages: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, serialized_pages.to_pylist()), np.uint64
    ).view(np.int64)


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _build_table_with_keys(
    source: pa.Table, keys: Sequence[str], /, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build a table from ``columns``, prepending the ``keys``, which are constant in ``source``."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {**{key: pa.repeat(source[key][0], num_rows) for key in keys}, **columns}
    )


def _flag_boilerplate_elements(page: Page) -> np.ndarray:
    """Flag the blocks in menus, ads and similar elements, unless the element wraps the article."""
    offsets = lengths_to_offsets([len(text) for text in page.texts])
    content_starts = [*page.titles[:1], *(span.start for span in page.mains[:1])]
    mask = np.zeros(len(page.texts), bool)
    for span in page.furniture:
        has_most_text = 2 * (offsets[span.stop] - offsets[span.start]) > offsets[-1]
        if not (has_most_text and any(start in span for start in content_starts)):
            mask[span.start : span.stop] = True
    return mask | _flag_link_lists(page) | _flag_comment_sections(page)


def _flag_link_lists(page: Page) -> np.ndarray:
    """Flag consecutive link blocks. An isolated link may belong to the article."""
    is_link = np.array([False, *page.is_link, False])
    is_link[1:][page.titles] = False
    return is_link[1:-1] & (is_link[:-2] | is_link[2:])


def _flag_comment_sections(page: Page) -> np.ndarray:
    """Flag all blocks from a comments heading to the end of its container."""
    mask = np.zeros(len(page.texts), bool)
    for block in page.subheadings:
        if not mask[block] and _COMMENTS_HEADING_PATTERN.fullmatch(page.texts[block]):
            ends = (span.stop for span in page.containers if block in span)
            mask[block : min(ends)] = True
    return mask


def _extract_article(page: Page, is_content: np.ndarray) -> str:
    """Join the content blocks of the article element, or else of the region with the most prose."""
    offsets = lengths_to_offsets(
        is_content * np.array([len(text) for text in page.texts], np.int64)
    )
    titles = [block for block in page.titles if is_content[block]]
    title_counts = lengths_to_offsets(
        np.bincount(np.array(titles, int), minlength=len(page.texts))
    )

    def score_element(span: range) -> tuple[bool, float]:
        has_title = title_counts[span.stop] > title_counts[span.start]
        return has_title, (offsets[span.stop] - offsets[span.start]) / max(
            offsets[-1], 1
        )

    def select_best_element(elements: Sequence[range]) -> range | None:
        """Return the best element with a title or most of the text, to skip teasers and comments."""
        candidates = [span for span in elements if score_element(span) > (False, 0.5)]
        return max(candidates, key=score_element, default=None)

    article_span = select_best_element(page.articles)
    scope = article_span or select_best_element(page.mains) or range(len(page.texts))
    blocks = [block for block in scope if is_content[block]]
    article_blocks = (
        blocks if article_span else _select_densest_blocks(page, blocks, titles)
    )
    return "\n".join(page.texts[block] for block in article_blocks)


def _select_densest_blocks(
    page: Page, blocks: list[int], titles: list[int]
) -> list[int]:
    """Select the blocks in the top-scoring sibling group's container, plus the preceding title."""
    siblings: dict[tuple[int, int], list[int]] = {}
    for block in blocks:
        siblings.setdefault((page.parents[block], page.slots[block]), []).append(block)
    near_title = {
        title + offset for title in titles for offset in range(1, _TITLE_REACH + 1)
    }

    def score_group(group: list[int]) -> int:
        prose_chars = sum(
            len(page.texts[block]) for block in group if not page.is_link[block]
        )
        return prose_chars * (_TITLE_BONUS if group[0] in near_title else 1)

    if not blocks:
        return []
    body_slot = page.slots[max(siblings.values(), key=score_group)[0]]
    body = [block for block in blocks if page.slots[block] == body_slot]
    root = min(
        (span for span in page.containers if body[0] in span and body[-1] in span),
        key=len,
    )
    title = [block for block in titles if block < root.stop][-1:]
    return sorted({*title, *(block for block in blocks if block in root)})
