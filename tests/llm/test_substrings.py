"""Tests for substring deduplication, checked against a brute-force comparison of all windows."""

from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import queries
from strata.llm.queries_sql import SUBSTRING_DEDUP
from strata.llm.recompression import window_anchors
from strata.llm.substrings import remove_repeated_passages
from tests.helpers import assert_same_result, to_multiset
from tests.llm.texts import DOCS_SCHEMA, with_clashing_columns, generate_words

TOKEN_HASHES = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)


def deduplicate_brute_force(docs, window):
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0] or 0):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if (
                first_doc_ids.setdefault(
                    b" ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window))
        deduplicated_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (doc_id, len(words), len(removed_indices), deduplicated_text.decode())
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=70), min_size=3, max_size=3))
def test_anchor_depends_only_on_window_contents(parts):
    prefix, middle, suffix = parts
    window = [*middle, 0]
    expected_anchor = window_anchors(TOKEN_HASHES[window], len(window))[0]
    assert (
        window_anchors(TOKEN_HASHES[prefix + window + suffix], len(window))[len(prefix)]
        == expected_anchor
    )


def test_anchor_density_is_low_for_non_repetitive_text():
    assert len(np.unique(window_anchors(TOKEN_HASHES, 50))) < len(TOKEN_HASHES) / 12


@pytest.mark.parametrize(("vocabulary", "window"), [(2, 12), (4, 5)])
def test_matches_brute_force_on_random_text_with_small_vocabulary(
    frame, vocabulary, window
):
    rng = Random(window)
    letters = "abcd"[:vocabulary]
    texts = [" ".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(60)]
    docs = [(rng.randrange(-20, 30), text) for text in texts]
    result_df = remove_repeated_passages(frame(DOCS_SCHEMA, *docs), window)
    assert to_multiset(result_df) == to_multiset(deduplicate_brute_force(docs, window))


def test_removes_duplicate_passages_and_handles_edge_cases(frame, as_if_huge):
    passage = generate_words(50, "shared")
    long_passage = generate_words(60_000, "long")
    docs = [
        (n, " ".join(generate_words(n, n) + passage + generate_words(9, -n)))
        for n in range(10, 50)
    ]
    docs += [
        (None, " ".join(passage)),
        (1, None),
        (2, ""),
        (3, " ".join(long_passage)),
        (3, " ".join(long_passage)),
        (50, " ".join(passage[1:])),
        (51, "\n\t ".join(passage)),
        (52, " ".join(passage).upper()),
        (
            53,
            " ".join(
                long_passage[40_000:40_100] + ["changed"] + long_passage[40_101:40_150]
            ),
        ),
        (54, "la " * 50),
        (2**63 - 1, "la " * 3000),
    ]
    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, *docs), "key", "spans", "symbol", "n_words"
    )
    results = remove_repeated_passages(docs_df).collect()
    assert to_multiset(results) == to_multiset(deduplicate_brute_force(docs, 50))
    removed_counts = {row.doc_id: row.n_removed for row in results}
    assert [removed_counts[n] for n in (None, 3, 10, 11, 50, 51, 52, 53)] == [
        0,
        0,
        0,
        50,
        0,
        50,
        0,
        100,
    ]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_corpus_with_no_words(frame, docs):
    assert to_multiset(
        remove_repeated_passages(frame(DOCS_SCHEMA, *docs))
    ) == to_multiset(deduplicate_brute_force(docs, 50))


def test_substring_dedup_query_matches_reference_sql(spark, sample_feeds):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_feeds}/documents.parquet").create_view(
        "documents"
    )
    connection.register(
        "result", queries.substring_dedup(spark, sample_feeds).toArrow()
    )
    assert_same_result(connection, "FROM result", SUBSTRING_DEDUP)
