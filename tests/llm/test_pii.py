"""Tests for the PII regex patterns and tagger. All addresses and numbers are fictitious."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import crf, queries
from strata.llm.bilstm import BiLSTM
from strata.llm.pii import find_personal_data, mask_personal_data
from strata.llm.pii_examples import build_labelled_examples
from strata.llm.pii_patterns import PII_KINDS, find_pattern_spans
from strata.llm.tagger import train_tagger
from tests.helpers import to_multiset
from tests.llm.texts import (
    DOCS_SCHEMA,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
)

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    *"a.@+- (é1",
    "255",
    "256",
    "1.2.",
    "a@b.c",
    "+1 555 0100",
    CARD_NUMBER,
]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = re.findall("[0-9]", value)
        luhn_digits = "".join(
            str(int(digit) << n % 2) for n, digit in enumerate(reversed(digits))
        )
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind in PII_KINDS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_path_scores(emissions, transitions):
    """Return the score of every possible tag sequence, computed by brute force."""
    padded = np.pad(emissions, ((0, 0), (1, 0)))

    def score_path(tags):
        transition_score = sum(transitions[pair] for pair in pairwise((0, *tags, 0)))
        return transition_score + padded[range(len(tags)), tags].sum()

    return {
        tags: score_path(tags)
        for tags in product(range(len(transitions)), repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def tagger():
    return train_tagger(
        build_labelled_examples([generate_prose(25, seed) for seed in range(200)])
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLSTM(
        *(weight.astype(float) for weight in BiLSTM.random(5, 2, 3, 2, rng))
    )
    transitions = rng.normal(size=(3, 3))
    chars = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss():
        emissions = network.scores(chars, network.blank_state(2))
        total = 0
        for seq_emissions, true_tags in zip(emissions.transpose(2, 0, 1), tags.T):
            for path_scores in (
                compute_path_scores(seq_emissions, transitions),
                compute_path_scores(seq_emissions, 0 * transitions),
            ):
                total += (
                    np.logaddexp.reduce(list(path_scores.values()))
                    - path_scores[tuple(true_tags)]
                )
        return total

    trace = []
    emissions = network.scores(chars, network.blank_state(2), trace)
    emission_grads, transition_grads = crf.gradients(emissions, tags, transitions)
    grads = [*network.gradients(chars, trace, emission_grads), transition_grads]
    for weight, grad in zip([*network, transitions], grads):
        perturbation = rng.normal(0, 1e-7, weight.shape)
        base_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3
        )


def test_viterbi_finds_best_path_and_pruning_preserves_spans():
    rng = np.random.default_rng(1)
    for _ in range(30):
        transitions, lengths = rng.normal(size=(3, 3)), np.array([2, 5, 1])
        emissions = [rng.normal(-3, 3, (length, 2)) for length in lengths]
        best_paths = [
            max(
                path_scores := compute_path_scores(seq, transitions),
                key=path_scores.get,
            )
            for seq in emissions
        ]
        assert tuple(
            crf.viterbi_decode(np.concatenate(emissions), lengths, transitions)
        ) == sum(best_paths, ())
        gains = (emissions[1] + crf.max_transition_gain(transitions)).max(axis=1)
        assert not np.any(best_paths[1] * ~crf.find_span_candidates(gains))


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    examples = build_labelled_examples(
        [generate_prose(25, -seed) for seed in range(1, 50)], count=1000, seed=9
    )
    predictions = tagger.spans([example.text for example in examples])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert true_positives >= 0.93 * sum(map(len, predictions))
    assert true_positives >= 0.93 * sum(len(example.spans) for example in examples)


def test_spans_are_not_split_at_window_boundaries(tagger):
    phone = "(202) 555-0143"
    filler = generate_prose(200, 1)
    texts = [f"{filler[:start]} {phone} {filler}" for start in range(330, 430)]
    assert tagger.spans(texts) == [
        [("phone", start + 1, start + 15)] for start in range(330, 430)
    ]


def test_tagger_masks_pii_missed_by_patterns_without_false_positives(frame, tagger):
    expected_by_text = {
        "call (202) 555-0143 today": "call [PHONE] today",
        "write to maria [at] example [dot] org soon": "write to [EMAIL] soon",
        f"both {CARD_NUMBER} {CARD_NUMBER} work": "both [CARD] [CARD] work",
        "😀 ann@example.org from 10.0.0.1.": "😀 [EMAIL] from [IP].",
        "mail root@10.0.0.1 now": "mail [EMAIL] now",
    }
    non_pii_texts = [
        "order 4111111111111112 of 2024-03-01 cost $1,299.00",
        "version 1.22.3",
        "",
        None,
    ]
    expected_by_text |= {text: text for text in non_pii_texts}
    result_df = mask_personal_data(
        frame(DOCS_SCHEMA, *enumerate(expected_by_text)), tagger
    )
    assert to_multiset(result_df) == to_multiset(
        list(enumerate(expected_by_text.values()))
    )


def test_handles_long_adversarial_and_duplicate_rows(frame, tagger):
    long_text = (
        f"{generate_prose(60_000, 1)} {'a' * 100_000} {'7' * 10_000} ann@example.org"
    )
    docs_df = frame(DOCS_SCHEMA, (None, long_text), (None, long_text), (1, None))
    input_df = with_clashing_columns(docs_df, "spans", "kind")
    results = find_personal_data(input_df, tagger).orderBy("doc_id").collect()
    email_span = ("email", len(long_text) - 15, len(long_text), True)
    assert [row.spans for row in results] == [[email_span], [email_span], []]
    assert find_personal_data(frame(DOCS_SCHEMA), tagger).collect() == []


def test_personal_data_query_includes_all_pattern_spans_and_ignores_prose(
    spark, sample_feeds
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(sample_feeds, "documents")
    }
    results = queries.personal_data(spark, sample_feeds).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for doc_id, *counts, digest, spans in results:
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in reference_spans) for kind in PII_KINDS
        ]
        assert digest == sha256(",".join(reference_spans).encode()).hexdigest()
        assert set(reference_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", texts[doc_id])
