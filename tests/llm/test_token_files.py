"""Round-trip tests for tokenization, grammar compression and token files."""

from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import queries, tokens
from strata.llm.grammar import compress
from strata.llm.token_files import read_token_files, read_token_range, write_token_files
from tests.helpers import to_multiset
from tests.llm.texts import (
    DOCS_SCHEMA,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
)

END = 2
TEXT_FRAGMENTS = [
    *" \n\t  　\x85\x1c\x00aé日😀1.<",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer()


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_per_word_encoding_matches_full_text_encoding(definition, ids_of):
    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        assert encode_texts(tokens.encoder_for(definition), texts) == list(
            map(ids_of, texts)
        )

    assert_ids_match()


def test_word_cache_eviction_preserves_token_ids(definition, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    encoder = tokens.Encoder(definition)
    for seed in (1, 2, 1):
        assert encode_texts(encoder, [generate_prose(300, seed)]) == [
            ids_of(generate_prose(300, seed))
        ]


def test_normalizing_tokenizer_encodes_full_texts():
    definition = tokens.read_tokenizer("word_bpe_49k.json")
    text = "Some  WORDS,\nhere"
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert encode_texts(tokens.Encoder(definition), [text, None]) == [expected, []]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3)),
    st.integers(1, 30),
    st.integers(0, 200),
    st.integers(0, 200),
)
def test_grammar_decodes_arbitrary_ranges(pattern, repeats, start, length):
    ids = np.array(pattern * repeats, np.uint32) * 30_000
    grammar = compress(ids)
    assert grammar.decode().tolist() == ids.tolist()
    assert (
        grammar.decode(start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


@pytest.mark.parametrize(("distinct", "repeats"), [(1, 4096), (100, 50), (70_000, 6)])
def test_repeated_sequences_compress_to_nested_rules(distinct, repeats):
    ids = np.tile(np.random.default_rng(0).permutation(distinct), repeats)
    grammar = compress(ids)
    assert len(grammar.sequence) < len(ids) / 20 and grammar.lengths.max() > 20
    assert np.array_equal(grammar.decode(), ids)


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, frame, target, definition, ids_of, fixed_partitions
):
    docs = [
        (-(2**63), None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, generate_prose(50_000, 0)),
    ]
    docs += [*((n, generate_prose(n, n)) for n in range(3, 60)), (None, "last")]
    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, *reversed(docs)), "file", "start", "ids"
    )
    write_token_files(docs_df, target, definition, END, shard_bytes=500)

    all_ids, expected = [], []
    for doc_id, text in docs:
        ids = [*ids_of(text), END]
        expected.append(
            (doc_id, len(all_ids), len(ids), np.array(ids, "<u4").tobytes())
        )
        all_ids += ids
    assert to_multiset(read_token_files(spark, target)) == to_multiset(expected)
    assert len(list(Path(target).glob("shards/*.parquet"))) > 1
    for start, stop in [(1000, 1010), (len(all_ids) - 3000, len(all_ids) + 5)]:
        chunks = sorted(read_token_range(spark, target, start, stop).collect())
        assert (
            b"".join(ids for _, ids in chunks)
            == np.array(all_ids[start:stop], "<u4").tobytes()
        )


def test_empty_corpus_produces_no_tokens(spark, frame, target, definition):
    write_token_files(frame(DOCS_SCHEMA), target, definition, END)
    assert read_token_files(spark, target).collect() == []


def test_token_files_query_returns_offsets_and_checksums(spark, sample_feeds, ids_of):
    offset, expected = 0, []
    for row in sorted(
        read_parquet_rows(sample_feeds, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*ids_of(row["text"]), END], "<u4")
        expected.append((row["doc_id"], offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert to_multiset(queries.token_files(spark, sample_feeds)) == to_multiset(
        expected
    )
