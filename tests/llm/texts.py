"""Helpers for generating synthetic text and reading sample tables as lists of dicts."""

from random import Random

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"
DOCS_WITH_METADATA_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars long"


def generate_words(num_words, seed):
    rng = Random(seed)
    letters = "aeioubdklmnrsté"
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_prose(num_words, seed):
    """Generate a single line of ``num_words`` random words in ten-word sentences."""
    punctuated_words = [
        word + "." * (i % 10 == 9)
        for i, word in enumerate(generate_words(num_words, seed))
    ]
    return " ".join(punctuated_words).removesuffix(".") + "."


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def with_clashing_columns(df, *column_names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *[f"'clash' AS `{name}`" for name in column_names])
