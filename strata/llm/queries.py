"""Entry points that run each operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import recipe
from strata.llm.corpus import read_table
from strata.llm.licenses import scan_licenses
from strata.llm.main_text import extract_main_text
from strata.llm.neighbours import build_index, search_index
from strata.llm.pii import find_personal_data, fit_tagger
from strata.llm.pii_patterns import PII_KINDS
from strata.llm.quality import assess_quality
from strata.llm.simhash import find_near_duplicate_groups
from strata.llm.substrings import remove_repeated_passages
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.tokens import read_tokenizer
from strata.workspace import new_path


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line-level rules and return each document's quality metrics and pass/fail flag."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        "failed_lines.*",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document declares, with the notices as JSON."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("notices").cast("long").alias("n_notices"),
        F.to_json("notices").alias("notices"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    path = new_path(spark, "index")
    build_index(vectors, path)
    return search_index(vectors.filter(F.col("vec_id") % 100 == 0), path, k=10)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a hash of the regex matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and read back each document's offset and checksum."""
    path = new_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, read_tokenizer(), recipe.EOS_TOKEN_ID)
    tokenized = read_token_files(spark, path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences of several lengths."""
    return recipe.pack_training_sequences(read_table(spark, data_dir, "documents"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    mix = recipe.plan_training_mix(
        recipe.add_document_size(read_table(spark, data_dir, "documents"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    with_copies = mix.with_copies(mix.sizes)
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
