"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and writes its result to Parquet before the
next one starts, so losing an executor recomputes at most part of one stage.

Every stage handles empty input, nulls in any column and duplicate rows, and drops input columns
that are not in the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import recipe
from strata.llm.corpus import DOCUMENT_COLUMNS, ensure_min_partitions
from strata.llm.pii import fit_tagger, mask_personal_data
from strata.llm.quality import assess_quality
from strata.llm.simhash import drop_near_duplicates
from strata.storage import StoragePath, ManagedDirectory
from strata.workspace import new_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop rejected documents, including null and empty ones."""
    accepted_docs = assess_quality(_documents(docs)).filter("kept")
    return _add_char_count(accepted_docs.withColumn("text", F.col("clean_text")))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return drop_near_duplicates(_documents(docs))


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return _add_char_count(mask_personal_data(_documents(docs), fit_tagger(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to approximate the target source mix."""
    sized_docs = recipe.add_document_size(docs.select(*DOCUMENT_COLUMNS))
    return (
        recipe.plan_training_mix(sized_docs).apply(sized_docs).select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. Null text yields only the end token."""
    return recipe.pack_training_sequences(_documents(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_details),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages, and return the packing.

    Each stage writes a folder below ``target``, by default a new shared one, and then names it in
    ``<stage>.finished``. A run with the same target goes on after those stages. The texts that were
    packed are the result of ``source_mix``.
    """
    output_root = StoragePath(spark, target or new_path(spark, "pipeline"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        marker = output_root / f"{name}.finished"
        if not marker.exists():
            stage_dir = ManagedDirectory(output_root, name)
            stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
            marker.create_text(stage_dir.name)
        docs = spark.read.parquet((output_root / marker.read_text()).path)
    return docs


def _documents(docs: DataFrame) -> DataFrame:
    return ensure_min_partitions(docs.select(*DOCUMENT_COLUMNS))


def _add_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
