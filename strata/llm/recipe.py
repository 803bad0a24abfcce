"""Production settings for data mixing and sequence packing, shared by the queries and pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.llm.corpus import word_count
from strata.llm.mixing import MixPlan, cyclic_weights, plan_mix
from strata.llm.packing import pack_documents, estimate_training_costs
from strata.llm.tokens import read_tokenizer, token_count

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

EOS_TOKEN_ID = 2
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


def add_document_size(docs: DataFrame) -> DataFrame:
    """Add a ``size`` column with each document's word count."""
    return docs.withColumn("size", word_count())


def plan_training_mix(sized_docs: DataFrame) -> MixPlan:
    return plan_mix(sized_docs, cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, counting one EOS token per document."""
    token_counts = docs.select(
        "doc_id", (token_count(read_tokenizer()) + 1).alias("n_tokens")
    )
    return pack_documents(token_counts, estimate_training_costs(SEQUENCE_LENGTHS))
