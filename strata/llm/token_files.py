"""Read and write a corpus as a single stream of token ids in grammar-compressed shards.

``<path>/shards`` holds Parquet files in ascending ``doc_id`` order, with one row per shard: its
documents and the little-endian arrays of its :class:`~strata.llm.grammar.Grammar`.
``<path>/index`` stores each file's start offset in the stream. It is written last, so a missing
index indicates an incomplete write.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrays import lengths_to_offsets
from strata.llm.grammar import Grammar, compress
from strata.llm.tasks import LARGE_ROW_OPTIONS, Batches, map_batches, slice_batches
from strata.llm.tokens import SLICE_BYTES, encoder_for
from strata.operators.joins import broadcast_if_small

_SHARD_SCHEMA = """file int, start_in_file long, n_tokens long, doc_ids array<long>,
    doc_tokens array<long>, symbol_bytes long, terminals binary, rules binary, lengths binary,
    sequence binary"""
_INDEX_SCHEMA = "file int, file_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    shard_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new directory.

    Each shard covers about ``shard_bytes`` of text. Documents are never split, so a long document
    produces a larger shard. Null and empty texts encode to just ``end_id``. Null document ids sort
    last, ties are broken by text hash, and duplicate rows are preserved. Other columns are ignored.
    Empty input produces a directory with no shards.
    """
    spark = docs.sparkSession
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("file", F.spark_partition_id())
    )
    encode = partial(
        _encode_shards, tokenizer=tokenizer, end_id=end_id, shard_bytes=shard_bytes
    )
    shards = map_batches(sorted_docs, encode, _SHARD_SCHEMA)
    shards.write.options(**LARGE_ROW_OPTIONS).parquet(f"{path}/shards")

    written_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    tokens_per_file = written_shards.groupBy("file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    tokens_per_file.select("file", file_start.alias("file_start")).write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` for each document.

    Token ids are little-endian unsigned 32-bit integers and include the EOS token.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_shards_with_offsets(spark, path), _documents, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the token ``ids`` in ``[start, stop)``, one row per shard with its ``start`` offset.

    Only files that overlap the range are read, and only symbols that overlap it are expanded.
    """
    file = F.col("file")
    file_start = F.col("file_start")
    file_bounds = [
        F.max(F.when(file_start <= position, file)) for position in (start, stop - 1)
    ]
    first_file, last_file = _read_index(spark, path).agg(*file_bounds).first()
    candidate_shards = _read_shards_with_offsets(spark, path).filter(
        file.between(first_file, last_file)
    )
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)

    def decode(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            overlap_start = max(start, shard["start"])
            ids = _deserialize_grammar(shard).decode(
                overlap_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [overlap_start], "ids": [_to_little_endian_bytes(ids)]}
            )

    return map_batches(
        candidate_shards.filter(overlaps), decode, "start long, ids binary"
    )


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    index = _read_index(spark, path)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    indexed_shards = shards.join(broadcast_if_small(index, index.count()), "file")
    return indexed_shards.withColumn(
        "start", F.col("file_start") + F.col("start_in_file")
    )


def _encode_shards(
    batches: Batches, tokenizer: str, end_id: int, shard_bytes: int
) -> Batches:
    tokens_written = 0
    for docs in slice_batches(batches, "text", shard_bytes):
        ids, offsets = encoder_for(tokenizer).encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        grammar = compress(ids)
        yield pa.record_batch(
            {
                "file": docs["file"][:1],
                "start_in_file": [tokens_written],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "doc_tokens": [np.diff(offsets) + 1],
                "symbol_bytes": [grammar.sequence.itemsize],
                "terminals": [_to_little_endian_bytes(grammar.terminals)],
                "rules": [_to_little_endian_bytes(grammar.rules)],
                "lengths": [_to_little_endian_bytes(grammar.lengths)],
                "sequence": [_to_little_endian_bytes(grammar.sequence)],
            }
        )
        tokens_written += len(ids)


def _documents(batches: Batches) -> Batches:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        ids, offsets = _deserialize_grammar(shard).decode(), lengths_to_offsets(
            shard["doc_tokens"]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": shard["doc_tokens"],
                "ids": [
                    _to_little_endian_bytes(part)
                    for part in np.split(ids, offsets[1:-1])
                ],
            }
        )


def _to_little_endian_bytes(values: np.ndarray) -> bytes:
    return values.astype(values.dtype.newbyteorder("<"), copy=False).tobytes()


def _deserialize_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        terminals=np.frombuffer(shard["terminals"], "<u4"),
        rules=np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        lengths=np.frombuffer(shard["lengths"], "<u4"),
        sequence=np.frombuffer(shard["sequence"], symbol_dtype),
    )
