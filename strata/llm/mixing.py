"""Mix data sources to target weights using Pareto order sampling.

If a source's target is 1.4 times its size, every document is included once and the remaining 0.4 is
sampled. The sample is stratified by document length, which preserves the source's length
distribution and keeps the sampled word count close to the target. Each stratum has a fixed sample
size and inclusion probabilities proportional to length. The documents with the lowest Pareto rank
are selected, where the rank is the odds of a uniform random number divided by the odds of inclusion.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rows import holds, map_lookup, sum_or_zero
from strata.llm.tasks import map_groups
from strata.operators.joins import null_safe_join
from strata.session import get_max_broadcast_bytes
from strata.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_STRATA_PER_DOUBLING = 2
_STRATUM_KEYS = ["source", "_stratum"]
_QUOTA_SCHEMA = """source string, source_size long, target double, _stratum int, _documents long,
    _words long, _whole long, _quota long"""
_ADDED_COLUMNS = ("source_size", "target", "copies")
_PLAN_ROW_BYTES = 192


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Null and unlisted sources get the default."""
    weight = F.coalesce(map_lookup(weights, F.col("source")), F.lit(default))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_order = F.col("source").asc_nulls_last()

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = _add_row_number(
            sources_df.repartitionByRange(source_order), [], source_order
        )
        weight = F.get(
            F.lit(list(weights)), (F.col("_number") % len(weights)).cast("int")
        )
        return numbered_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with materialized document ``sizes`` and per-stratum sample cutoffs."""

    sizes: DataFrame
    strata: DataFrame
    seed: int

    def with_copies(self, df: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies`` to the rows the plan was built from.

        Existing columns with these names are replaced. Other columns, such as text, are preserved.
        """
        return self._counted(df.drop(*_ADDED_COLUMNS)).select("row.*", *_ADDED_COLUMNS)

    def apply(self, df: DataFrame) -> DataFrame:
        """Resample the rows the plan was built from, emitting each row ``copies`` times."""
        copy_array = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        return self._counted(df).select("row", F.explode(copy_array)).select("row.*")

    def _counted(self, df: DataFrame) -> DataFrame:
        """Compute ``copies`` for each ``row``, in one pass unless a cutoff splits duplicate rows."""
        nested_df = df.select("doc_id", "source", "size", F.struct("*").alias("row"))
        sort_key = F.col("_place")
        cutoff = F.col("_edge_place")
        tie_quota = F.col("_left_in_place")
        is_sampled = ~holds(F.col("_bucket") >= F.col("_edge_bucket")) | holds(
            sort_key < cutoff
        )
        flagged_df = _add_pareto_rank(nested_df, self.strata, self.seed).withColumn(
            "_drawn", is_sampled
        )
        if not self.strata.filter(tie_quota > 0).isEmpty():
            is_tied = holds((sort_key == cutoff) & (tie_quota > 0))
            ties_df = _add_row_number(
                flagged_df.filter(is_tied), _STRATUM_KEYS, sort_key
            )
            ties_df = ties_df.withColumn("_drawn", F.col("_number") < tie_quota).drop(
                "_number"
            )
            flagged_df = flagged_df.filter(~is_tied).unionByName(ties_df)
        return flagged_df.withColumn(
            "copies", F.col("_whole") + F.col("_drawn").cast("long")
        )


def plan_mix(
    df: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_epochs: float,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan for rows with a ``doc_id``, a ``source`` and a ``size`` in any unit.

    A budget of ``share`` times the total size is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times its source's size; the excess is redistributed to the other
    sources by weight, or left unallocated if all are capped.

    A null source is treated as its own source. Null sizes count as zero, and zero-size rows get
    only the full-epoch copies. Duplicate rows are counted and sampled individually. Sampling
    depends only on the seed and those three columns, so it is deterministic. Empty input produces
    an empty mix.
    """
    sizes_df = materialize(
        df.select("doc_id", "source", _size_or_zero().alias("size")), "sizes"
    )
    strata_df = sizes_df.groupBy("source", _stratum().alias("_stratum")).agg(
        F.count("*").alias("_documents"),
        F.sum("size").alias("_words"),
        F.sum(F.col("size").cast("decimal(19)") * F.col("size"))
        .cast("double")
        .alias("squares"),
    )
    strata_df = materialize(strata_df, "strata")
    sources_df = weight_fn(
        strata_df.groupBy("source").agg(F.sum("_words").alias("source_size"))
    )
    targets_df = _compute_targets(materialize(sources_df, "weights"), share, max_epochs)
    joined_df = null_safe_join(strata_df, targets_df, ["source"])
    quotas_df = _materialize_lookup(
        map_groups(joined_df, ["source"], _allocate_quotas, _QUOTA_SCHEMA)
    )
    cutoffs_df = _add_sample_cutoff(
        quotas_df, _add_pareto_rank(sizes_df, quotas_df, seed), "bucket", "_quota"
    )
    in_cutoff_bucket = (F.col("_bucket") == F.col("_edge_bucket")) & (
        F.col("_left_in_bucket") > 0
    )
    boundary_df = _add_pareto_rank(sizes_df, cutoffs_df, seed).filter(in_cutoff_bucket)
    return MixPlan(
        sizes_df,
        _add_sample_cutoff(cutoffs_df, boundary_df, "place", "_left_in_bucket"),
        seed,
    )


def random_number(seed: int) -> Column:
    """Return a deterministic, hash-based random number per row in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "source", _size_or_zero()), 12
    )
    return (bits + 0.5) / float(1 << 52)


def _size_or_zero() -> Column:
    return F.coalesce(F.col("size").cast("long"), F.lit(0))


def _stratum() -> Column:
    return F.coalesce(
        F.floor(F.log2(_size_or_zero()) * _STRATA_PER_DOUBLING).cast("int"), F.lit(-1)
    )


def _compute_targets(
    sources_df: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute target sizes by weight, iteratively redistributing the excess from capped sources."""
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    scale = 0.0
    cap = size * float(max_epochs)
    while True:
        is_capped = cap <= weight * scale
        total_size, capped_size, uncapped_weight = sources_df.agg(
            sum_or_zero(size),
            sum_or_zero(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources_df.select(
                "source", size, F.least(cap, weight * scale).alias("target")
            )
        scale = next_scale


def _allocate_quotas(source: pa.Table) -> pa.Table:
    """Allocate a source's per-stratum sample sizes, carrying rounding error to shorter documents."""
    source = source.sort_by([("_stratum", "descending")])
    strata = source.to_pylist()
    full_epochs, fraction = divmod(
        strata[0]["target"] / max(strata[0]["source_size"], 1), 1
    )
    word_budget, quotas = 0.0, []
    for stratum in strata:
        word_count = stratum["_words"]
        word_budget += fraction * word_count
        expected_size = stratum["squares"] / max(word_count, 1)
        quotas.append(
            min(stratum["_documents"], max(0, round(word_budget / expected_size)))
            if word_count
            else 0
        )
        word_budget -= min(word_count, quotas[-1] * expected_size)
    return (
        source.select(
            ["source", "source_size", "target", "_stratum", "_documents", "_words"]
        )
        .append_column("_whole", pa.array([int(full_epochs)] * len(strata)))
        .append_column("_quota", pa.array(quotas))
    )


def _add_pareto_rank(df: DataFrame, strata_df: DataFrame, seed: int) -> DataFrame:
    """Add each row's stratum, Pareto sort key (``_place``) and rank bucket (``_bucket``).

    Bucketing avoids sorting a whole stratum: rows are counted per bucket, and only the bucket
    containing the cutoff is sorted. For a stratum of n rows, the bucket counts and the cutoff
    bucket each have about sqrt(n) rows.
    """
    uniform = random_number(seed)
    num_buckets = F.ceil(F.sqrt("_documents"))
    inclusion_prob = F.least(
        _size_or_zero() / F.greatest("_words", F.lit(1)) * F.col("_quota"), F.lit(1.0)
    )
    rank = F.try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)
    return (
        null_safe_join(df.withColumn("_stratum", _stratum()), strata_df, _STRATUM_KEYS)
        .withColumn("_rank", F.coalesce(rank, F.lit(float("inf"))))
        .withColumn("_bucket", F.floor(num_buckets * (1 - 1 / (1 + F.col("_rank")))))
        .withColumn("_place", F.struct("_rank", "doc_id"))
    )


def _add_sample_cutoff(
    strata_df: DataFrame, ranked_df: DataFrame, granularity: str, quota_col: str
) -> DataFrame:
    """Add each stratum's first bucket or sort key that is not fully sampled, and its remaining quota.

    Both are null if every row is sampled. Rows are pre-aggregated before the shuffle, so any number
    of duplicates collapses to one row.
    """
    sort_key = F.col(f"_{granularity}")
    remaining_col = f"_left_in_{granularity}"
    counts_df = ranked_df.groupBy(*_STRATUM_KEYS, quota_col, sort_key).count()
    offset = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy(sort_key)
    ) - F.col("count")
    cutoffs_df = (
        counts_df.withColumn(remaining_col, F.col(quota_col) - offset)
        .filter(F.col(remaining_col).between(0, F.col("count") - 1))
        .select(*_STRATUM_KEYS, sort_key.alias(f"_edge_{granularity}"), remaining_col)
    )
    return _materialize_lookup(
        null_safe_join(strata_df, cutoffs_df, _STRATUM_KEYS, "left")
    )


def _add_row_number(
    df: DataFrame, group_keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add a zero-based row ``_number`` within each group, ordered by partition ID and ``sort_key``.

    Each partition is numbered independently and offset by the preceding partitions' row counts, so
    no single task has to process an entire group.
    """
    partitioned_df = materialize(
        df.withColumn("_part", F.spark_partition_id()), "numbered"
    )
    partition_keys = [*group_keys, "_part"]
    offset = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("_part")
    ) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, offset.alias("_earlier"))
    )
    row_number = (
        F.col("_earlier")
        + F.row_number().over(Window.partitionBy(*partition_keys).orderBy(sort_key))
        - 1
    )
    return null_safe_join(partitioned_df, offsets_df, partition_keys).select(
        *df.columns, row_number.alias("_number")
    )


def _materialize_lookup(strata_df: DataFrame) -> DataFrame:
    """Materialize the strata and add a broadcast hint if their measured size is within the limit."""
    lookup_df = materialize(strata_df, "mix")
    row_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + _PLAN_ROW_BYTES
    [total_bytes] = lookup_df.agg(sum_or_zero(row_bytes)).first()
    return (
        F.broadcast(lookup_df)
        if total_bytes <= get_max_broadcast_bytes(lookup_df.sparkSession)
        else lookup_df
    )
