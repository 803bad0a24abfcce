"""Compute range boundaries (cut points) over an ordered domain and assign rows to the ranges."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SAMPLE_SEED = 1

# Large enough to estimate every quantile within about one percent of its true rank.
_QUANTILE_SAMPLE_ROWS = 20_000

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CutPoints:
    """Range boundaries as JSON objects, sorted ascending field by field with nulls first."""

    points: Sequence[dict]
    schema: StructType

    @classmethod
    def collect(cls, df: DataFrame) -> CutPoints:
        """Collect every row to the driver as a cut point; the caller must limit the row count."""
        [cut_points] = cls._from_arrays(
            df.agg(F.sort_array(F.collect_list(F.struct("*"))))
        )
        return cut_points

    @classmethod
    def quantiles(
        cls,
        df: DataFrame,
        row_count: int,
        sort_orders: Sequence[Sequence[str]],
        num_ranges: int,
    ) -> list[CutPoints]:
        """Compute approximate quantile cut points for each sort order from one bounded sample."""
        sample = df.sample(
            min(1.0, _QUANTILE_SAMPLE_ROWS / max(row_count, 1)), SAMPLE_SEED
        )
        sorted_samples = sample.agg(
            *[
                F.sort_array(F.collect_list(F.struct(*columns))).alias(f"order_{index}")
                for index, columns in enumerate(sort_orders)
            ]
        )

        def select_quantiles(values: Column) -> Column:
            def get_quantile(index: Column) -> Column:
                return F.get(values, (index * F.size(values) / num_ranges).cast("int"))

            return F.array_compact(
                F.transform(F.sequence(F.lit(1), F.lit(num_ranges - 1)), get_quantile)
            )

        return cls._from_arrays(
            sorted_samples.select(
                *[select_quantiles(F.col(name)) for name in sorted_samples.columns]
            )
        )

    @property
    def has_repeats(self) -> bool:
        """Whether any cut point is duplicated, meaning a single value fills an entire range."""
        return any(point == next_point for point, next_point in pairwise(self.points))

    def as_array(self) -> Column:
        """Return the cut points as a constant array of structs."""
        return F.from_json(
            F.lit(json.dumps(self.points)),
            ArrayType(self.schema),
            _JSON_TIMESTAMP_OPTIONS,
        )

    def with_range(
        self, df: DataFrame, output_column: str, values: Sequence[Column]
    ) -> DataFrame:
        """Add each row's range index: the number of cut points less than its ``values``.

        The binary search is unrolled into one projection per step, so it stays in generated code
        and needs neither a join nor a shuffle.
        """
        boundaries = self.as_array()
        search_key = F.struct(
            *[value.alias(field) for value, field in zip(values, self.schema.names)]
        )
        if len(values) == 1 and all(self.points):
            # Scalars compare much faster than structs, but cannot handle a null cut point.
            boundaries = boundaries[self.schema.names[0]]
            search_key = values[0]
        ranked_df = df.withColumns(
            {"_cuts": boundaries, "_sought": search_key, "_below": F.lit(0)}
        )
        for bit in reversed(range(len(self.points).bit_length())):
            step = 1 << bit
            step_sql = f"if(get(_cuts, _below | {step - 1}) < _sought, _below | {step}, _below)"
            ranked_df = ranked_df.withColumn("_below", F.expr(step_sql))
        # Use explode as an optimization barrier. Otherwise a join or filter on the result would
        # make the optimizer inline the steps into one expression that triples in size per step.
        return ranked_df.select(
            *df.columns, F.explode(F.array("_below")).alias(output_column)
        )

    @classmethod
    def _from_arrays(cls, df: DataFrame) -> list[CutPoints]:
        renamed_df = df.toDF(*[f"cuts_{index}" for index in range(len(df.columns))])
        json_row = renamed_df.select(
            *[F.to_json(name, _JSON_TIMESTAMP_OPTIONS) for name in renamed_df.columns]
        ).first()
        return [
            cls(json.loads(points_json), field.dataType.elementType)
            for points_json, field in zip(json_row, renamed_df.schema)
        ]
