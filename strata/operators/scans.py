"""Skew-resistant window functions over the ordered rows of each key.

A plain window sorts all rows of a key in a single task. This module detects hot keys from a bounded
sample and range-partitions each into slices by the ordering columns. The window runs per slice, and
state is carried between slices through one summary row per slice. Sampling only determines the cut
points; results are exact. Without hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from strata.functions.rows import map_lookup, columns_except
from strata.operators.cut_points import SAMPLE_SEED, CutPoints
from strata.operators.joins import broadcast_if_small, null_safe_join
from strata.operators.winners import get_max_row_per_key
from strata.session import get_min_hot_key_rows, get_shuffle_partitions

_SLICE = "_slice"
_KEY_HASH = "_key_hash"
_CARRY_IN = "_carried"

# A key is hot once it has half the average rows per task; it is then split into four or more slices.
_SLICES_AT_THRESHOLD = 4
_SAMPLES_PER_SLICE = 16
# Cut points are embedded in the query plan, so cap the shuffle task count used to size slices.
_MAX_TASKS = 4096


@dataclass(frozen=True)
class KeyedScan:
    """Scans each key's rows in ascending ``order``, which should be unique within the key.

    Every scan adds one column. It may also leave a helper column that lets the next scan run
    without another shuffle, so select the required columns at the end.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: CutPoints | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> KeyedScan:
        """Build a scan for the hot keys in ``df``, ideally the raw input of the data to scan.

        There are at most about eight cut points per shuffle task, regardless of data size.
        """
        spark = df.sparkSession
        total_rows = df.count() if row_count is None else row_count
        num_tasks = min(get_shuffle_partitions(spark), _MAX_TASKS)
        hot_key_threshold = max(
            get_min_hot_key_rows(spark), total_rows / (2 * num_tasks)
        )
        if total_rows <= hot_key_threshold:
            return cls(keys, order)

        rows_per_slice = max(1.0, hot_key_threshold / _SLICES_AT_THRESHOLD)
        samples_per_slice = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
        key_window = Window.partitionBy(_KEY_HASH)
        cuts = CutPoints.collect(
            df.select(F.xxhash64(*keys).alias(_KEY_HASH), *order)
            .sample(samples_per_slice / rows_per_slice, SAMPLE_SEED)
            .withColumn("_sampled", F.count("*").over(key_window))
            .withColumn("_place", F.row_number().over(key_window.orderBy(*order)))
            .filter(F.col("_sampled") >= samples_per_slice * _SLICES_AT_THRESHOLD)
            .filter(F.col("_place") % samples_per_slice == 0)
            .select(_KEY_HASH, *order)
        )
        return cls(keys, order, cuts if cuts.points else None)

    def group_ties(self, df: DataFrame) -> GroupedData:
        """Group rows by key and ordering columns, sharing a shuffle with subsequent scans.

        If a single group is itself hot, the grouping uses a separate shuffle, because map-side
        partial aggregation only applies in that case.
        """
        if self._has_hot_ties:
            return df.groupBy(*self.keys, *self.order)
        partitioned = self._sliced(df).repartition(*self._slice_keys)
        return partitioned.groupBy(*self._slice_keys, *self.order)

    def break_ties(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Deduplicate by key and order, keeping the max row. Shuffles like :meth:`group_ties`."""
        if self._has_hot_ties:
            return get_max_row_per_key(df, [*self.keys, *self.order], order_by)
        sort_cols = [*self.order, *order_by]
        window = Window.partitionBy(*self._slice_keys).orderBy(
            *sort_cols, *columns_except(df, *self.keys, *sort_cols)
        )
        order_key = F.struct(*self.order)
        is_superseded = F.lead(order_key).over(window).eqNullSafe(order_key)
        flagged = self._sliced(df).withColumn("_beaten", is_superseded)
        return flagged.filter(~F.col("_beaten")).drop("_beaten")

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's value (``lag``), or null for a key's first row."""
        return self._neighbour(df, name, value, F.lag, F.max_by)

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's value (``lead``), or null for a key's last row."""
        return self._neighbour(df, name, value, F.lead, F.min_by)

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum of the values up to and including each row."""
        return self._running(
            df, name, value, F.sum, lambda a, b: F.coalesce(a + b, a, b)
        )

    def running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null value up to and including each row."""
        return self._running(df, name, value, F.max, F.greatest)

    def running_min(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the minimum non-null value up to and including each row."""
        return self._running(df, name, value, F.min, F.least)

    def trailing(
        self, df: DataFrame, name: str, value: Column, count: int
    ) -> DataFrame:
        """Add an array of up to ``count`` prior values, oldest first. Values must not be null."""

        def collect_preceding(values: Column, window: WindowSpec) -> Column:
            return F.collect_list(values).over(window.rowsBetween(-count, -1))

        def take_last(values: Column) -> Column:
            return F.slice(
                values, F.greatest(F.size(values) - count + 1, F.lit(1)), count
            )

        def compute_carry(hot_rows: DataFrame) -> DataFrame:
            newest_first = Window.partitionBy(*self._slice_keys).orderBy(
                *map(F.desc, self.order)
            )
            ordered = F.sort_array(
                F.collect_list(F.struct(*self.order, value.alias("_value")))
            )
            return (
                hot_rows.withColumn("_from_end", F.row_number().over(newest_first))
                .filter(F.col("_from_end") <= count)
                .groupBy(*self._slice_keys)
                .agg(ordered["_value"].alias(_CARRY_IN))
                .withColumn(
                    _CARRY_IN,
                    take_last(
                        F.flatten(collect_preceding(F.col(_CARRY_IN), self._slices))
                    ),
                )
            )

        return self._scan(
            df,
            name,
            within=lambda window: collect_preceding(value, window),
            carry=compute_carry,
            combine=lambda local, carry_in: take_last(
                F.coalesce(F.concat(carry_in, local), local)
            ),
        )

    def _neighbour(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        # Wrap in a struct to distinguish a null value from a missing neighbour in this slice.
        wrapped = F.struct(value.alias("value"))

        def compute_carry(hot_rows: DataFrame) -> DataFrame:
            return (
                hot_rows.groupBy(*self._slice_keys)
                .agg(boundary_agg(wrapped, F.struct(*self.order)).alias(_CARRY_IN))
                .withColumn(_CARRY_IN, offset_fn(_CARRY_IN).over(self._slices))
            )

        return self._scan(
            df,
            name,
            within=lambda window: offset_fn(wrapped if self.cuts else value).over(
                window
            ),
            carry=compute_carry,
            combine=lambda local, carry_in: F.coalesce(local, carry_in)["value"],
        )

    def _running(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable,
        combine: Callable,
    ) -> DataFrame:
        def accumulate(values: Column, window: WindowSpec) -> Column:
            return aggregate(values).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        def compute_carry(hot_rows: DataFrame) -> DataFrame:
            # Forward-fill each slice's running aggregate through the next slice that has values.
            last_slice = map_lookup(self._last_slices, self._key_hash)
            fill_until = F.coalesce(F.lead(_SLICE).over(self._slices), last_slice)
            return (
                hot_rows.filter(value.isNotNull())
                .groupBy(*self._slice_keys)
                .agg(aggregate(value).alias(_CARRY_IN))
                .withColumns(
                    {
                        _CARRY_IN: accumulate(F.col(_CARRY_IN), self._slices),
                        "_until": fill_until,
                    }
                )
                .filter(F.col(_SLICE) < F.col("_until"))
                .withColumn(_SLICE, F.explode(F.sequence(F.col(_SLICE) + 1, "_until")))
                .drop("_until")
            )

        return self._scan(
            df, name, lambda window: accumulate(value, window), compute_carry, combine
        )

    def _scan(
        self,
        df: DataFrame,
        name: str,
        within: Callable[[WindowSpec], Column],
        carry: Callable[[DataFrame], DataFrame],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Evaluate ``within`` per slice and ``combine`` it with the ``carry`` from other slices."""
        df = self._sliced(df)
        window = Window.partitionBy(*self._slice_keys).orderBy(*self.order)
        scanned = df.withColumn(name, within(window))
        if not self.cuts:
            return scanned

        carry_df = carry(df.filter(self._key_hash.isin(*self._last_slices)))
        # There is one row per slice of a hot key: at most two per cut point.
        carry_df = broadcast_if_small(carry_df, 2 * len(self.cuts.points))
        return (
            null_safe_join(scanned, carry_df, self._slice_keys, "left")
            .withColumn(name, combine(F.col(name), F.col(_CARRY_IN)))
            .drop(_CARRY_IN)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        if not self.cuts or _SLICE in df.columns:
            return df
        return self.cuts.with_range(
            df, _SLICE, [self._key_hash, *map(F.col, self.order)]
        )

    @property
    def _has_hot_ties(self) -> bool:
        return self.cuts is not None and self.cuts.has_repeats

    @property
    def _key_hash(self) -> Column:
        return F.xxhash64(*self.keys)

    @property
    def _last_slices(self) -> dict[int, int]:
        """Mapping from each hot key's hash to the index of its last slice."""
        return {
            point[_KEY_HASH]: index for index, point in enumerate(self.cuts.points, 1)
        }

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE] if self.cuts else list(self.keys)

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
