"""Order job for a source that corrects and cancels orders after sending them.

Each delivery is merged into silver, which holds one row per order. Gold is updated incrementally
from silver's changes: a changed order is retracted from its old total and added to its new one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rows import holds
from strata.jobs import orders
from strata.operators.change_log import VERSION
from strata.operators.merge import (
    MergeClause,
    delete_matched,
    insert_unmatched,
    update_matched,
)
from strata.sources.backlog import CatchUpPolicy
from strata.sources.deliveries import BATCH_NUM
from strata.sources.feeds import ORDER_FEED
from strata.sources.landing import stream_rows
from strata.streaming.sinks import merge_stream
from strata.tables.commits import NO_VERSION, WriteId
from strata.tables.keyed import KeyedTable
from strata.workspace import materialized

_SILVER_COLUMNS = """order_id bigint, order_time timestamp_ntz, customer_id bigint, amount double,
    region string"""
# Subtracting from a floating-point sum leaves rounding error, and NaN cannot be retracted. Revenue
# is therefore stored as a decimal, and amounts that do not fit a decimal are tracked separately.
_GOLD_COLUMNS = f"""{orders.GOLD_COLUMNS}, retractions bigint, _exact decimal(38,8), _vast double,
    _vast_orders bigint, _infinite_orders bigint, _nan_orders bigint"""
_SILVER_SYNC_WRITE_ID = WriteId("silver")


class CorrectedOrders(NamedTuple):
    silver: KeyedTable
    gold: KeyedTable


def run_order_corrections(
    spark: SparkSession,
    source: str,
    target: str,
    deliveries_per_step: int = CatchUpPolicy.deliveries,
) -> CorrectedOrders:
    """Process the deliveries available in ``source`` through silver and gold, then stop.

    Each delivery creates one silver version, and each silver version that changes revenue creates
    one gold version. Gold records the last silver version it applied, so if a run is interrupted
    between the two commits, the next run catches gold up first.
    """
    silver = KeyedTable(spark, f"{target}/silver", _SILVER_COLUMNS, ["order_id"])
    gold = KeyedTable(spark, f"{target}/gold", _GOLD_COLUMNS, orders.GOLD_KEYS)
    adjust_gold(gold, silver)
    order_stream = orders.add_withdrawn_flag(
        stream_rows(spark, source, ORDER_FEED.schema)
    )
    policy = CatchUpPolicy(
        deliveries_per_step, after_step=lambda step, table: adjust_gold(gold, table)
    )
    merge_stream(
        order_stream,
        silver,
        f"{target}/checkpoint",
        _build_silver_merge_clauses,
        orders.DEDUP_ORDER_COLUMNS,
        pace=policy,
    )
    return CorrectedOrders(silver, gold)


def adjust_gold(gold: KeyedTable, silver: KeyedTable) -> None:
    """Apply pending silver versions to gold. Gold's history records them as deliveries."""
    [last_applied_version] = gold.log.head.positions.get(
        _SILVER_SYNC_WRITE_ID.writer, [NO_VERSION]
    )
    if last_applied_version < silver.version:
        with materialized(
            _compute_gold_deltas(silver.row_changes(last_applied_version + 1)),
            "adjustments",
        ) as deltas:
            gold.merge_deliveries(
                deltas, _build_gold_merge_clauses, write_id=_SILVER_SYNC_WRITE_ID
            )


def _build_silver_merge_clauses(stored: Column, incoming: Column) -> list[MergeClause]:
    is_revenue = holds(~incoming["withdrawn"] & (incoming["amount"] > 0))
    assignments = {
        name: incoming[name] for name in orders.ORDER_COLUMNS if name != "order_id"
    }
    return [
        update_matched(assignments, is_revenue),
        delete_matched(),
        insert_unmatched(assignments, is_revenue),
    ]


def _compute_gold_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate silver changes into deltas per silver version and gold key."""

    def build_signed_entry(image_column: str, sign: int) -> Column:
        fields = [
            F.col(image_column)[name].alias(name)
            for name in (*orders.GOLD_KEYS, "amount")
        ]
        return F.when(
            F.col(image_column).isNotNull(),
            F.struct(*fields, F.lit(sign).alias("sign")),
        )

    entries = F.array_compact(
        F.array(build_signed_entry("old", -1), build_signed_entry("new", 1))
    )
    return (
        changes.filter(
            ~build_signed_entry("old", 1).eqNullSafe(build_signed_entry("new", 1))
        )
        .select(F.col(VERSION).cast("int").alias(BATCH_NUM), F.inline(entries))
        .groupBy(BATCH_NUM, *orders.GOLD_KEYS)
        .agg(
            *[
                F.sum(delta).alias(name)
                for name, delta in _build_delta_columns().items()
            ]
        )
    )


def _build_delta_columns() -> dict[str, Column]:
    """Build the delta expression for each stored aggregate from ``amount`` and ``sign``."""
    amount, sign = F.col("amount"), F.col("sign")
    decimal_delta = (sign * amount).try_cast("decimal(28,8)")
    overflows_decimal = decimal_delta.isNull() & (amount < math.inf)
    return {
        "total_orders": sign,
        "retractions": (sign < 0).cast("int"),
        "_exact": decimal_delta,
        "_vast": F.when(overflows_decimal, sign * amount),
        "_vast_orders": F.when(overflows_decimal, sign),
        "_infinite_orders": F.when(amount == math.inf, sign),
        "_nan_orders": F.when(F.isnan(amount), sign),
    }


def _build_gold_merge_clauses(stored: Column, incoming: Column) -> list[MergeClause]:
    """Build the merge clauses that apply deltas to gold.

    A row with no remaining orders is deleted, but its tombstone keeps the retraction count.
    """
    totals = {
        name: F.zeroifnull(stored[name]) + F.zeroifnull(incoming[name])
        for name in _build_delta_columns()
    }
    totals["_vast"] = F.when(totals["_vast_orders"] > 0, totals["_vast"]).otherwise(0.0)
    revenue = (
        F.when(totals["_nan_orders"] > 0, math.nan)
        .when(totals["_infinite_orders"] > 0, math.inf)
        .otherwise(totals["_exact"].cast("double") + totals["_vast"])
    )
    assignments = totals | orders.build_gold_metrics(revenue, totals["total_orders"])
    return [
        delete_matched(
            {"retractions": totals["retractions"]}, when=totals["total_orders"] == 0
        ),
        update_matched(assignments),
        insert_unmatched(assignments),
    ]
