"""Tests for the order job: incremental batches, crashes and invalid input. Orders are synthetic."""

import json
import os
from pathlib import Path

import pytest

from strata.jobs import medallion, orders, running_revenue
from strata.tables.quality_gate import ExpectationFailed
from strata.tables.versioned import VersionedTable
from tests.helpers import to_multiset

SCHEMA = (
    "order_id bigint, customer_id bigint, amount double, region string, status string"
)


def order(order_id, amount, region="APAC", status="COMPLETED"):
    return (order_id, 1, amount, region, status)


def revenue(layers):
    return to_multiset(
        layers.gold.read().select("region", "total_revenue", "total_orders")
    )


@pytest.fixture
def mixed_orders(frame):
    rows = [
        order(1, 10.0),
        order(2, -1.0),
        order(3, 5.0, "MARS"),
        order(4, 7.0, status=None),
    ]
    return frame(SCHEMA, *rows)


def test_tier_thresholds_are_exclusive_at_cent_precision(frame):
    expected_tiers = {
        500.0: "STANDARD",
        500.0000001: "STANDARD",
        500.01: "SILVER",
        5000.01: "PLATINUM",
    }
    totals_df = frame("total double", *[(total,) for total in expected_tiers])
    assert (
        dict(totals_df.select("total", orders.customer_tier(totals_df.total)).collect())
        == expected_tiers
    )


def test_each_run_processes_only_new_files(spark, frame, landing, target, mixed_orders):
    landing.rows(0, mixed_orders)
    medallion.run_order_feed(spark, landing.path, target, "shop")
    landing.rows(1, frame(SCHEMA, order(1, 10.0)))
    landing.rows(1, frame(SCHEMA, order(5, 1.0)))
    medallion.run_order_feed(spark, landing.path, target, "shop", max_files=1)
    layers = medallion.run_order_feed(spark, landing.path, target, "shop")

    assert revenue(layers) == to_multiset([("APAC", 21.0, 3), ("MARS", 5.0, 1)])
    assert (layers.silver.version, layers.gold.version) == (1, 2)
    assert to_multiset(
        layers.gate.counts.read().select("run", "on_violation", "passed", "failed")
    ) == to_multiset(
        [(0, "fail", 3, 0), (0, "drop", 2, 1), (0, "warn", 2, 1)]
        + [(1, action, 2, 0) for action in ("fail", "drop", "warn")]
    )
    for table_name, timestamp_col, expected_count in (
        ("bronze_orders", "bronze_ingested_at", 6),
        ("silver_orders", "silver_processed_at", 4),
        ("gold_customer_revenue", "gold_computed_at", 2),
    ):
        assert (
            spark.table(f"shop.{table_name}").dropna(subset=timestamp_col).count()
            == expected_count
        )
    assert "status" not in layers.silver.read().columns


def test_ingests_new_file_with_old_modification_time(spark, frame, landing, target):
    landing.rows(0, frame(SCHEMA, order(1, 1.0)))
    medallion.run_order_feed(spark, landing.path, target)
    os.utime(landing.rows(1, frame(SCHEMA, order(2, 2.0))), (1e9, 1e9))
    assert revenue(
        medallion.run_order_feed(spark, landing.path, target)
    ) == to_multiset([("APAC", 3.0, 2)])


def test_ingests_parquet_outside_batch_directories(spark, frame, landing, target):
    frame(SCHEMA, order(1, 5.0)).write.mode("append").parquet(landing.path)
    assert revenue(
        medallion.run_order_feed(spark, landing.path, target)
    ) == to_multiset([("APAC", 5.0, 1)])


def test_ingests_json_outside_batch_directories(spark, landing, target):
    fields = {"order_id": 1, "amount": 5, "region": "APAC", "status": "COMPLETED"}
    (landing.folder / "orders.json").write_text(json.dumps(fields))
    layers = medallion.run_order_files(spark, landing.path, target)
    assert revenue(layers) == to_multiset([("APAC", 5.0, 1)])


def test_null_order_id_fails_batch_and_blocks_later_batches(spark, landing, target):
    def make_order_json(**fields):
        return json.dumps(
            {"amount": 5, "region": "APAC", "status": "COMPLETED", **fields}
        )

    landing.lines(
        0,
        make_order_json(order_id=1),
        '{"order_id": 2, "amo',
        "",
        make_order_json(status="CANCELLED"),
    )
    landing.lines(
        1, make_order_json(order_id=3), make_order_json(order_id="4", amount=0)
    )
    landing.lines(2, make_order_json(order_id=5))
    for _ in range(2):
        with pytest.raises(
            ExpectationFailed, match="batch 1 break .*order_id must not be null"
        ):
            medallion.run_order_files(spark, landing.path, target)

    assert revenue(medallion.OrderLayers(spark, target)) == to_multiset(
        [("APAC", 5.0, 1)]
    )
    bronze_rows = VersionedTable(spark, f"{target}/bronze").read().collect()
    assert (len(bronze_rows), sum(row.corrupt for row in bronze_rows)) == (7, 2)
    assert {Path(row.source_file).name for row in bronze_rows} == {"part-0.json"}


def test_add_to_gold_is_idempotent_per_batch(spark, frame, target):
    gold = running_revenue.open_incremental_gold(spark, target)
    for batch_num in (0, 1, 1):
        silver_df = frame(f"{SCHEMA}, batch_num int", (*order(1, 300.0), batch_num))
        running_revenue.add_to_gold(gold, silver_df)
    gold_df = gold.read().drop("gold_computed_at")
    assert to_multiset(gold_df) == to_multiset([(1, "APAC", 600.0, 2, 300.0, "SILVER")])
