"""Medallion order job: raw rows in bronze, validated orders in silver, customer revenue in gold.

Each entry point processes the files available in a landing directory and then stops. Bronze uses
the streaming checkpoint, and each silver commit records its read position in bronze. As a result,
runs are incremental, an interrupted run is completed by the next one, and a restored silver table
is reloaded from bronze.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.rows import sum_or_zero, union_labelled
from strata.jobs import orders
from strata.operators.expectations import DROP, WARN, Expectation
from strata.sources.backlog import CatchUpPolicy, BacklogStep
from strata.sources.deliveries import ALL_BATCHES, BATCH_NUM, with_batch_num
from strata.sources.feeds import ORDER_FEED
from strata.sources.landing import stream_lines, stream_rows, with_source_file
from strata.storage import StoragePath
from strata.streaming.runs import (
    STREAMING_UPDATE,
    run_foreach_batch,
    run_foreach_batch_with_deliveries,
)
from strata.tables import catalog
from strata.tables.commits import NO_VERSION, WriteId
from strata.tables.quality_gate import ExpectationFailed, QualityGate
from strata.tables.row_changes import read_appended_rows
from strata.tables.versioned import VersionedTable

_SILVER_COLUMNS = f"""order_id bigint, order_time timestamp_ntz, customer_id bigint, amount double,
    region string, {BATCH_NUM} int, silver_processed_at timestamp"""

# Catalog table name and comment for each layer.
_CATALOG_ENTRIES = {
    "bronze": ("bronze_orders", "Every order as it was received."),
    "silver": ("silver_orders", "Completed orders that passed the quality rules."),
    "gold": ("gold_customer_revenue", "Revenue and tier per customer and region."),
}


class OrderLayers:
    """The three layers under ``target``, registered in the catalog if ``schema_name`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        schema_name: str | None = None,
        rules: Sequence[Expectation] = orders.SILVER_RULES,
        pace: CatchUpPolicy = CatchUpPolicy(),
    ) -> None:
        self._pace = pace
        self._spark = spark
        self._root = StoragePath(spark, target)
        self._schema_name = schema_name
        self.silver = self._table("silver", _SILVER_COLUMNS)
        self.gold = self._table("gold", orders.GOLD_COLUMNS)
        self.gate = QualityGate(self.silver, rules, self._path("silver_rule_counts"))

    def run(self, stream: DataFrame) -> None:
        """Process a stream of orders through all layers.

        If a delivery violates the key rule, gold is rebuilt from the preceding deliveries before
        :class:`ExpectationFailed` is raised.
        """
        bronze = self.ingest_bronze(stream)
        try:
            self.follow_bronze(bronze)
        except ExpectationFailed:
            self.rebuild_gold(self.silver.read())
            raise
        self.rebuild_gold(self.silver.read())

    def ingest_bronze(self, stream: DataFrame) -> VersionedTable:
        """Append all raw rows to bronze with an ingestion timestamp."""
        timestamped_df = stream.withColumn("bronze_ingested_at", F.current_timestamp())
        bronze = self._table("bronze", timestamped_df.schema)

        def append_batch(batch_df: DataFrame, write_id: WriteId) -> None:
            bronze.append(batch_df, STREAMING_UPDATE, write_id=write_id)

        run_foreach_batch(
            timestamped_df, self._path("checkpoints/bronze"), append_batch
        )
        return bronze

    def follow_bronze(self, bronze: VersionedTable) -> None:
        """Load pending bronze rows into silver, including any rolled back by a restore.

        Silver's read position is a range of bronze versions and the last delivery loaded from that
        range. A partially loaded range is resumed first.
        """
        initial_position = (0, NO_VERSION, ALL_BATCHES)
        first_version, last_version, last_delivery = self.silver.head.positions.get(
            "bronze", initial_position
        )
        pending_ranges = (
            [(first_version, last_version)] if last_delivery < ALL_BATCHES else []
        )
        if last_version < bronze.version:
            pending_ranges.append((last_version + 1, bronze.version))
        for version_range in pending_ranges:
            write_id = WriteId("bronze", version_range)
            self._load(
                with_batch_num(
                    read_appended_rows(bronze, *version_range), version_range[0]
                ),
                write_id,
            )
            if not self.silver.has_applied(
                completion_write_id := write_id.then(ALL_BATCHES)
            ):
                self.silver.commit("WRITE", write_id=completion_write_id)

    def refine_silver(self, bronze_stream: DataFrame) -> None:
        """Load silver from a stream of bronze rows maintained by another job."""
        run_foreach_batch_with_deliveries(
            _select_order_columns(bronze_stream),
            self._path("checkpoints/silver"),
            self._load,
        )

    def rebuild_gold(self, silver_df: DataFrame) -> None:
        """Overwrite gold in a single commit so that readers never see a partial write."""
        self.gold.overwrite(orders.aggregate_customer_revenue(silver_df))

    def report(self) -> DataFrame:
        """Return each layer's row count, file count, size, and dropped and flagged row counts."""
        violations = (
            self.gate.latest_counts().filter("loaded").select("on_violation", "failed")
        )
        stats_by_layer = {
            "bronze": self._table("bronze", ORDER_FEED.schema).files(),
            "silver": self.silver.files().unionByName(
                violations, allowMissingColumns=True
            ),
            "gold": self.gold.files(),
        }
        action = F.col("on_violation")
        return (
            union_labelled("layer", stats_by_layer)
            .groupBy("layer")
            .agg(
                sum_or_zero("row_count").alias("row_count"),
                sum_or_zero(F.when(action == DROP, F.col("failed"))).alias(
                    "dropped_rows"
                ),
                sum_or_zero(F.when(action == WARN, F.col("failed"))).alias(
                    "flagged_rows"
                ),
                F.count("file_name").alias("num_files"),
                sum_or_zero("size_bytes").alias("size_bytes"),
            )
        )

    def _load(self, bronze_df: DataFrame, write_id: WriteId) -> None:
        """Load completed orders into silver through the quality gate, one backlog step at a time."""

        def load_step(step: BacklogStep) -> None:
            completed_df = step.rows.filter(orders.is_completed())
            timestamped_df = completed_df.withColumn(
                "silver_processed_at", F.current_timestamp()
            )
            self.gate.load(
                timestamped_df.to(self.silver.schema),
                write_id,
                is_last=not step.waiting_rows,
            )

        pending = self.silver.pending_deliveries(
            _select_order_columns(bronze_df), write_id
        )
        self._pace.work_off(pending, load_step, self.silver)

    def _table(self, layer: str, schema: StructType | str) -> VersionedTable:
        catalog_properties = self._listing(layer) if self._schema_name else {}
        return VersionedTable(
            self._spark, self._path(layer), schema, quality=layer, **catalog_properties
        )

    def _listing(self, layer: str) -> dict[str, str]:
        table_name, comment = _CATALOG_ENTRIES[layer]
        return {
            catalog.NAME: f"{self._schema_name}.{table_name}",
            catalog.COMMENT: comment,
        }

    def _path(self, name: str) -> str:
        return (self._root / name).path


def run_order_feed(
    spark: SparkSession,
    source: str,
    target: str,
    schema_name: str | None = None,
    max_files: int | None = None,
    rules: Sequence[Expectation] = orders.SILVER_RULES,
    pace: CatchUpPolicy = CatchUpPolicy(),
) -> OrderLayers:
    """Process the Parquet order files available in ``source`` through all three layers.

    If ``max_files`` is set, bronze checkpoints after that many files. Silver commits its progress
    after each step of the ``pace`` catch-up policy.
    """
    layers = OrderLayers(spark, target, schema_name, rules, pace)
    layers.run(
        with_source_file(stream_rows(spark, source, ORDER_FEED.schema, max_files))
    )
    return layers


def run_order_files(
    spark: SparkSession,
    source: str,
    target: str,
    schema_name: str | None = None,
    max_files: int | None = None,
    rules: Sequence[Expectation] = orders.SILVER_RULES,
    pace: CatchUpPolicy = CatchUpPolicy(),
) -> OrderLayers:
    """Process JSON order files like :func:`run_order_feed`. Malformed lines stay in bronze only."""
    layers = OrderLayers(spark, target, schema_name, rules, pace)
    layers.run(orders.parse_orders(stream_lines(spark, source, max_files)))
    return layers


def _select_order_columns(bronze_df: DataFrame) -> DataFrame:
    selected_columns = (*orders.ORDER_COLUMNS, "status", BATCH_NUM)
    return bronze_df.select(
        *[name for name in bronze_df.columns if name in selected_columns]
    )
