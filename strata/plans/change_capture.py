"""Apply customer CDC events to SCD Type 1 (current state) and Type 2 (history) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rows import map_lookup, union_labelled
from strata.functions.times import from_epoch_millis
from strata.jobs import customers
from strata.jobs.customers import (
    CUSTOMER_CHANGES,
    NAME_AND_CITY_CHANGES,
    NAME_AND_CITY_ONLY,
)
from strata.operators import scd
from strata.operators.change_log import ACTION, DELETE, INSERT, UPDATE
from strata.operators.scd import END_AT, START_AT
from strata.sources.deliveries import BATCH_NUM, last_delivery
from strata.sources.feeds import CDC_EVENTS, CDC_LANDING
from strata.sources.landing import land_lines, landing_folder
from strata.streaming.changes import CdcTables
from strata.tables.dimensions import ScdType2Table
from strata.tables.versioned import replace_table
from strata.workspace import new_path


def cdc_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CDC events into both SCD tables and return their union, labelled by ``target``.

    ``scd1`` rows hold each customer's current state. ``scd2`` rows hold every version, valid from
    ``__START_AT`` (inclusive) to ``__END_AT`` (exclusive). Events are ordered by sequence number,
    so late and duplicate events produce the same tables and never restore a deleted customer.
    """
    source = CDC_EVENTS.as_source(data_dir)
    tables = customers.run_change_feed(spark, source, new_path(spark, "customers"))
    return union_labelled(
        "target", {"scd1": tables.current.read(), "scd2": tables.history.read()}
    )


def cdc_json_scd1_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed JSON CDC files into the SCD Type 1 customer table and return it.

    Changes are ordered by ``ts_ms``. Lines without a key, a timestamp or a known operation are
    written to a rejects table and not applied.
    """
    return _ingest_cdc_files(spark, data_dir, scd_type=1).current.read()


def cdc_json_scd2_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed JSON CDC files into the SCD Type 2 history, correcting it for late events.

    A new version starts whenever the name or city changes, and its bounds are ``ts_ms`` values.
    Invalid lines are written to a rejects table.
    """
    return _ingest_cdc_files(spark, data_dir, scd_type=2).history.read().drop("ts_ms")


def cdc_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed line into a typed CDC event, with any validation error in ``problem``.

    ``problem`` is the first of ``not_object``, ``no_key``, ``no_sequence`` and ``bad_op`` that
    applies, or null. Fields that parse successfully are always kept, to help with debugging.
    """
    return customers.parse_changes(
        CDC_LANDING.read_for_parsing(spark, data_dir)
    ).select(
        "line_id",
        "customer_id",
        "name",
        "city",
        "operation",
        F.col("ts_ms").alias("sequence_num"),
        from_epoch_millis(F.col("ts_ms")).alias("event_time"),
        "problem",
    )


def scd1_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 1 customer table from the full change log.

    Use it for an initial load or to validate the streamed table. Each customer takes all values,
    including nulls, from its highest-sequence event, and is omitted if that event is a delete.
    """
    snapshot_df = scd.build_scd1_snapshot(
        CDC_EVENTS.read(spark, data_dir), CUSTOMER_CHANGES
    )
    return replace_table(snapshot_df, new_path(spark, "current-customers")).read()


def scd2_tracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history from the full change log, tracking only name and city.

    Sources resend unchanged rows, which would otherwise bloat the history. A version keeps the
    event time of the change that opened it, and a delete closes it without adding a row.
    """
    history_df = scd.history(CDC_EVENTS.read(spark, data_dir), NAME_AND_CITY_CHANGES)
    history_table = replace_table(history_df, new_path(spark, "customer-history"))
    return history_table.read().withColumn("is_current", scd.is_current())


def scd2_late_event_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest batch to a history built from earlier batches; return the changed versions.

    Only that batch's customers are rebuilt. A late event can split or supersede an old version, so
    versions are ``added``, ``modified`` or ``removed``. Removed versions show their last values.
    """
    events_df = CDC_EVENTS.read(spark, data_dir)
    is_latest_batch = F.col(BATCH_NUM) == last_delivery(events_df)
    prior_events_df = events_df.filter(~is_latest_batch)
    table = ScdType2Table(
        new_path(spark, "customer-history"), events_df, NAME_AND_CITY_ONLY
    )
    table.apply(prior_events_df, all_events=prior_events_df)
    table.apply(events_df.filter(is_latest_batch), all_events=events_df)
    change_kind = map_lookup(
        {INSERT: "added", UPDATE: "modified", DELETE: "removed"}, F.col(ACTION)
    )
    return table.entries(first=table.version).select(
        "customer_id",
        START_AT,
        change_kind.alias("change_kind"),
        "name",
        "city",
        END_AT,
    )


def scd2_as_of_sequence(
    spark: SparkSession, data_dir: str, batch_num: int = 5
) -> DataFrame:
    """Return the versions effective at the highest sequence number seen through ``batch_num``.

    This is a point-in-time snapshot of the source database, including late-arriving events.
    ``is_current`` marks the versions that are still current.
    """
    events_df = CDC_EVENTS.read(spark, data_dir)
    max_seq = (
        events_df.filter(F.col(BATCH_NUM) <= batch_num)
        .agg(F.max("sequence_num"))
        .scalar()
    )
    return (
        scd.history(events_df, NAME_AND_CITY_ONLY)
        .filter(scd.is_effective_at(max_seq))
        .withColumn("is_current", scd.is_current())
    )


def _ingest_cdc_files(spark: SparkSession, data_dir: str, scd_type: int) -> CdcTables:
    target = new_path(spark, "customer-files")
    with landing_folder(spark) as landing_dir:
        land_lines(CDC_LANDING.read(spark, data_dir), landing_dir)
        return customers.run_change_files(spark, landing_dir, target, [scd_type])
