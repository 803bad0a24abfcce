"""Sales table maintenance: small-file compaction, Z-ordering, vacuuming and clustering."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame

from strata.tables import cleanup, maintenance
from strata.tables.versioned import VersionedTable, replace_table

log = logging.getLogger(__name__)

# Common filter columns in sales queries, and sample values for benchmarking table layouts.
LOOKUP_COLUMNS = ("region", "customer_id")
REGION, CUSTOMER = "APAC", 42


def run_maintenance_stages(
    sales_df: DataFrame,
    target: str,
    schema_name: str = "sales",
    retention: timedelta = cleanup.DEFAULT_RETENTION,
) -> Iterator[tuple[str, VersionedTable]]:
    """Run the maintenance stages in order, yielding each stage's name and resulting table.

    Load, compact, zorder and vacuum run on ``<schema_name>.sales_raw``, then cluster copies it
    to ``<schema_name>.sales_clustered``. Both tables are overwritten. No minimum ``retention``
    is enforced, so use a short one only when the table has no concurrent readers.
    """
    table = replace_table(
        sales_df.limit(0), f"{target}/sales_raw", name=f"{schema_name}.sales_raw"
    )
    table.append_deliveries(sales_df)
    log.info("loaded %s", maintenance.describe(table))
    yield "load", table

    maintenance.compact(table)
    yield "compact", table

    maintenance.z_order(table, LOOKUP_COLUMNS)
    yield "zorder", table

    expired_files = cleanup.list_expired_files(table, cleanup.DEFAULT_RETENTION)
    log.info("%d files are past the usual retention", expired_files.count())
    cleanup.vacuum(table, retention, force=True)
    yield "vacuum", table

    yield "cluster", maintenance.create_clustered(
        table.read(),
        f"{target}/sales_clustered",
        LOOKUP_COLUMNS,
        maintenance.describe(table).size_bytes,
        name=f"{schema_name}.sales_clustered",
    )
