"""Run lakehouse jobs, and inspect or maintain the tables they write.

A job processes the data available in SOURCE, updates the tables under TARGET and exits. Schedule
it as often as needed: each run resumes where the previous one stopped. Arguments can also be
stored in a file, one per line, and passed as @FILE.
"""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import corrections, customers, keyed_values, medallion, payments
from strata.jobs.orders import RESUME_RULES, SILVER_RULES
from strata.plans import discover_plans
from strata.session import build_session
from strata.sources.backlog import CatchUpPolicy
from strata.tables import catalog, cleanup, maintenance, row_changes
from strata.tables.commits import ConcurrentWrite, VersionUnavailable
from strata.tables.keyed import KeyedTable, open_table
from strata.tables.quality_gate import ExpectationFailed
from strata.tables.replicas import sync_replica
from strata.tables.versioned import SchemaMismatch, VersionedTable

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_PAYMENT_JOBS = {
    "archive": payments.archive_events,
    "distinct": payments.store_distinct_events,
    "windows-by-delivery": payments.close_spend_windows_by_delivery,
    "late": payments.keep_late_payments,
}
# These jobs keep their windows in Spark's state store and process all available input at once.
_STATEFUL_JOBS = {
    "windows": payments.close_spend_windows,
    "live-windows": payments.track_spend_windows,
}


class UnsupportedTableType(ValueError):
    """The command does not support this table type."""


# Errors reported to the operator as a one-line message instead of a stack trace.
_HANDLED_ERRORS = (
    ExpectationFailed,
    VersionUnavailable,
    ConcurrentWrite,
    SchemaMismatch,
    cleanup.RetentionTooShort,
    UnsupportedTableType,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_queries:
        _list_queries()
        return 0
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("strata").setLevel(logging.INFO)
        spark = build_session()
    try:
        result = args.command(spark, args)
    except _HANDLED_ERRORS as error:
        print(f"strata: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _orders(spark: SparkSession, args: Namespace) -> None:
    """Process landed orders through the bronze, silver and gold layers."""
    run_job = medallion.run_order_files if args.json else medallion.run_order_feed
    run_job(
        spark,
        args.source,
        args.target,
        args.schema_name,
        args.max_files,
        args.rules,
        args.pace,
    )


def _run_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge landed orders into silver, one row per order, and update gold incrementally."""
    corrections.run_order_corrections(
        spark, args.source, args.target, args.pace.deliveries
    )


def _run_customers(spark: SparkSession, args: Namespace) -> None:
    """Apply landed customer changes to the current and history tables."""
    run_job = customers.run_change_files if args.json else customers.run_change_feed
    run_job(spark, args.source, args.target, args.scd_types, args.name, args.max_files)


def _run_payments(spark: SparkSession, args: Namespace) -> None:
    """Store landed payments, their windowed totals, or late-arriving payments."""
    if args.job in _STATEFUL_JOBS:
        _STATEFUL_JOBS[args.job](spark, args.source, args.target)
    else:
        _PAYMENT_JOBS[args.job](spark, args.source, args.target, args.pace)


def _run_upserts(spark: SparkSession, args: Namespace) -> None:
    """Upsert landed values into a table keyed by id."""
    after_step = (
        (lambda step, table: keyed_values.compact_and_vacuum(table))
        if args.upkeep
        else None
    )
    policy = CatchUpPolicy(args.pace.deliveries, after_step)
    keyed_values.run_upserts(spark, args.source, args.target, args.name, policy)


def _run_show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table's latest snapshot, or time travel to a version or timestamp."""
    table = _open(spark, args.table)
    return table.read(table.version_at(args.as_of) if args.as_of else args.version)


def _run_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a table's commits, newest first."""
    return _open(spark, args.table).history().orderBy("version", ascending=False)


def _run_detail(spark: SparkSession, args: Namespace) -> None:
    """Report a table's files, their size and its clustering columns."""
    print(maintenance.describe(_get_versioned_table(_open(spark, args.table))))


def _run_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows inserted, updated and deleted in a range of versions."""
    table = _open(spark, args.table)
    if isinstance(table, KeyedTable):
        return table.change_feed(args.first, args.last)
    return row_changes.change_feed(table, args.first, args.last)


def _run_replicate(spark: SparkSession, args: Namespace) -> None:
    """Sync a replica of a keyed table from the table's change feed."""
    sync_replica(_open_keyed(spark, args.table), args.replica)


def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a table to an earlier version, preserving its history."""
    _open(spark, args.table).restore(args.version)


def _run_optimize(spark: SparkSession, args: Namespace) -> None:
    """Compact, Z-order or cluster a table's files."""
    table = _open(spark, args.table)
    if isinstance(table, KeyedTable):
        if args.zorder_by or args.cluster_by:
            raise UnsupportedTableType(
                f"{args.table} is a keyed table, which is ordered by its keys"
            )
        table.compact()
        return
    if args.zorder_by:
        maintenance.z_order(table, args.zorder_by)
        return
    if args.cluster_by:
        maintenance.set_clustering(table, args.cluster_by)
    maintenance.optimize(table)


def _run_vacuum(spark: SparkSession, args: Namespace) -> DataFrame:
    """Expire old versions and list the files that are no longer needed."""
    table = _open(spark, args.table)
    versioned_table = _get_versioned_table(table)
    retention = args.retain_hours
    if not args.dry_run:
        cleanup.vacuum(versioned_table, retention, force=args.force)
        if isinstance(table, KeyedTable):
            table.prune(retention)
    return cleanup.list_expired_files(versioned_table, retention)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of stored feeds."""
    return discover_plans()[args.name](spark, args.data_dir)


def _list_queries() -> None:
    """List the built-in queries."""
    for name, plan in sorted(discover_plans().items()):
        print(f"{name}: {_get_doc_summary(plan)}")


def _open(spark: SparkSession, table: str) -> VersionedTable | KeyedTable:
    return open_table(
        spark,
        (
            catalog.get_table_path(spark, table)
            if catalog.is_qualified_name(table)
            else table
        ),
    )


def _open_keyed(spark: SparkSession, table: str) -> KeyedTable:
    resolved_table = _open(spark, table)
    if not isinstance(resolved_table, KeyedTable):
        raise UnsupportedTableType(f"{table} has no keys by which to follow its rows")
    return resolved_table


def _get_versioned_table(table: VersionedTable | KeyedTable) -> VersionedTable:
    return table.log if isinstance(table, KeyedTable) else table


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="strata", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_doc_summary(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="otherwise, how many rows to print"
    )

    _add_job_commands(add_command)
    _add_table_commands(add_command, output_args)
    query_parser = add_command("query", _run_query, output_args)
    query_parser.add_argument("name", choices=discover_plans(), metavar="NAME")
    query_parser.add_argument("data_dir", metavar="DATA_DIR")
    add_command("queries", _list_queries)
    return parser


def _add_job_commands(add_command: Callable[..., ArgumentParser]) -> None:
    job_args = ArgumentParser(add_help=False)
    job_args.add_argument(
        "source", help="landing folder, with one subfolder batch_num=N per delivery"
    )
    job_args.add_argument("target", help="folder for the job's tables and checkpoints")
    file_args = ArgumentParser(add_help=False)
    file_args.add_argument(
        "--json", action="store_true", help="the files are JSON lines, not Parquet"
    )
    file_args.add_argument(
        "--max-files", type=int, help="save progress after this many files"
    )
    step_args = ArgumentParser(add_help=False)
    step_args.add_argument(
        "--deliveries-per-step",
        dest="pace",
        metavar="N",
        type=lambda text: CatchUpPolicy(int(text)),
        default=CatchUpPolicy(),
        help="commit after this many deliveries; not for the jobs windows and live-windows",
    )

    add_command("corrections", _run_corrections, job_args, step_args)
    orders_parser = add_command("orders", _orders, job_args, file_args, step_args)
    orders_parser.add_argument(
        "--schema-name", help="list the tables in this schema of the catalog"
    )
    orders_parser.add_argument(
        "--drop-missing-keys",
        dest="rules",
        action="store_const",
        const=RESUME_RULES,
        default=SILVER_RULES,
        help="drop completed orders without an order_id instead of stopping at them",
    )
    customers_parser = add_command("customers", _run_customers, job_args, file_args)
    customers_parser.add_argument(
        "--scd-types", type=int, nargs="+", choices=(1, 2), default=(1, 2)
    )
    customers_parser.add_argument(
        "--name", help="SCHEMA.NAME, the start of the names in the catalog"
    )
    payments_parser = add_command("payments", _run_payments, job_args, step_args)
    payments_parser.add_argument(
        "--job", choices=_PAYMENT_JOBS | _STATEFUL_JOBS, default="archive"
    )
    upserts_parser = add_command("upserts", _run_upserts, job_args, step_args)
    upserts_parser.add_argument(
        "--upkeep", action="store_true", help="compact and clean after each step"
    )
    upserts_parser.add_argument(
        "--name", help="list the table in the catalog as SCHEMA.NAME"
    )


def _add_table_commands(
    add_command: Callable[..., ArgumentParser], output_args: ArgumentParser
) -> None:
    table_args = ArgumentParser(add_help=False)
    table_args.add_argument(
        "table", help="the table's folder, or its SCHEMA.NAME in the catalog"
    )

    time_travel_group = add_command(
        "show", _run_show, table_args, output_args
    ).add_mutually_exclusive_group()
    time_travel_group.add_argument("--version", type=int)
    time_travel_group.add_argument(
        "--as-of", type=_parse_utc_time, help="an ISO time, in UTC unless it has a zone"
    )
    add_command("history", _run_history, table_args, output_args)
    add_command("detail", _run_detail, table_args)
    changes_parser = add_command("changes", _run_changes, table_args, output_args)
    changes_parser.add_argument("--first", type=int, default=0)
    changes_parser.add_argument("--last", type=int)
    add_command("replicate", _run_replicate, table_args).add_argument(
        "replica", help="the folder of the copy"
    )
    add_command("restore", _run_restore, table_args).add_argument("version", type=int)
    layout_group = add_command(
        "optimize", _run_optimize, table_args
    ).add_mutually_exclusive_group()
    layout_group.add_argument("--zorder-by", nargs="+", metavar="COLUMN")
    layout_group.add_argument("--cluster-by", nargs="+", metavar="COLUMN")
    vacuum_parser = add_command("vacuum", _run_vacuum, table_args, output_args)
    vacuum_parser.add_argument(
        "--retain-hours", type=_parse_hours, default=cleanup.DEFAULT_RETENTION
    )
    vacuum_parser.add_argument(
        "--force", action="store_true", help="allow fewer than 168 hours"
    )
    vacuum_parser.add_argument("--dry-run", action="store_true")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
