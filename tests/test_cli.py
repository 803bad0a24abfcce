"""End-to-end tests for the command-line interface."""

from datetime import datetime

import pytest

from strata.cli import main
from strata.plans import discover_plans
from strata.tables.versioned import VersionedTable, replace_table
from tests.helpers import to_multiset

UPDATES_SCHEMA = "id bigint, value bigint, sent_at timestamp_ntz"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command, asserts its exit status and returns its output."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_queries_command_lists_all_queries_with_descriptions(run):
    descriptions = dict(line.split(": ", 1) for line in run("queries").splitlines())
    assert descriptions.keys() == discover_plans().keys()


def test_query_command_writes_all_rows(spark, run, sample_feeds, target):
    run("query", "window_sums_backfill", sample_feeds, "--output", target)
    expected_df = discover_plans()["window_sums_backfill"](spark, sample_feeds)
    assert spark.read.parquet(target).count() == expected_df.count()


def test_orders_job_fails_on_rule_violation_and_can_resume(
    run, landing, target, tmp_path
):
    landing.lines(3, '{"status": "COMPLETED"}')
    args_file = tmp_path / "orders.args"
    args_file.write_text(f"orders\n{landing.path}\n{target}\n--json\n")
    assert "batch 3 break the rule" in run(f"@{args_file}", status=1)
    run(f"@{args_file}", "--drop-missing-keys")
    run(f"@{args_file}")


@pytest.mark.parametrize(
    "job",
    [
        "orders",
        "corrections",
        "upserts --upkeep",
        "payments --job windows-by-delivery --deliveries-per-step 2",
        "customers --scd-types 2",
        "customers --json",
        *[
            f"payments --job {job}"
            for job in ("archive", "distinct", "windows", "late")
        ],
    ],
)
def test_job_succeeds_with_empty_landing_zone(run, landing, target, job):
    command, *options = job.split()
    run(command, landing.path, target, *options)


def test_inspects_restores_and_replicates_keyed_table(
    spark, run, frame, landing, target
):
    landing.rows(0, frame(UPDATES_SCHEMA, (1, 111, datetime(2024, 8, 1))))
    landing.rows(1, frame(UPDATES_SCHEMA, (1, 222, datetime(2024, 8, 2))))
    run("upserts", landing.path, target, "--name", "cli.pairs")

    assert "222" in run("show", "cli.pairs")
    assert "111" in run("show", "cli.pairs", "--as-of", "2024-08-02T01:00+02:00")
    assert "update_preimage" in run("changes", "cli.pairs", "--first", 2)
    assert "no version 9" in run("show", "cli.pairs", "--version", 9, status=1)
    assert "keyed table" in run(
        "optimize", "cli.pairs", "--zorder-by", "value", status=1
    )
    run("optimize", "cli.pairs")
    assert "1 files" in run("detail", "cli.pairs")
    run("restore", "cli.pairs", 1)
    assert "RESTORE" in run("history", f"{target}/values")
    run("vacuum", "cli.pairs")
    assert "cleaned up" in run("show", "cli.pairs", "--version", 1, status=1)
    run("replicate", "cli.pairs", f"{target}/copy")
    run("show", f"{target}/copy", "--output", f"{target}/export")
    assert to_multiset(
        spark.read.parquet(f"{target}/export").select("id", "value")
    ) == to_multiset([(1, 111)])


def test_optimizes_and_vacuums_unkeyed_table(spark, run, target):
    replace_table(spark.range(100).selectExpr("id", "id % 7 AS day"), target)
    run("optimize", target, "--cluster-by", "day")
    assert "clustering columns ['day']" in run("detail", target)
    run("optimize", target, "--zorder-by", "id", "day")
    assert run("changes", target, "--rows", 999).count("insert") == 100
    assert "no keys" in run("replicate", target, f"{target}-copy", status=1)

    assert ".parquet" in run("vacuum", target, "--retain-hours", 0, "--dry-run")
    assert "7 days" in run("vacuum", target, "--retain-hours", 0, status=1)
    assert VersionedTable(spark, target).read(0).count() == 100
    assert ".parquet" in run("vacuum", target, "--retain-hours", 0, "--force")
    assert "cleaned up" in run("show", target, "--version", 0, status=1)
