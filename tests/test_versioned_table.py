"""Tests for VersionedTable versioning, time travel, repeated writes and catalog registration."""

import os
from datetime import datetime, timedelta

import pytest

from strata.tables import catalog
from strata.tables.row_changes import change_feed
from strata.tables.versioned import SchemaMismatch, VersionedTable, replace_table

NOON = datetime(2024, 8, 1, 12)
HOUR = timedelta(hours=1)


@pytest.fixture
def numbers(frame):
    return lambda *values: frame("n int", *[(value,) for value in values])


@pytest.fixture
def table(spark, target):
    return VersionedTable(spark, target, "n int")


def values(df):
    return sorted(row.n for row in df.collect())


def test_schema_change_requires_overwrite(table, frame, numbers):
    table.append(numbers(1))
    with pytest.raises(SchemaMismatch):
        table.append(frame("n bigint", (1,)))
    table.overwrite(frame("word string", ("one",)))
    assert (table.read(0).columns, table.read(1).columns) == (["n"], ["word"])


def test_opening_missing_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, target)


def test_catalog_table_reflects_new_commits(spark, target, numbers):
    table = replace_table(
        numbers(), os.path.relpath(target), name="plain.numbers", comment="It's a test."
    )
    assert spark.table("plain.numbers").dtypes == [("n", "int")]
    table.append(numbers(1))
    table.append(numbers(2))
    assert values(spark.sql("SELECT * FROM plain.numbers")) == [1, 2]
    assert spark.catalog.getTable("plain.numbers").description == "It's a test."
    assert catalog.get_table_path(spark, "plain.numbers") == f"file:{target}"
