"""Tests for evaluating and enforcing data quality expectations."""

import pytest
from pyspark.errors import PySparkException

from strata.operators.expectations import (
    Expectation,
    enforce_expectations,
    rule_counts,
    violations,
)
from tests.helpers import to_multiset

SCHEMA = "id int, amount int, region string, batch_num int"
HAS_ID = Expectation("has id", "id IS NOT NULL", "fail")
POSITIVE_AMOUNT = Expectation("positive", "amount > 0", "drop")
KNOWN_REGION = Expectation("known", "region = 'north'", "warn")
RULES = [HAS_ID, POSITIVE_AMOUNT, KNOWN_REGION]

GOOD = (1, 5, "north", 0)
FLAGGED = (2, 5, None, 0)
DROPPED = (3, 0, "north", 0)
DROPPED_AND_FLAGGED = (4, None, "mars", 0)


@pytest.fixture
def rows(frame):
    return frame(SCHEMA, GOOD, FLAGGED, DROPPED, DROPPED_AND_FLAGGED)


def test_rule_counts_cover_all_rows_and_treat_null_as_failure(rows):
    assert to_multiset(rule_counts(rows, RULES)) == to_multiset(
        [("has id", "fail", 4, 0), ("positive", "drop", 2, 2), ("known", "warn", 2, 2)]
    )


def test_warn_action_keeps_row_and_drop_action_removes_it(rows):
    assert to_multiset(enforce_expectations(rows, RULES)) == to_multiset(
        [GOOD, FLAGGED]
    )


def test_violations_list_all_failed_rules(rows):
    assert to_multiset(
        violations(rows, RULES).select("id", "broken_rules", "dropped")
    ) == to_multiset(
        [(2, "known", False), (3, "positive", True), (4, "positive; known", True)]
    )


def test_fail_action_raises_despite_dropped_row_and_column_pruning(frame):
    validated_df = enforce_expectations(
        frame(SCHEMA, GOOD, (None, 0, "north", 0)), RULES
    )
    with pytest.raises(PySparkException, match="has id"):
        validated_df.select("region").count()


def test_rejects_unknown_action():
    with pytest.raises(ValueError, match="ignore"):
        Expectation("rule", "true", "ignore")
