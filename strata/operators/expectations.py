"""Data-quality rules that flag a row, drop it or fail the job.

Rules are independent: each is evaluated on every row, including rows that another rule drops. A
condition that evaluates to null counts as a violation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import all_of, holds

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Expectation:
    """A named SQL condition and the action to take when a row violates it."""

    name: str
    condition: str
    on_violation: Literal["warn", "drop", "fail"] = WARN

    def __post_init__(self) -> None:
        if self.on_violation not in (WARN, DROP, FAIL):
            raise ValueError(
                f"rule '{self.name}' has the unknown action '{self.on_violation}'"
            )

    @property
    def passes(self) -> Column:
        return holds(F.expr(self.condition))


def passes_drop_rules(rules: Sequence[Expectation]) -> Column:
    """Return whether a row passes every ``drop`` rule."""
    return all_of(rule.passes for rule in rules if rule.on_violation == DROP)


def drop_violations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Apply the ``drop`` rules as plain filters that allow predicate pushdown."""
    drop_rules = [rule for rule in rules if rule.on_violation == DROP]
    return df.filter(all_of(F.expr(rule.condition) for rule in drop_rules))


def enforce_expectations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Apply the ``drop`` rules, and raise at execution time if a row violates a ``fail`` rule.

    All rules share one filter, so the optimizer cannot remove a check or move it after a drop.
    """
    predicate = passes_drop_rules(rules)
    for rule in reversed(rules):
        if rule.on_violation == FAIL:
            error = F.raise_error(f"a row breaks the rule '{rule.name}'")
            predicate = F.when(rule.passes, predicate).otherwise(error)
    return df.filter(predicate)


def rule_counts(
    df: DataFrame, rules: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that ``passed`` and ``failed`` each rule, per group, in a single pass."""
    failure_counts = [
        F.count_if(~rule.passes).alias(f"_failed_{n}") for n, rule in enumerate(rules)
    ]
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.on_violation).alias("on_violation"),
            (F.col("_checked") - F.col(f"_failed_{n}")).alias("passed"),
            F.col(f"_failed_{n}").alias("failed"),
        )
        for n, rule in enumerate(rules)
    ]
    counts_df = df.groupBy(*by).agg(F.count("*").alias("_checked"), *failure_counts)
    return counts_df.select(*by, F.inline(F.array(*rule_metrics)))


def violations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows that violate any rule, with their ``broken_rules`` and a ``dropped`` flag."""
    violated_rule_names = [F.when(~rule.passes, rule.name) for rule in rules]
    return df.filter(~all_of(rule.passes for rule in rules)).withColumns(
        {
            "broken_rules": F.concat_ws("; ", *violated_rule_names),
            "dropped": ~passes_drop_rules(rules),
        }
    )
