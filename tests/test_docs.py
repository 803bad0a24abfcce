"""Tests that the documentation matches the code."""

import re
from pathlib import Path

from strata.plans import discover_plans
from tests.helpers import to_multiset

ROOT = Path(__file__).parents[1]


def test_readme_example_runs(spark, target):
    [example] = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    namespace = {"spark": spark, "lake": target}
    exec(example, namespace)
    assert to_multiset(namespace["prices"].read()) == to_multiset(
        [("tea", 4), ("gin", 9)]
    )


def test_all_queries_are_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text()
    assert (
        set(re.findall(r"^- `(\w+)`", query_docs, re.MULTILINE))
        == discover_plans().keys()
    )
