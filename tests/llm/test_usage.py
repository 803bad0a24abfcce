"""Tests for the corpus operators' README example and CLI."""

import re
from pathlib import Path

from strata import llm
from strata.llm.__main__ import main


def test_readme_example_runs(spark, sample_feeds, target):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "corpus": sample_feeds, "results": target}
    exec(example, namespace)
    assert sum(len(row.ids) for row in namespace["batch"].collect()) == 4 * 4096


def test_cli_writes_query_result(spark, sample_feeds, target):
    main(["license_scan", sample_feeds, target])
    docs_df = spark.read.parquet(f"{sample_feeds}/documents.parquet")
    assert spark.read.parquet(target).count() == docs_df.count()
