"""Tests for the five-stage corpus pipeline.

The synthetic corpus includes a test case for each stage. All addresses are fictitious.
"""

from collections import Counter

import pytest

import corpus_pipeline
from strata.llm.corpus import DOCUMENT_COLUMNS
from strata.workspace import materialize
from tests.llm.texts import (
    DOCS_WITH_METADATA_SCHEMA,
    generate_prose,
    with_clashing_columns,
)


def test_each_stage_output_propagates_downstream(spark, frame, tmp_path):
    long_text = generate_prose(20_000, "long")
    special_cases = {
        100: None,
        101: "",
        102: generate_prose(80, 102).replace(" ", "### "),
        103: f"Home | Shop | Help\n{generate_prose(80, 0)}",
        104: long_text,
        105: f"{long_text} One more sentence.",
        106: f"{generate_prose(80, 106)} Write to ann@example.org today.",
        None: generate_prose(80, "no id"),
    }
    base_rows = [(n, generate_prose(80, n), "en", "ab"[n % 2], 0) for n in range(40)]
    rows = [
        *base_rows,
        base_rows[1],
        *[(n, text, None, None, None) for n, text in special_cases.items()],
    ]
    docs_df = frame(DOCS_WITH_METADATA_SCHEMA, *rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = with_clashing_columns(
            docs_df, "kept", "size", "key", "spans", "n_tokens"
        )
        docs_df = materialize(stage(spark, input_df, str(tmp_path)), name)
        stage_outputs[name] = docs_df.collect()
    filtered, deduplicated, masked, mixed, packed = stage_outputs.values()

    def count_by_id(rows):
        return Counter(row.doc_id for row in rows)

    for rows in (filtered, deduplicated, masked, mixed):
        assert tuple(rows[0].asDict()) == DOCUMENT_COLUMNS
    assert count_by_id(filtered) == Counter([*range(40), 1, 103, 104, 105, 106, None])
    assert (
        count_by_id(deduplicated)
        == count_by_id(masked)
        == Counter([*range(40), 104, 106, None])
    )
    [changed_row] = set(masked) - set(deduplicated)
    assert changed_row.text.endswith(
        "Write to [EMAIL] today."
    ) and changed_row.n_chars == len(changed_row.text)
    assert set(mixed) <= set(masked) and set(count_by_id(mixed).values()) == {1, 2}
    assert count_by_id(
        chunk for chunk in packed if chunk.doc_offset == 0
    ) == count_by_id(mixed)


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    frame(DOCS_WITH_METADATA_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rerun_resumes_after_completed_stages(spark, frame, tmp_path, monkeypatch):
    def run_pipeline(first_expr, second_expr):
        def make_select_stage(expr):
            return lambda spark, docs, sf_dir: docs.selectExpr(f"{expr} AS doc_id")

        stages = [
            ("first", make_select_stage(first_expr)),
            ("second", make_select_stage(second_expr)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "target")
        ).collect()

    frame("doc_id long", (1,)).write.parquet(str(tmp_path / "documents.parquet"))
    failing_expr = "int(raise_error('stopped'))"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id + 1", failing_expr)
    assert run_pipeline(failing_expr, "doc_id * 10") == [(20,)]
