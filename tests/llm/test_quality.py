"""Tests for line-level quality rules and document filtering.

All texts are synthetic, and many are deliberately low quality.
"""

import duckdb
import pytest

from strata.llm import queries
from strata.llm.quality import assess_quality
from strata.llm.queries_sql import TEXT_METRICS
from tests.helpers import assert_same_result, to_multiset, get_query_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
)

# Maps each line to the first rule it fails, or None if it passes all rules.
LABELED_LINES = {
    "Home | Products | About | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "Read more...": "navigation",
    "This site uses cookies. See our Privacy Policy.": "boilerplate",
    "BUY!! NOW!! CHEAP!!": "noisy_punctuation",
    "best### deals$$$ ever%%% here.": "noisy_punctuation",
    "posted in garden and tools": "no_sentence",
    "It costs $5 & ships today! Really? Yes!": None,
    'She said: "Come home."': None,
    "今天天气很好。": None,
    "A sentence ends here. The next is cut sh": None,
    f"Lawyers wrote the privacy policy. {generate_prose(40, 1)}": None,
}


def test_removes_line_and_reports_first_failed_rule(frame):
    for row in assess_quality(frame(DOCS_SCHEMA, *enumerate(LABELED_LINES))).collect():
        failed_rules = [
            rule for rule, lines in row.failed_lines.asDict().items() if lines
        ]
        assert failed_rules == [
            rule for rule in [LABELED_LINES[row.text]] if rule
        ], row.text
        assert row.clean_text == ("" if failed_rules else row.text)


def test_rejects_document_when_too_short_or_too_much_text_is_removed(frame):
    body = generate_prose(60, 1)
    menu = "Home | Shop | Help"
    keywords = generate_prose(60, 2).replace(".", "")
    texts = [f"{menu}\n{body}\n\n{menu}", f"{body}\n{keywords}", generate_prose(49, 3)]
    results = (
        assess_quality(frame(DOCS_SCHEMA, *enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in results] == [False, False, True]
    assert [row.kept for row in results] == [True, False, False]
    assert results[0].clean_text == results[1].clean_text == body
    assert results[0].lost_share == pytest.approx(
        2 * len(menu) / (len(body) + 2 * len(menu))
    )


def test_metrics_match_reference_sql_for_edge_cases(
    spark, frame, sample_feeds, tmp_path
):
    half_repeated = " ".join(["a"] * 25) + " " + generate_prose(25, 1)
    edge_cases = [
        None,
        "",
        " \n\t\n \n",
        "x\nx\n\nx \nx\r",
        "😀 b\x0bc\x1c <&>",
        "a a a",
        "a a a a",
    ]
    long_texts = [
        half_repeated,
        "a " + half_repeated,
        generate_prose(30_000, 2),
        "again and again\n" * 5000,
    ]
    texts = [
        *edge_cases,
        *long_texts,
        *(row["text"] for row in read_parquet_rows(sample_feeds, "documents")),
    ]
    docs_df = frame(DOCS_SCHEMA, *enumerate(texts))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    connection.register("result", queries.quality_rules(spark, str(tmp_path)).toArrow())
    metric_columns = ", ".join(connection.sql(TEXT_METRICS).columns)
    assert_same_result(connection, f"SELECT {metric_columns} FROM result", TEXT_METRICS)


def test_filter_results_match_labels(spark, sample_feeds):
    labels_df = spark.read.parquet(f"{sample_feeds}/labels.parquet")
    metrics_df = queries.quality_rules(spark, sample_feeds)
    joined_df = metrics_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert set(to_multiset(joined_df.select("quality", "kept"))) == {
        (0, False),
        (1, True),
    }


def test_handles_duplicate_rows_null_ids_and_clashing_columns(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        (None, generate_prose(60, 1)),
        (None, generate_prose(60, 1)),
        (1, None),
    )
    result_df = assess_quality(
        with_clashing_columns(docs_df, "kept", "n_words", "_lines", "line")
    )
    assert to_multiset(
        result_df.select("doc_id", "n_words", "kept", "line")
    ) == to_multiset(
        [(None, 60, True, "clash"), (None, 60, True, "clash"), (1, 0, False, "clash")]
    )
    assert assess_quality(frame(DOCS_SCHEMA)).count() == 0


def test_filter_evaluates_each_line_once_without_shuffle(spark, sample_feeds):
    docs_df = spark.read.parquet(f"{sample_feeds}/documents.parquet")
    plan = get_query_plan(assess_quality(docs_df).filter("kept").select("clean_text"))
    assert (plan.count("lorem ipsum"), plan.count(") ArrowEvalPython")) == (1, 1)
    assert "Exchange" not in plan
