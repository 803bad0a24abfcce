"""Tests for license notice detection in synthetic text, including near misses."""

import pytest

from strata.llm import queries
from strata.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES, LicenseTemplate
from strata.llm.licenses import LicenseScanner, scan_licenses
from tests.helpers import to_multiset
from tests.llm.texts import (
    DOCS_SCHEMA,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(TEMPLATES, LICENSE_KEYWORDS, min_similarity=0.7)
    return lambda text: scanner.scan(text.encode())


def get_license_text(license_id):
    return next(
        template.wording for template in TEMPLATES if template.license == license_id
    )


def test_identifies_each_template_inside_block_comment(scan):
    for license_id, template_text in TEMPLATES:
        commented = template_text.upper().replace("\n", "\n * ")
        notices = scan(
            f"{generate_prose(80, 1)}\n/* {commented} */\n{generate_prose(80, 2)}"
        )
        assert [(n.license, n.similarity) for n in notices] == [
            (license_id, 1.0)
        ], template_text


@pytest.mark.parametrize(
    "gap", ["\n", "  ", "\xa0", "\r\n * ", "\n" + " " * 300], ids=range(5)
)
def test_detects_each_template_regardless_of_whitespace(scan, gap):
    for license_id, template_text in TEMPLATES:
        words = template_text.split()
        single_gap_variants = [
            " ".join(words[:n]) + gap + " ".join(words[n:])
            for n in range(1, len(words))
        ]
        for variant in (*single_gap_variants, gap.join(words)):
            notices = scan(f"{generate_prose(80, 1)} {variant} {generate_prose(80, 2)}")
            assert [(n.license, n.similarity) for n in notices] == [
                (license_id, 1.0)
            ], variant


def test_reworded_notice_reports_missing_and_added_words(scan):
    reworded = (
        get_license_text("MIT")
        .replace("any person", "anybody")
        .replace("hereby", "now hereby")
    )
    text = f"😀 {reworded}"
    [notice] = scan(text)
    assert (notice.missing, notice.added) == (["any", "person"], ["now", "anybody"])
    assert text[notice.start : notice.end] == reworded.removesuffix(":")
    assert notice.saved_bytes > 100


@pytest.mark.parametrize(
    "text",
    [
        "This work is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the Acme License.",
        "She studied at MIT and has a driving license.",
        "Some rights reserved seats.",
        get_license_text("MIT").replace("hereby granted", "hereby not granted"),
        get_license_text("MIT").replace("and/or sell", ""),
    ],
    ids=range(7),
)
def test_ignores_similar_text_with_different_meaning(scan, text):
    assert scan(text) == []
    [notice] = scan(f"{text} Thanks for reading. All rights reserved.")
    assert notice.license == "All-Rights-Reserved"


def test_detects_all_adjacent_notices(scan):
    parts = [
        get_license_text("BSD-2-Clause"),
        get_license_text("BSD-3-Clause"),
        "Released under CC BY-NC 4.0.",
    ]
    notices = scan("\n".join(parts + ["All rights reserved."] * 300))
    expected = ["BSD-2-Clause", "BSD-3-Clause", "CC-BY-NC-4.0"] + [
        "All-Rights-Reserved"
    ] * 300
    assert [notice.license for notice in notices] == expected


def test_handles_edge_case_rows_and_custom_templates(frame):
    template = LicenseTemplate("House", "For use within the house only")
    docs = [
        (1, None),
        (2, ""),
        *[(None, f"{generate_prose(100_000, 1)} {template.wording}")] * 2,
    ]
    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, *docs), "notices", "licenses", "license"
    )
    result_df = scan_licenses(docs_df, [template], ["house"]).selectExpr(
        "doc_id", "concat_ws('', licenses)"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, ""), (2, ""), (None, "House"), (None, "House")]
    )
    assert scan_licenses(frame(DOCS_SCHEMA)).count() == 0


def test_license_scan_matches_substring_search_on_sample_data(spark, sample_feeds):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "general public license",
        "MIT": "mit license",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(name for name in phrases if phrases[name] in row["text"].lower()),
        )
        for row in read_parquet_rows(sample_feeds, "documents")
    ]
    assert any(names for _, names in expected)
    result_df = queries.license_scan(spark, sample_feeds)
    assert to_multiset(result_df.select("doc_id", "licenses")) == to_multiset(expected)
