"""Tests for strict JSON Lines parsing. Inputs are synthetic and often intentionally malformed."""

import json
from datetime import datetime

import pytest

from strata.functions.json_values import as_integer, as_number, as_string, as_time
from strata.sources.json_lines import infer_field_types, parse_lines
from tests.helpers import to_multiset


@pytest.fixture
def lines(frame):
    return lambda *texts: frame("raw_line string", *[(text,) for text in texts])


def test_line_is_corrupt_unless_exactly_one_json_object(lines):
    valid_lines = ["{}", ' \t{"a":1}\r', '{"a":{"b":[1,{"c":"}"}]}}', '{"a":"text"}']
    non_object_lines = [
        None,
        "",
        "null",
        "1",
        '"a"',
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}x",
        "{}]",
        '{"a":1',
    ]
    invalid_json_lines = [
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
        '{},null],"end":""}',
    ]
    parsed_df = parse_lines(
        lines(*valid_lines, *non_object_lines, *invalid_json_lines), {"a": as_integer}
    )
    assert to_multiset(
        parsed_df.filter("NOT corrupt").select("raw_line")
    ) == to_multiset([(line,) for line in valid_lines])
    assert parsed_df.filter("corrupt AND a IS NULL").count() == len(
        non_object_lines
    ) + len(invalid_json_lines)


@pytest.mark.parametrize(
    ("reader", "accepted", "refused"),
    [
        (
            as_integer,
            {"7": 7, "-9223372036854775808": -(2**63), "9007199254740993": 2**53 + 1},
            ["7.0", "1e3", '"7"', "true", "9223372036854775808", "null", "[7]"],
        ),
        (
            as_number,
            {"7": 7.0, "0.1": 0.1, "-1e22": -1e22},
            ['"1.5"', '"NaN"', "true", "{}"],
        ),
        (as_string, {'""': "", r'"é\n"': "é\n", '"7"': "7"}, ["7", "false", '["a"]']),
        (
            as_time,
            {'"2024-03-10T02:30:00.250"': datetime(2024, 3, 10, 2, 30, 0, 250_000)},
            [
                '"2023-02-29T00:00:00.000"',
                '"2024-03-01 08:15:00.250"',
                '"2024-03-01"',
                "5",
            ],
        ),
    ],
)
def test_type_mismatch_yields_null_without_affecting_other_fields(
    lines, reader, accepted, refused
):
    expected = {
        f'{{"a":{text},"b":1}}': accepted.get(text) for text in [*accepted, *refused]
    }
    parsed_df = parse_lines(lines(*expected), {"a": reader, "b": as_integer})
    assert to_multiset(parsed_df) == to_multiset(
        [(line, False, value, 1) for line, value in expected.items()]
    )


def test_infers_types_of_top_level_fields_only(lines):
    types_df = infer_field_types(
        lines('{"a":1,"A":"1","b":{"c":1.5},"d":[],"e":null,"f":true}', "[1]")
    )
    assert dict(types_df.select("field_name", "json_type").collect()) == {
        "a": "number",
        "A": "string",
        "b": "object",
        "d": "array",
        "e": "null",
        "f": "boolean",
    }


def test_tolerates_duplicate_keys_in_nested_objects(lines):
    raw_df = lines('{"a":1,"b":{"c":1,"c":2},"d":[{"e":1,"e":1}],"f":"X"}')
    parsed_df = parse_lines(raw_df, {"a": as_integer, "b": as_string, "f": as_string})
    assert to_multiset(parsed_df.drop("raw_line")) == to_multiset(
        [(False, 1, None, "X")]
    )
    types = dict(infer_field_types(raw_df).select("field_name", "json_type").collect())
    assert types == {"a": "number", "b": "object", "d": "array", "f": "string"}


def test_preserves_quotes_and_backslashes_in_long_strings(lines):
    texts = ['say "s"', "\\", '\\"', "$1", '"\\' * 50_000]
    parsed_df = parse_lines(
        lines(*[json.dumps({"a": text}) for text in texts]), {"a": as_string}
    )
    assert to_multiset(parsed_df.select("a")) == to_multiset(
        [(text,) for text in texts]
    )


def test_double_overflow_parses_as_infinity(lines):
    assert parse_lines(lines('{"a":-1e999}'), {"a": as_number}).first().a == float(
        "-inf"
    )
