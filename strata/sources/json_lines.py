"""Parse JSON lines (one object per line) into typed columns without dropping malformed lines."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json_values import (
    STRING_PREFIX,
    as_string,
    json_type,
    prefix_strings,
)
from strata.sources.landing import RAW_LINE

CORRUPT = "corrupt"

FieldParser = Callable[[Column], Column]

_PARSED_OBJECT = "_object"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_lines(
    lines_df: DataFrame, field_parsers: Mapping[str, FieldParser]
) -> DataFrame:
    """Add a ``corrupt`` flag and one column for each requested top-level field.

    Fields are parsed independently, so a type mismatch in one does not affect the others. A line
    that is not exactly one JSON object is flagged as corrupt and all its fields are null.
    """
    fields_ddl = ", ".join(f"`{STRING_PREFIX}{name}`: string" for name in field_parsers)
    parsed = F.col(_PARSED_OBJECT)
    return _with_parsed_object(lines_df, f"struct<{fields_ddl}>").select(
        *lines_df.columns,
        parsed.isNull().alias(CORRUPT),
        *[
            parser(parsed[STRING_PREFIX + name]).alias(name)
            for name, parser in field_parsers.items()
        ],
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Return one row per line and top-level field, with ``field_name`` and ``json_type``."""
    field_types = F.transform(
        F.map_entries(_PARSED_OBJECT),
        lambda field: F.struct(
            as_string(field["key"]).alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    parsed_df = _with_parsed_object(lines_df, "map<string, string>")
    return parsed_df.select(*lines_df.columns, F.inline(F.array_distinct(field_types)))


def _with_parsed_object(lines_df: DataFrame, object_type: str) -> DataFrame:
    """Add a column with the parsed JSON object, or null if the line is malformed.

    Spark stops parsing after the first value and would accept ``{} junk``. Wrapping the line in a
    larger document forces it to parse the entire line. The wrapper ends with a random token, so a
    line cannot bypass validation by closing the wrapper itself.
    """
    token = uuid.uuid4().hex
    line = prefix_strings(F.col(RAW_LINE))
    document = F.concat(F.lit('{"values":['), line, F.lit(f',null],"end":"{token}"}}'))
    schema = f"values array<{object_type}>, end string, unreadable string"
    parsed = F.col(_PARSED_OBJECT)
    is_fully_parsed = (parsed["end"] == token) & parsed["unreadable"].isNull()
    return lines_df.withColumn(
        _PARSED_OBJECT, F.from_json(document, schema, _STRICT_JSON_OPTIONS)
    ).withColumn(
        _PARSED_OBJECT,
        F.when(is_fully_parsed & (F.size(parsed["values"]) == 2), parsed["values"][0]),
    )
