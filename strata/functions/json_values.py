"""Strict parsers for JSON values that return null on a type mismatch.

Spark's JSON reader coerces the number 3 to the string "3", which would hide a type change. To
preserve types, every string in a line is prefixed before parsing. The parsers here expect that
prefixed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.rows import map_lookup

# No other JSON value starts with this letter.
STRING_PREFIX = "s"
_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'

# Timestamp format used by the feeds: 2024-03-01T08:15:00.250
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"

# Maps a value's first character to its JSON type. Numbers are handled separately.
_JSON_TYPES = {
    STRING_PREFIX: "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def prefix_strings(line: Column) -> Column:
    """Add ``STRING_PREFIX`` to every string, including field names. Invalid JSON stays invalid."""
    return F.regexp_replace(line, _STRING_PATTERN, f'"{STRING_PREFIX}$1')


def json_type(value: Column) -> Column:
    """Return the value's JSON type: string, number, boolean, object, array or null."""
    fallback_type = F.when(value.isNull(), "null").otherwise("number")
    return F.coalesce(map_lookup(_JSON_TYPES, F.substring(value, 1, 1)), fallback_type)


def as_integer(value: Column) -> Column:
    """Parse a 64-bit integer written without a fraction or exponent."""
    return value.try_cast("bigint")


def as_number(value: Column) -> Column:
    """Parse any number as a double. Spark returns a quoted infinity for values that overflow."""
    return F.btrim(value, F.lit('"')).try_cast("double")


def as_string(value: Column) -> Column:
    return F.when(value.startswith(STRING_PREFIX), F.substr(value, F.lit(2)))


def as_time(value: Column) -> Column:
    """Parse a string containing a valid timestamp with millisecond precision."""
    text = as_string(value)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
