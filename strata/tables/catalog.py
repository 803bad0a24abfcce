"""Register tables in the Spark catalog so that ``spark.table`` and SQL can read them."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from strata.storage import StoragePath

# Table property keys for the qualified name (schema.table) and description in the catalog.
NAME = "name"
COMMENT = "comment"

_LOCATION = "location"
_QUALIFIED_NAME = re.compile(r"\w+\.\w+", re.ASCII)


def publish_view(
    root: StoragePath, query: str, properties: Mapping[str, object]
) -> None:
    """Create or replace a catalog view over a table's files, creating the schema if needed.

    A view is used because it can be replaced atomically and owns no files.
    """
    _create_schema(properties[NAME], root)
    properties_sql = ", ".join(
        f"{_quote_literal(f'strata.{key}')} = {_quote_literal(json.dumps(value))}"
        for key, value in {**properties, _LOCATION: root.uri}.items()
    )
    root.spark.sql(
        f"""CREATE OR REPLACE VIEW {properties[NAME]} COMMENT {_quote_literal(properties.get(COMMENT, ""))}
        TBLPROPERTIES ({properties_sql}) AS {query}"""
    )


def is_qualified_name(text: str) -> bool:
    return _QUALIFIED_NAME.fullmatch(text) is not None


def get_table_path(spark: SparkSession, name: str) -> str:
    """Return the location of the versioned table registered as ``name``."""
    properties_df = spark.sql(f"SHOW TBLPROPERTIES {_checked(name)}")
    location_row = properties_df.filter(f"key = 'strata.{_LOCATION}'").first()
    if location_row is None:
        raise FileNotFoundError(f"{name} is not a versioned table")
    return json.loads(location_row.value)


def _create_schema(name: str, root: StoragePath) -> None:
    schema = _checked(name).partition(".")[0]
    parent_uri = root.uri.rpartition("/")[0]
    root.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_literal(parent_uri)}"
    )


def _checked(name: str) -> str:
    if not is_qualified_name(name):
        raise ValueError(f"a table name has the form schema.table, not {name!r}")
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
