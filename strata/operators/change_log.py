"""Operations on a keyed change log, which records how each version changed each key.

An entry has the key columns, the value columns, an ``_action`` and a ``_version``. A key has at
most one entry per version, so a window over its entries is bounded by the number of versions,
regardless of how many source rows the key had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rows import holds, columns_except

ACTION = "_action"
VERSION = "_version"

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
# An insert or update written without reading the stored row.
UPSERT = "upsert"
# A tombstone for an absent key: no row changes, but older events must still be rejected.
IGNORE = "ignore"

_LIVE_ACTIONS = (INSERT, UPDATE, UPSERT)


def is_live(action: Column) -> Column:
    """Return whether a key exists after this action; false if the action is null."""
    return holds(action.isin(*_LIVE_ACTIONS))


def get_latest_entries(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest entry for each key, including deletes."""
    latest_entry = F.max_by(F.struct(*columns_except(log, *keys)), VERSION).alias(
        "_entry"
    )
    return (
        log.groupBy(*keys)
        .agg(latest_entry)
        .select(*keys, "_entry.*")
        .select(*log.columns)
    )


def get_live_rows(entries: DataFrame) -> DataFrame:
    return entries.filter(is_live(F.col(ACTION))).drop(ACTION, VERSION)


def live_rows_sql(log_query: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """Build a Spark SQL query for the current live rows of the log returned by ``log_query``."""
    return f"""SELECT {", ".join(f"entry.`{name}` AS `{name}`" for name in columns)}
        FROM (SELECT max_by(struct(*), {VERSION}) AS entry FROM ({log_query})
              GROUP BY {", ".join(f"`{key}`" for key in keys)})
        WHERE entry.{ACTION} IN {_LIVE_ACTIONS}"""


def row_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_version`` and ``old`` and ``new`` row images of each entry that changed a row.

    Each image is a struct, or null if the key did not exist at that point.
    """
    version_window = Window.partitionBy(*keys).orderBy(VERSION)
    return (
        log.select(*keys, VERSION, _row_image(log, keys).alias("new"))
        .withColumn("old", F.lag("new").over(version_window))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def net_changes(log: DataFrame, keys: Sequence[str], since_version: int) -> DataFrame:
    """Return keys whose latest row (``new``) differs from that at ``since_version`` (``old``)."""
    image = _row_image(log, keys)
    return (
        log.groupBy(*keys)
        .agg(
            _latest_value_as_of(image, since_version).alias("old"),
            F.max_by(image, VERSION).alias("new"),
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def change_kind() -> Column:
    """Classify the change from ``old`` to ``new`` as an insert, delete or update."""
    return (
        F.when(F.col("old").isNull(), INSERT)
        .when(F.col("new").isNull(), DELETE)
        .otherwise(UPDATE)
    )


def to_insert_entries(df: DataFrame) -> DataFrame:
    """Convert rows to insert entries for the initial load of an empty table."""
    return df.withColumn(ACTION, F.lit(INSERT))


def to_log_entries(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each pair of ``old`` and ``new`` row images to a log entry."""
    return changes.withColumns(
        {ACTION: change_kind(), "row": F.coalesce("new", "old")}
    ).select(*keys, "row.*", ACTION)


def to_change_feed(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten :func:`row_changes`: one row per insert or delete, and two per update."""

    def build_image(column: str, update_type: str) -> Column:
        change_type = F.when(change_kind() == UPDATE, update_type).otherwise(
            change_kind()
        )
        return F.struct(F.col(column).alias("row"), change_type.alias("_change_type"))

    images = F.array(
        build_image("old", "update_preimage"), build_image("new", "update_postimage")
    )
    return (
        changes.select(*keys, VERSION, F.explode(images).alias("_image"))
        .filter(F.col("_image.row").isNotNull())
        .select(
            *keys,
            "_image.row.*",
            "_image._change_type",
            F.col(VERSION).alias("_commit_version"),
        )
    )


def find_superseded_entries(
    log: DataFrame, keys: Sequence[str], through: int
) -> DataFrame:
    """Return entries superseded as of version ``through``, with their ``superseded_by`` version."""
    version_window = Window.partitionBy(*keys).orderBy(VERSION)
    return (
        log.filter(F.col(VERSION) <= through)
        .withColumn("superseded_by", F.lead(VERSION).over(version_window))
        .filter(F.col("superseded_by").isNotNull())
    )


def build_restore_entries(
    log: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Build entries that restore each key written after ``version`` to its state at the time."""
    value_columns = columns_except(log, *keys, ACTION, VERSION)
    was_live = is_live(F.col("_then")[ACTION])
    is_live_now = is_live(F.col("_now"))
    action = (
        F.when(was_live & is_live_now, UPDATE)
        .when(was_live, INSERT)
        .when(is_live_now, DELETE)
        .otherwise(IGNORE)
    )
    return (
        log.groupBy(*keys)
        .agg(
            _latest_value_as_of(F.struct(*value_columns, ACTION), version).alias(
                "_then"
            ),
            F.max_by(ACTION, VERSION).alias("_now"),
            F.max(VERSION).alias(VERSION),
        )
        .filter(F.col(VERSION) > version)
        .select(
            *keys,
            *[F.col("_then")[name].alias(name) for name in value_columns],
            action.alias(ACTION),
        )
    )


def _row_image(log: DataFrame, keys: Sequence[str]) -> Column:
    return F.when(
        is_live(F.col(ACTION)), F.struct(*columns_except(log, *keys, ACTION, VERSION))
    )


def _latest_value_as_of(value: Column, version: int) -> Column:
    return F.max_by(value, F.when(F.col(VERSION) <= version, F.col(VERSION)))
