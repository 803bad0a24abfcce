"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_HOT_KEY_ROWS = "spark.strata.minHotKeyRows"
MAX_BROADCAST_BYTES = "spark.strata.maxBroadcastBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each streaming run gets a new class loader and recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "strata", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library works the same on a session built elsewhere."""
    config = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the hot key row threshold, below which one task is faster than splitting the key."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS, "50000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a join side that the library hints for broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
