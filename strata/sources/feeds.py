"""Schemas and readers for the raw feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.storage import StoragePath

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
# Below this stored size, task startup takes longer than parsing the text.
_MIN_TASK_BYTES = 128 * 1024


@dataclass(frozen=True)
class Feed:
    """A feed stored at ``<data_dir>/<name>.parquet``, as a single file or a folder of files."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self._path(data_dir))

    def read_for_parsing(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like :meth:`read`, but repartition a feed that is too small to use all cores.

        Text compresses so well that a few megabytes can take a single task a long time to parse.
        """
        df = self.read(spark, data_dir)
        size_bytes = self.size_bytes(spark, data_dir)
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
        return (
            df.repartition(num_partitions)
            if num_partitions > 1 and size_bytes < num_cores * _ROW_GROUP_BYTES
            else df
        )

    def as_source(self, data_dir: str) -> str:
        """Return the source path for streaming the feed in place.

        The path is a glob, because a file stream accepts a single file only as a glob match.
        """
        return f"{data_dir}/{{{self.name}.parquet}}"

    def size_bytes(self, spark: SparkSession, data_dir: str) -> int:
        return StoragePath(spark, self._path(data_dir)).usage().size_bytes

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


_LANDING_SCHEMA = "line_id bigint, file_name string, raw_line string, batch_num int"

ORDER_FEED = Feed(
    "order_feed",
    """order_id bigint, order_time timestamp_ntz, customer_id bigint, amount double,
    region string, status string, batch_num int""",
)
ORDER_LANDING = Feed("order_landing", _LANDING_SCHEMA)
CDC_EVENTS = Feed(
    "cdc_events",
    """customer_id bigint, name string, city string, operation string, sequence_num bigint,
    event_time timestamp_ntz, batch_num int""",
)
CDC_LANDING = Feed("cdc_landing", _LANDING_SCHEMA)
SPEND_EVENTS = Feed(
    "spend_events",
    """event_id bigint, user_id bigint, amount double, event_time timestamp_ntz,
    arrived_at timestamp_ntz, batch_num int""",
)
KEYED_UPDATES = Feed(
    "keyed_updates", "id bigint, value bigint, sent_at timestamp_ntz, batch_num int"
)
KEYED_TARGET = Feed(
    "keyed_target",
    "id bigint, value bigint, ingested_at timestamp_ntz, updated_at timestamp_ntz",
)
SALES_RAW = Feed(
    "sales_raw",
    """sale_id bigint, customer_id bigint, product_id bigint, region string, amount double,
    sale_date timestamp_ntz, batch_num int""",
)
COMMIT_LOG = Feed(
    "commit_log",
    """table_id bigint, version bigint, committed_at timestamp_ntz, operation string,
    operation_metrics map<string,string>, user_name string""",
)
DATA_FILES = Feed(
    "data_files",
    """file_id bigint, table_id bigint, file_path string, partition_dir string, size_bytes bigint,
    num_rows bigint, written_at timestamp_ntz, added_version bigint, removed_version bigint,
    removed_at timestamp_ntz, min_region string, max_region string, min_customer_id bigint,
    max_customer_id bigint""",
)
RUN_EVENTS = Feed(
    "run_events",
    """event_id bigint, run_id bigint, table_id bigint, logged_at timestamp_ntz, event_type string,
    status string, input_table_id bigint, rows_written bigint, bytes_written bigint,
    expectations array<struct<name:string,passed:bigint,failed:bigint>>, message string""",
)

ALL_FEEDS = (
    ORDER_FEED,
    ORDER_LANDING,
    CDC_EVENTS,
    CDC_LANDING,
    SPEND_EVENTS,
    KEYED_UPDATES,
    KEYED_TARGET,
    SALES_RAW,
    COMMIT_LOG,
    DATA_FILES,
    RUN_EVENTS,
)
