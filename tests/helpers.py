"""Helpers for setting up test data and comparing results."""

import io
import os
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.sources.feeds import ALL_FEEDS


def to_multiset(rows):
    """Convert the rows of a DataFrame or list to a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows if isinstance(rows, list) else rows.collect())
    )


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_size(df):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in sizes_df.collect())


def get_source_files(df):
    """Return the paths of the files that a DataFrame's rows are read from."""
    paths = df.select("_metadata.file_path").distinct().collect()
    return {Path(urlparse(path).path) for (path,) in paths}


def corrupt_files(files):
    """Overwrite files with zeros so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


class LandingZone:
    """A landing folder that tests write input batches to."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)

    def rows(self, batch_num, df):
        """Write a DataFrame as one Parquet file in the given batch and return its path."""
        file = self._new_file(batch_num, "parquet")
        pq.write_table(df.toArrow(), file)
        return file

    def lines(self, batch_num, *lines):
        self._new_file(batch_num, "json").write_text(
            "".join(f"{line}\n" for line in lines)
        )

    def _new_file(self, batch_num, suffix):
        folder = self.folder / f"batch_num={batch_num}"
        folder.mkdir(exist_ok=True)
        return folder / f"part-{len(os.listdir(folder))}.{suffix}"


def load_feeds_into_duckdb(data_dir, **results):
    """Return a DuckDB connection with each feed and given DataFrame registered by name."""
    connection = duckdb.connect()
    for feed in ALL_FEEDS:
        path = f"{data_dir}/{feed.name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {feed.name} AS FROM read_parquet('{files}')")
    for name, result_df in results.items():
        connection.register(name, result_df.toArrow())
    return connection


def scalar(connection, sql):
    [(value,)] = connection.sql(sql).fetchall()
    return value


def assert_same_result(connection, actual_sql, expected_sql):
    """Assert two queries return the same schema and rows, in any order, within float tolerance."""
    actual, expected = (
        connection.sql(sql).to_arrow_table() for sql in (actual_sql, expected_sql)
    )
    columns = [(field.name, field.type) for field in expected.schema]
    assert [(field.name, field.type) for field in actual.schema] == columns
    assert actual.num_rows == expected.num_rows

    float_cols = [name for name, dtype in columns if pa.types.is_floating(dtype)]
    exact_cols = [name for name, _ in columns if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            assert (
                actual.select(exact_cols).to_pylist()
                == expected.select(exact_cols).to_pylist()
            )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-6, err_msg=name
        )
