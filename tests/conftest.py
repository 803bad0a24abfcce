import os

import pytest

from strata.session import (
    MAX_BROADCAST_BYTES,
    MIN_HOT_KEY_ROWS,
    build_session,
    overridden,
)
from strata.sources.literals import create_literal_df
from tests import odd_feeds
from tests.helpers import LandingZone

# Force small test data through the large-table code paths: hot key splitting and no broadcasts.
LARGE_DATA_CONF = {
    MIN_HOT_KEY_ROWS: "8",
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "strata-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST and a half-hour UTC offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that skew is visible in small test data."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_feeds():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_feed_folder(tmp_path_factory):
    return odd_feeds.write(tmp_path_factory.mktemp("odd"), rows=400)


@pytest.fixture
def odd_feeds_as_if_huge(odd_feed_folder, as_if_huge):
    return odd_feed_folder


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return odd_feeds.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["sample_feeds", "odd_feeds_as_if_huge", "empty_feeds"])
def data_dir(request):
    return request.getfixturevalue(request.param)
