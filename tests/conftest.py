"""Fixtures for the Spark session, test data and config that forces the large-data code paths."""

import os

import pytest

from statloom.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    build_session,
    temporary_settings,
)
from tests import odd_tables
from tests.support import write_tables

# Disable broadcasts and partition coalescing, and make most groups exceed the per-task row limit.
LARGE_DATA_CONF = {
    MAX_BROADCAST_BYTES: "0",
    MAX_GROUP_ROWS: "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
