from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from lexishard.operators import encoding
from tests import odd_tables
from tests.by_hand import InMemoryTables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that the jobs are run on",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def given(request):
    return InMemoryTables(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale"))
    )


@pytest.fixture(scope="session")
def medium():
    return InMemoryTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large():
    return InMemoryTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def joined_vocabulary(monkeypatch):
    """Force the join path by treating every vocabulary as too large to broadcast."""
    monkeypatch.setattr(encoding, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(encoding, "HOT_SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(encoding, "HOT_ENTRIES", 20)


@pytest.fixture(params=["broadcast", "joined"])
def either_vocabulary(request):
    if request.param == "joined":
        request.getfixturevalue("joined_vocabulary")


@pytest.fixture(scope="session")
def odd(given, tmp_path_factory):
    return InMemoryTables(
        odd_tables.write(
            tmp_path_factory.mktemp("odd"), given.folder, odd_tables.ROWS_BY_TABLE
        )
    )


@pytest.fixture(scope="session")
def empty(given, tmp_path_factory):
    empty_tables = dict.fromkeys(odd_tables.ROWS_BY_TABLE, [])
    return InMemoryTables(
        odd_tables.write(tmp_path_factory.mktemp("empty"), given.folder, empty_tables)
    )


@pytest.fixture(params=["given", "odd", "empty"])
def tables(request):
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
