"""Shared Spark session and fixtures for building and reading small test tables."""

from contextlib import chdir
from functools import partial

import pytest

from riskloom.operators.frames import create_literal_df
from riskloom.session import changed_settings, create_local_session
from riskloom.sources.lake import Lake
from tests import made_up_tables


def pytest_addoption(parser):
    parser.addoption(
        "--real-settings",
        action="store_true",
        help="also fit the models at their full size",
    )


def pytest_runtest_setup(item):
    if item.get_closest_marker("real_settings") and not item.config.getoption(
        "--real-settings"
    ):
        pytest.skip("needs --real-settings")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "ERROR",
    }
    # Start in a temp directory so that Python workers cannot import the package, like executors on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = create_local_session(8, "6g", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    """Return a directory of small synthetic input tables with a known signal and edge-case rows."""
    data_dir = tmp_path_factory.mktemp("tables")
    made_up_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the session configuration."""
    return partial(changed_settings, spark)


@pytest.fixture
def spread_out(configured):
    """Disable partition coalescing and automatic broadcast joins so that small tables execute like large ones."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(conf):
        yield
