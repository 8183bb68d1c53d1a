"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from functools import partial

import pytest

from tallymill.session import build_session
from tallymill.sources.catalog import lookup_table
from tests.rough_tables import write_dirty_tables
from tests.support import LARGE_SCALE_SPARK_CONF, settings, get_test_data_dir


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark():
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Cache generated code; otherwise codegen and compilation dominate the runtime of thousands of tiny jobs.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("tallymill tests", "local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(lookup_table, spark)


@pytest.fixture
def large_scale_paths(spark):
    with settings(spark, LARGE_SCALE_SPARK_CONF):
        yield


@pytest.fixture(scope="session")
def rough_tables(spark, tmp_path_factory):
    """Write the smallest test tables with injected nulls, duplicates, hot keys and edge-case values."""
    return write_dirty_tables(
        get_test_data_dir("sf0.001"), tmp_path_factory.mktemp("rough")
    )
