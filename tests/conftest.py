"""Shared fixtures for the Spark session, test datasets and session settings."""

import os

import pytest

from tests import made_up
from tests.brute_force.tables import Tables
from tests.running import SPLIT_SETTINGS, session_settings
from tillstats.session import build_session, create_local_dataframe


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def split(spark):
    with session_settings(spark, SPLIT_SETTINGS):
        yield


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    """Run a test once with each group in a single task and once with groups split across tasks."""
    if request.param == "split":
        request.getfixturevalue("split")


@pytest.fixture
def frame(spark):
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return Tables(made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def small():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
