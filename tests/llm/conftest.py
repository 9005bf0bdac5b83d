"""Shared document and session-settings fixtures for the corpus tests."""

import os

import pytest

from tests.running import session_settings
from tillstats.session import create_local_dataframe

# Use tiny batches, several partitions and no broadcast joins so that every group is split across tasks and shards.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.tillstats.rowsPerTask": "5",
}


@pytest.fixture
def scattered(spark):
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        yield


@pytest.fixture(params=["together", "scattered"])
def any_layout(request):
    """Run a test once with default settings and once with rows split across small batches and partitions."""
    if request.param == "scattered":
        request.getfixturevalue("scattered")


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a (doc_id, text) DataFrame from a dict or from pairs."""

    def create_documents(rows):
        pairs = rows.items() if isinstance(rows, dict) else rows
        return create_local_dataframe(
            spark, pairs, "doc_id bigint, text string"
        ).coalesce(3)

    return create_documents


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
