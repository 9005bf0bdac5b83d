"""Helpers for running queries with Spark configuration overrides."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from tests.comparing import collect_records
from tillstats.cli import get_query_registry
from tillstats.settings import ROWS_PER_TASK_SETTING

QUERIES = get_query_registry()
# Force large-table code paths on small inputs: most groups exceed the per-task row limit and auto-broadcast is off.
SPLIT_SETTINGS = {ROWS_PER_TASK_SETTING: 40, "spark.sql.autoBroadcastJoinThreshold": -1}


@contextmanager
def session_settings(spark, settings):
    """Temporarily override settings on the shared Spark session, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def prefetch_query_results(
    request, spark, data_dir, settings=None
) -> dict[str, Future]:
    """Run the queries needed by the selected tests and return their futures, keyed by query name.

    Query names come from the ``name`` parameter of each selected test that uses the requesting fixture.
    Planning dominates the runtime on tiny tables, so running a few queries concurrently is much faster.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )

    def run_query(name):
        return collect_records(QUERIES[name](spark, data_dir))

    with session_settings(spark, settings or {}), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (item.callspec.params["name"] for item in test_items)
        }
