"""SparkSession creation and utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstats.errors import InsufficientDataError

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The analysis plans and compiles many short jobs; these three settings reduce the per-job overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs don't require them and run in any classic session."""
    builder = SparkSession.builder.appName("tillstats").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derive_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session on the same SparkContext, with the current config of ``spark`` plus ``overrides``."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited_conf, **overrides}.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions, then raises the first failure with the others attached as notes. Callers may tolerate
    ``InsufficientDataError``, so it is raised only if no other type of error occurred.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    if failures := [error for future in futures if (error := future.exception())]:
        primary_error, *other_errors = sorted(
            failures, key=lambda error: isinstance(error, InsufficientDataError)
        )
        for other_error in other_errors:
            primary_error.add_note(f"Another action failed too: {other_error!r}")
        raise primary_error
    return [future.result() for future in futures]


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame on the driver to avoid recomputation. It must have a small, fixed row count."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
