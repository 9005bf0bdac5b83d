"""Intermediate tables in the cluster's shared checkpoint folder.

A step that reads the same rows more than once materializes them here as Parquet first. Unlike a cache,
a materialized table survives executor loss, truncates the lineage and is read with Parquet column pruning.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession

from tillstats.functions.formulas import to_named_columns, quoted
from tillstats.settings import get_broadcast_threshold
from tillstats.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[tuple[str, str], str] = {}
_folder_lock = threading.RLock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstats-"))
            folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _folder_lock:
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = files.TemporaryFolder(spark, parent).path
    return _scratch_folders[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this scope on exit. Results must be written before the scope ends."""
    folder = files.TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads it back.

    The table lasts until the enclosing :func:`scratch_scope` exits or, without one, until the application ends.
    The result is bound to the ``reader`` session, which defaults to the session of ``frame``.
    """
    spark = reader or frame.sparkSession
    path = f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its row count and on the bytes in its string columns."""

    frame: DataFrame
    rows: int
    text_bytes: int

    @property
    def bytes(self) -> int:
        """The estimated size in Spark's row format: 8 bytes per field, a null bitmap per row, and string data."""
        return self.rows * 8 * (len(self.frame.columns) + 1) + self.text_bytes

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def derived(self, frame: DataFrame) -> "Sized":
        """Reuse these bounds for a DataFrame derived from this one without adding rows or string data."""
        return replace(self, frame=frame)


def materialize_sized(frame: DataFrame) -> Sized:
    """Like :func:`materialize`, but also collect size metrics during the write. The schema must be flat."""
    length_exprs = [
        f"nvl(octet_length({quoted(name)}), 0)"
        for name, dtype in frame.dtypes
        if dtype == "string"
    ]
    observation = Observation()
    metrics = to_named_columns(
        rows="count(*)", text_bytes=f"nvl(sum({' + '.join(['0L', *length_exprs])}), 0)"
    )
    materialized = materialize(frame.observe(observation, *metrics))
    return Sized(materialized, **observation.get)
