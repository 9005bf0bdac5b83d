"""Helpers for listing folders and for reading and writing small text files on any Hadoop file system."""

import json
import re
import uuid
from collections.abc import Iterable
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_LINES_PER_WRITE = 1000
_PATHS_PER_TASK = 5000


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file of ``df``. Spark's listing is parallelized within the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.sc().parallelize(
        paths, paths.size() // _PATHS_PER_TASK + 1, jvm.scala.reflect.ClassTag.AnyRef()
    )
    dataset = spark._jsparkSession.createDataset(
        paths_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("file_path")


class TemporaryFolder:
    """A new, uniquely named folder in ``parent``, deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/tillstats-scratch-{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Create or overwrite a UTF-8 file, writing ``lines`` in chunks to limit memory use."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path)
    try:
        for chunk in batched(lines, _LINES_PER_WRITE):
            stream.write("".join(f"{line}\n" for line in chunk).encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically, so readers never see a partial file."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_lines(spark, temp_path, [json.dumps(content, ensure_ascii=False, indent=2)])
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(_locate(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not publish {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))
