"""The output folder for a job's result tables."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstats.session import run_concurrently
from tillstats.storage.scratch import get_checkpoint_folder

log = logging.getLogger(__name__)


class ResultFolder:
    """Named Parquet tables under one path. Each table is written once and never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, path: str | None = None
    ) -> "ResultFolder":
        """Return the folder at ``path``, defaulting to a new one for the job in the shared checkpoint folder."""
        path = (
            path
            or f"{get_checkpoint_folder(spark)}/tillstats-results/{job_name}-{uuid.uuid4().hex}"
        )
        log.info("Results of %s go to %s", job_name, path)
        return cls(spark, path)

    def path_of(self, name: str) -> str:
        """Return the path of the table or file ``name``."""
        return f"{self.path}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new table and return a DataFrame that reads it back."""
        path = self.path_of(name)
        df.write.partitionBy(*partition_by).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._tables[name] = stored.select(df.columns) if partition_by else stored
        return self._tables[name]

    def write_all(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Write independent tables concurrently. Pass a callable if building a table triggers Spark jobs."""

        def build_and_write(name: str) -> None:
            table = tables[name]
            self.write(name, table if isinstance(table, DataFrame) else table())

        run_concurrently(
            self.spark, *(partial(build_and_write, name) for name in tables)
        )

    def read(self, name: str) -> DataFrame:
        """Read the result table ``name``."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.path_of(name))
        return self._tables[name]
