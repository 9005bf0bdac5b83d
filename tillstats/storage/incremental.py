"""Incrementally maintained Parquet tables with idempotent batch writes.

Each batch is written to a new folder, which becomes visible only once a commit log entry references it. Nothing
is rewritten in place, so a crash cannot lose rows or expose a partial batch. Log entries are numbered
sequentially, so the latest is found without listing the log. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tillstats.functions.formulas import derive
from tillstats.operators.joins import null_safe_join
from tillstats.session import create_local_dataframe
from tillstats.storage import files

BATCH_ID = "batch_id"
VERSIONS_PER_PARTITION = 16
MIN_BUCKETS = 16


def partition_by_bucket(key: str, num_buckets: int = MIN_BUCKETS) -> str:
    """Return a partition expression that hashes ``key`` into one of ``num_buckets`` buckets."""
    return f"pmod(xxhash64({key}), {num_buckets})"


def partition_by_day(date_col: str) -> str:
    """Return a partition expression for days since the Unix epoch, which is null for a null date."""
    return f"unix_date({date_col})"


def partition_by_week(date_col: str) -> str:
    """Like :func:`partition_by_day`, but with seven days per partition, for tables with few rows per day."""
    return f"({partition_by_day(date_col)} div 7)"


class _LoggedTable:
    """Base class that manages a table's commit log and batch folders."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._entries_seen = 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed. Assumes batch IDs arrive in ascending order."""
        return batch_id < self.next_batch_id()

    def next_batch_id(self) -> int:
        """Return the next batch ID, for writers that do not get one from a streaming query."""
        return self._latest_entry().get(BATCH_ID, -1) + 1

    def _entry_path(self, index: int) -> str:
        return f"{self.path}/_log/{index:012d}.json"

    def _count_entries(self) -> int:
        """Count the log entries by exponential search from the last known count."""
        count, step = self._entries_seen, 1
        while step:
            if files.exists(self.spark, self._entry_path(count + step - 1)):
                count, step = count + step, step * 2
            else:
                step //= 2
        self._entries_seen = count
        return count

    def _latest_entry(self) -> dict:
        count = self._count_entries()
        return files.read_json(self.spark, self._entry_path(count - 1)) if count else {}

    def _commit(self, batch_id: int, **entry) -> None:
        files.publish_json(
            self.spark,
            self._entry_path(self._count_entries()),
            {BATCH_ID: batch_id, **entry},
        )

    def _write(self, batch_id: int, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"commit={batch_id:012d}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(
                self.spark, [], f"{self.schema}, {BATCH_ID} bigint"
            )
        return (
            self.spark.read.schema(f"{self.schema}, commit string")
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{folder}" for folder in folders))
            .selectExpr(
                *self.columns, f"bigint(substring_index(commit, '-', 1)) AS {BATCH_ID}"
            )
        )


class AppendTable(_LoggedTable):
    """An append-only table that commits each batch exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partition_by = list(partition_by)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df``, unless the batch is already committed."""
        if not self.has_batch(batch_id):
            self._commit(
                batch_id,
                folder=self._write(
                    batch_id, df.select(self.columns), self.partition_by
                ),
            )

    def read(self) -> DataFrame:
        """Return all committed rows, each with the ``batch_id`` that appended it."""
        paths = map(self._entry_path, range(self._count_entries()))
        return self._read(
            [files.read_json(self.spark, path)["folder"] for path in paths]
        )


class KeyedTable(_LoggedTable):
    """A table with one current row per key, partitioned by ``part``, an integer SQL expression over its keys.

    A batch writes only the rows it changes and reads only the partitions that contain its keys. A partition
    that reaches ``VERSIONS_PER_PARTITION`` folders is compacted into the next batch; others are not rewritten.
    The partition expression is fixed by the table's first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: str,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.values = [name for name in self.columns if name not in self.keys]
        self._first_formula = f"nvl({part}, 0)"

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return current rows, optionally filtered to the keys in ``keys_of``, which must determine the partition."""
        versions = self._versions(keys_of)
        if keys_of is not None:
            join_keys = [key for key in self.keys if key in keys_of.columns]
            versions = null_safe_join(
                versions, keys_of.select(join_keys).distinct(), join_keys, "left_semi"
            )
        return (
            self._latest(versions)
            if self._count_entries() > 1
            else versions.drop(BATCH_ID)
        )

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. ``df`` should be materialized."""
        return null_safe_join(
            df, self._versions(df).select(self.keys), self.keys, "left_anti"
        )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, unless the batch is already committed."""
        if self.has_batch(batch_id):
            return
        partition_expr, partitions = self._layout()
        df = df.select(self.columns)
        if to_compact := [
            partition
            for partition, folders in partitions.items()
            if len(folders) >= VERSIONS_PER_PARTITION
        ]:
            existing = self._read(
                [
                    folder
                    for partition in to_compact
                    for folder in partitions.pop(partition)
                ]
            )
            df = self._latest(
                existing.unionByName(df.withColumn(BATCH_ID, lit(batch_id)))
            )
        commit_folder = self._write(
            batch_id,
            derive(df, part=partition_expr).hint("rebalance", "part"),
            ["part"],
        )
        for path in files.glob_paths(
            self.spark, f"{self.path}/{commit_folder}", "part=*"
        ):
            partition = path.rpartition("=")[2]
            partitions.setdefault(partition, []).append(
                f"{commit_folder}/part={partition}"
            )
        self._commit(batch_id, formula=partition_expr, parts=partitions)

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Add ``increments`` to the stored values of their keys, unless the batch is already committed."""
        combined = increments.select(self.columns).unionByName(
            self.read(keys_of=increments)
        )
        self.upsert(
            batch_id,
            combined.groupBy(self.keys).agg(
                *(F.sum(name).alias(name) for name in self.values)
            ),
        )

    def superseded_folders(self) -> list[str]:
        """List the folders made obsolete by compaction or batch retries, for a retention policy to expire."""
        entry = self._latest_entry()
        active = {
            folder for folders in entry.get("parts", {}).values() for folder in folders
        }
        next_commit_prefix = f"commit={entry.get(BATCH_ID, -1) + 1:012d}"
        folder_paths = {
            "/".join(path.split("/")[-2:]): path
            for path in files.glob_paths(self.spark, self.path, "*/part=*")
        }
        return [
            path
            for folder, path in folder_paths.items()
            if folder not in active and folder < next_commit_prefix
        ]

    def _layout(self) -> tuple[str, dict[str, list[str]]]:
        """Return the partition expression and the active folders of each partition."""
        entry = self._latest_entry()
        return entry.get("formula", self._first_formula), entry.get("parts", {})

    def _versions(self, keys_of: DataFrame | None) -> DataFrame:
        partition_expr, partitions = self._layout()
        to_read = partitions.keys()
        if partitions and keys_of is not None:
            # Safe to collect: the number of partitions is bounded by the date range or the bucket count.
            to_read = to_read & {
                str(row[0])
                for row in keys_of.selectExpr(partition_expr).distinct().collect()
            }
        return self._read(
            [folder for partition in to_read for folder in partitions[partition]]
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_version = F.max(struct(BATCH_ID, *self.values)).alias("newest")
        return (
            versions.groupBy(self.keys)
            .agg(latest_version)
            .select(*self.keys, "newest.*")
            .select(self.columns)
        )
