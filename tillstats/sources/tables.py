"""The four Parquet source tables for sales, read with their declared schemas."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstats.schema import MESSAGE_ID, ROW_NO, SALE_DDL
from tillstats.storage import files

MAX_BYTES_PER_BATCH = 64 * 1024**3


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as a file or folder named ``<name>.parquet``."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def is_in(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether ``data_dir`` has this table rather than raw files. Raise if it has only other tables."""
        if files.exists(spark, self.path(data_dir)):
            return True
        if files.glob_paths(spark, str(data_dir).rstrip("/"), "*.parquet"):
            raise FileNotFoundError(
                f"{data_dir} holds Parquet tables, but not {self.name}"
            )
        return False

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files. A backlog is processed in bounded micro-batches."""
        path = self.path(data_dir)
        if files.is_file(spark, path):
            # The file stream source requires a folder or a glob, so pass a single file as a glob.
            path = f"{posixpath.dirname(path)}/{{{posixpath.basename(path)}}}"
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
        )
        return spark.readStream.schema(self.schema).options(**rate_limit).parquet(path)


SALES = Table("ventas", f"{ROW_NO} bigint, {SALE_DDL}")
EXPORT_LINES = Table("ventas_csv", "file_id bigint, line_no bigint, line_text string")
UPLOADS = Table(
    "reportes_csv",
    "file_id bigint, local_id bigint, report_day date, received_at timestamp_ltz, file_bytes binary",
)
FEED = Table(
    "ventas_feed", f"{MESSAGE_ID} bigint, received_at timestamp_ltz, {SALE_DDL}"
)
