"""A sales table loaded incrementally from daily store files. A resent file replaces that store day's sales."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from tillstats.functions.formulas import derive, to_named_columns
from tillstats.operators.aggregation import summarize
from tillstats.plans.cleaning import clean_sales
from tillstats.schema import CLEAN_SALE_DDL, SALE_COLUMNS
from tillstats.session import run_concurrently
from tillstats.sources.delimited import REJECTION_DDL
from tillstats.sources.uploads import IS_EMPTY, parse_uploads, get_quarantined_lines
from tillstats.storage.incremental import (
    BATCH_ID,
    AppendTable,
    KeyedTable,
    partition_by_bucket,
    partition_by_week,
)
from tillstats.storage.scratch import materialize, materialize_sized, scratch_scope

STORE_DAY = ("report_store", "report_day")
_FILE_DDL = "report_store bigint, report_day date, file_id bigint"


def _get_latest_files(uploads: DataFrame) -> DataFrame:
    """Return each store day's latest non-empty file as an ``offered`` struct of ``received_at`` and ``file_id``."""
    non_empty_uploads = uploads.where(f"NOT {IS_EMPTY}").withColumnRenamed(
        "local_id", "report_store"
    )
    return summarize(
        non_empty_uploads, STORE_DAY, offered="max(struct(received_at, file_id))"
    )


def get_current_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each store and day, ignoring zero-byte files."""
    return uploads.join(
        _get_latest_files(uploads).select("offered.file_id"), "file_id", "left_semi"
    )


class StoreDayTable:
    """Sales from each store day's current file: the latest received, with ties broken by highest ``file_id``.

    A batch first appends the sales from its newer files, then commits by upserting ``current_files``.
    Readers see the previous state until the commit, so an interrupted batch is safe
    to retry. Unchanged store days are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._sales = AppendTable(
            spark, f"{path}/sales", f"{_FILE_DDL}, {CLEAN_SALE_DDL}", ["report_day"]
        )
        current_files_ddl = (
            f"{_FILE_DDL}, received_at timestamp_ltz, sales_batch bigint"
        )
        self.current_files = KeyedTable(
            spark,
            f"{path}/current_files",
            current_files_ddl,
            STORE_DAY,
            partition_by_week("report_day"),
        )
        quarantine_ddl = f"file_id bigint, {REJECTION_DDL}"
        quarantine_keys = ["file_id", "line_no"]
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            quarantine_ddl,
            quarantine_keys,
            partition_by_bucket("file_id"),
        )

    def apply(self, uploads: DataFrame) -> None:
        """Apply a batch of uploads. Zero-byte files and files no newer than the current one leave sales unchanged."""
        with scratch_scope(self.spark):
            parsed_lines, newer_files = run_concurrently(
                self.spark,
                lambda: materialize(parse_uploads(uploads)),
                lambda: materialize_sized(self._newer_files(uploads)),
            )
            run_concurrently(
                self.spark,
                lambda: (
                    self._replace_days(newer_files.frame, parsed_lines)
                    if newer_files.rows
                    else None
                ),
                lambda: self.quarantine.upsert(
                    self.quarantine.next_batch_id(),
                    get_quarantined_lines(uploads, parsed_lines),
                ),
            )

    def read(self) -> DataFrame:
        """Return the current sales. Filters prune partitions on ``report_day`` and row groups on ``report_store``."""
        current_files = self.current_files.read().withColumnRenamed(
            "sales_batch", BATCH_ID
        )
        return (
            self._sales.read()
            .join(current_files, [*STORE_DAY, BATCH_ID], "left_semi")
            .drop(BATCH_ID)
        )

    def _replace_days(self, newer_files: DataFrame, parsed_lines: DataFrame) -> None:
        valid_lines = parsed_lines.where("reason IS NULL").join(
            newer_files.select("file_id"), "file_id", "left_semi"
        )
        sales = clean_sales(
            valid_lines, [*STORE_DAY, "file_id", *SALE_COLUMNS], "line_no"
        )
        batch_id = self._sales.next_batch_id()
        self._sales.append(
            batch_id,
            sales.hint("rebalance", "report_day").sortWithinPartitions(
                *reversed(STORE_DAY)
            ),
        )
        self.current_files.upsert(
            self.current_files.next_batch_id(),
            derive(newer_files, sales_batch=f"{batch_id}L"),
        )

    def _newer_files(self, uploads: DataFrame) -> DataFrame:
        incoming_files = materialize(_get_latest_files(uploads))
        existing_files = self.current_files.read(keys_of=incoming_files).select(
            *STORE_DAY, *to_named_columns(held="struct(received_at, file_id)")
        )
        newer_files = incoming_files.join(
            existing_files, list(STORE_DAY), "left"
        ).where("held IS NULL OR offered > held")
        return newer_files.select(*STORE_DAY, "offered.*")


def split_into_arrival_batches(
    uploads: DataFrame, n_batches: int
) -> Iterator[DataFrame]:
    """Split a backlog of uploads into consecutive, equal-length ``received_at`` windows."""
    arrival_seconds = unix_seconds("received_at")
    min_arrival, max_arrival = uploads.agg(
        F.min(arrival_seconds), F.max(arrival_seconds)
    ).first()
    if min_arrival is not None:
        window_seconds = (max_arrival - min_arrival) // n_batches + 1
        for start in range(min_arrival, max_arrival + 1, window_seconds):
            window_start, window_end = (
                timestamp_seconds(lit(seconds))
                for seconds in (start, start + window_seconds)
            )
            yield uploads.where(
                (col("received_at") >= window_start) & (col("received_at") < window_end)
            )
