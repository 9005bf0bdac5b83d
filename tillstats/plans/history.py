"""Sales history table: incremental merges and reconciliation with the till feed."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tillstats.operators.aggregation import summarize
from tillstats.operators.reconcile import find_mismatches
from tillstats.plans.cleaning import FINGERPRINT_COLUMNS, FINGERPRINT_DDL, clean_sales
from tillstats.schema import (
    AMOUNT,
    CLEAN_SALE_DDL,
    DAY,
    MESSAGE_ID,
    ROW_NO,
    SALE_COLUMNS,
    STORE,
    TIME,
    UNITS,
)
from tillstats.session import run_concurrently, create_local_dataframe
from tillstats.storage import files
from tillstats.storage.incremental import KeyedTable
from tillstats.storage.scratch import materialize, scratch_scope

# Totals within half a cent are treated as equal.
RECONCILE_TOLERANCE = 0.005
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _collect_sale_dates(sales: DataFrame) -> list[datetime.date | None]:
    """Return the distinct sale dates, with None for undated sales. Low cardinality makes them safe to collect."""
    return [row[DAY] for row in sales.select(DAY).distinct().collect()]


class SalesHistory:
    """Deduplicated valid sales in a plain Parquet table partitioned by sale date, plus a ``daily_totals`` table.

    Each sale is stored with a fingerprint of its raw column values. A merge appends only sales whose
    fingerprint is not already in their partition, so it is idempotent and safe to retry after a partial failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._sales_path = f"{path}/sales"
        totals_schema = f"{DAY} date, history_rows bigint, inserted_rows bigint, total_amount double"
        self.daily_totals = KeyedTable(
            spark, f"{path}/daily_totals", totals_schema, [DAY], f"year({DAY})"
        )

    def read(self, days: Sequence[datetime.date | None] | None = None) -> DataFrame:
        """Read the stored sales. If ``days`` is given, only those partitions are listed and read.

        ``from_feed`` is true for sales inserted by :meth:`merge` and false for those inserted by :meth:`load`.
        """
        partition_paths = files.glob_paths(self.spark, self._sales_path, f"{DAY}=*")
        if days is not None:
            partition_values = {str(day or _NULL_PARTITION_VALUE) for day in days}
            partition_paths = [
                path
                for path in partition_paths
                if path.rpartition("=")[2] in partition_values
            ]
        schema = f"{FINGERPRINT_DDL}, {CLEAN_SALE_DDL}, from_feed boolean, {DAY} date"
        if not partition_paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._sales_path)
            .parquet(*partition_paths)
        )

    def load(self, raw_sales: DataFrame) -> None:
        """Load an extract of historical sales."""
        with scratch_scope(self.spark):
            self._insert(raw_sales, ROW_NO, from_feed=False)

    def merge(self, messages: DataFrame) -> None:
        """Insert new sales from the feed into their sale date partitions, however late they arrive."""
        with scratch_scope(self.spark):
            self._insert(messages, MESSAGE_ID, from_feed=True)

    def _insert(self, raw_sales: DataFrame, key: str, from_feed: bool) -> None:
        sales = clean_sales(raw_sales, [*FINGERPRINT_COLUMNS, *SALE_COLUMNS], key).drop(
            key
        )
        incoming_sales = sales.withColumns(
            {"from_feed": lit(from_feed), DAY: to_date(TIME)}
        )
        days = None
        # Skip materialization and the anti join when there is no history to deduplicate against.
        if files.glob_paths(self.spark, self._sales_path, f"{DAY}=*"):
            incoming_sales = materialize(incoming_sales)
            days = _collect_sale_dates(incoming_sales)
            incoming_sales = incoming_sales.join(
                self.read(days), list(FINGERPRINT_COLUMNS), "left_anti"
            )
        # Rebalance to avoid small files while still letting multiple tasks write a large partition.
        incoming_sales.hint("rebalance", DAY).write.mode("append").partitionBy(
            DAY
        ).parquet(self._sales_path)

        # Recompute totals for every date in the batch, so a retry completes a merge that failed after the append.
        totals = summarize(
            self.read(days),
            [DAY],
            history_rows="count_if(NOT from_feed)",
            inserted_rows="count_if(from_feed)",
            total_amount=f"sum({AMOUNT})",
        )
        self.daily_totals.upsert(
            self.daily_totals.next_batch_id(), totals.subtract(self.daily_totals.read())
        )


def reconcile_with_feed(raw_sales: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the daily store totals that differ between history and feed within their overlapping date range."""

    def compute_totals_and_date_filter(
        source: DataFrame, key: str
    ) -> tuple[DataFrame, Column]:
        sales = clean_sales(source, [TIME, STORE, UNITS, AMOUNT], key).withColumn(
            DAY, to_date(TIME)
        )
        aggregations = {
            "n_rows": "count(*)",
            "total_units": f"sum(double({UNITS}))",
            "total_amount": f"sum({AMOUNT})",
        }
        totals = materialize(summarize(sales, [STORE, DAY], **aggregations)).dropna(
            subset=[STORE, DAY]
        )
        return totals, col(DAY).between(*totals.agg(F.min(DAY), F.max(DAY)).first())

    (history_totals, in_history_range), (feed_totals, in_feed_range) = run_concurrently(
        raw_sales.sparkSession,
        lambda: compute_totals_and_date_filter(raw_sales, ROW_NO),
        lambda: compute_totals_and_date_filter(messages, MESSAGE_ID),
    )
    return find_mismatches(
        history_totals.where(in_feed_range),
        feed_totals.where(in_history_range),
        [STORE, DAY],
        ("history", "feed"),
        RECONCILE_TOLERANCE,
    )
