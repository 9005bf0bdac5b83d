"""Streaming jobs that monitor the till feed against historical sales.

Each job computes a baseline from the history and persists it in its directory on the first run. On
restart, the job loads the stored baseline instead of reading the history again.
"""

from pyspark.sql import DataFrame

from tillstats.functions.formulas import to_named_columns
from tillstats.operators.aggregation import summarize
from tillstats.operators.outliers import (
    Fences,
    find_outliers_by_measure,
    is_outlier_expr,
)
from tillstats.plans.amount_model import MODEL_FILE, SCORING_INPUTS, load_or_train_model
from tillstats.plans.preprocessing import prepare_sales, with_age
from tillstats.schema import (
    CUSTOMER,
    DAY,
    DISCOUNT,
    FREQUENCY,
    IS_OUTLIER,
    RECEIPT,
    ROW_NO,
    SKU,
    STORE,
    TIME,
)
from tillstats.session import run_concurrently
from tillstats.settings import task_count
from tillstats.storage import files
from tillstats.storage.incremental import (
    BATCH_ID,
    AppendTable,
    KeyedTable,
    partition_by_bucket,
)
from tillstats.storage.scratch import materialize, scratch_scope
from tillstats.streaming.feed import FeedJob, deduplicate_valid_sales

MIN_CUSTOMER_BUCKETS = 64


class OutlierAlerts(FeedJob):
    """Emit an alert for each measure of a live sale that falls outside the historical outlier fences."""

    def __init__(self, history: DataFrame, path: str):
        super().__init__(history.sparkSession, path)
        quartiles_path = f"{path}/quartiles.json"
        if not files.exists(self.spark, quartiles_path):
            files.publish_json(
                self.spark, quartiles_path, prepare_sales(history, [IS_OUTLIER]).fences
            )
        quartiles_by_column = files.read_json(self.spark, quartiles_path)
        self.fences = {
            column: Fences(*quartiles)
            for column, quartiles in quartiles_by_column.items()
        }
        sale_ddl = (
            f"{TIME} timestamp_ntz, {STORE} bigint, {RECEIPT} bigint, {SKU} string"
        )
        alert_ddl = "measure string, observed double, side string, crossed_limit double"
        self.table = AppendTable(
            self.spark, f"{path}/alerts", f"{sale_ddl}, {alert_ddl}"
        )

    def sightings(self, messages: DataFrame) -> DataFrame:
        # Duplicates of a sale share its outlier status, so only outliers need deduplication state.
        return deduplicate_valid_sales(
            messages.where(is_outlier_expr(self.fences)),
            [STORE, RECEIPT, SKU, *self.fences],
        )

    def apply(self, new_sales: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, find_outliers_by_measure(new_sales, self.fences))

    def read(self) -> DataFrame:
        return self.table.read().drop(BATCH_ID)


class ModelErrors(FeedJob):
    """Score live sales with the amount model trained on the history and track errors per local sale day."""

    def __init__(self, history: DataFrame, path: str):
        super().__init__(history.sparkSession, path)
        self.model = load_or_train_model(
            self.spark, f"{path}/{MODEL_FILE}", lambda: history
        )
        schema = f"{DAY} date, n bigint, total double, absolutes double, squares double"
        self.table = KeyedTable(
            self.spark, f"{path}/errors", schema, [DAY], f"year({DAY})"
        )

    def sightings(self, messages: DataFrame) -> DataFrame:
        return deduplicate_valid_sales(messages, SCORING_INPUTS).dropna(subset=[DAY])

    def apply(self, new_sales: DataFrame, batch_id: int) -> None:
        sums = {
            "total": "sum(residual)",
            "absolutes": "sum(abs(residual))",
            "squares": "sum(residual * residual)",
        }
        self.table.add(
            batch_id,
            summarize(
                self.model.score(with_age(new_sales)), [DAY], n="count(*)", **sums
            ),
        )

    def read(self) -> DataFrame:
        metrics = to_named_columns(
            mean_residual="total / n", mae="absolutes / n", rmse="sqrt(squares / n)"
        )
        return self.table.read().select(DAY, "n", *metrics)


class CustomerFrequency(FeedJob):
    """Track each customer's purchase frequency and mean discount across historical and live sales.

    Customers are hash-partitioned by code into ``buckets``, and a batch reads only its customers' buckets.
    The bucket count is fixed on the first run and defaults to the session's shuffle partition count,
    with a minimum of ``MIN_CUSTOMER_BUCKETS``.
    """

    # The tables' first batch ID is reserved for the historical backfill; streaming batches follow it.
    _HISTORY_BATCH = 0

    def __init__(self, history: DataFrame, path: str, buckets: int | None = None):
        super().__init__(history.sparkSession, path)
        sums_ddl = f"{FREQUENCY} bigint, new_rows bigint, discounts bigint, discount_sum double"
        partition_expr = partition_by_bucket(
            CUSTOMER, buckets or max(MIN_CUSTOMER_BUCKETS, task_count(self.spark))
        )
        self.table = KeyedTable(
            self.spark,
            f"{path}/customers",
            f"{CUSTOMER} string, {sums_ddl}",
            [CUSTOMER],
            partition_expr,
        )
        if not (
            self.seen.has_batch(self._HISTORY_BATCH)
            and self.table.has_batch(self._HISTORY_BATCH)
        ):
            with scratch_scope(self.spark):
                self._start_from(history)

    def sightings(self, messages: DataFrame) -> DataFrame:
        return deduplicate_valid_sales(
            messages.dropna(subset=[CUSTOMER]), [CUSTOMER, DISCOUNT]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch, self._HISTORY_BATCH + 1 + batch_id)

    def apply(self, new_sales: DataFrame, batch_id: int) -> None:
        self.table.add(batch_id, self._sums(new_sales, new_rows="count(*)"))

    def read(self) -> DataFrame:
        return self.table.read().select(
            CUSTOMER,
            FREQUENCY,
            "new_rows",
            *to_named_columns(mean_discount="try_divide(discount_sum, discounts)"),
        )

    def _start_from(self, history: DataFrame) -> None:
        sales = materialize(
            deduplicate_valid_sales(
                history.dropna(subset=[CUSTOMER]), [CUSTOMER, DISCOUNT], ROW_NO
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.upsert(self._HISTORY_BATCH, sales),
            lambda: self.table.upsert(
                self._HISTORY_BATCH, self._sums(sales, new_rows="0L")
            ),
        )

    @staticmethod
    def _sums(sales: DataFrame, new_rows: str) -> DataFrame:
        return summarize(
            sales,
            [CUSTOMER],
            **{FREQUENCY: f"count({TIME})"},
            new_rows=new_rows,
            discounts=f"count({DISCOUNT})",
            discount_sum=f"nvl(sum({DISCOUNT}), 0)",
        )
