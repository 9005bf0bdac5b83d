"""Running totals and statistics from the till feed.

Every job counts each distinct valid sale once, regardless of duplicates and late arrivals, so its result does
not depend on message order, batch boundaries or restarts. The fingerprints of processed sales are stored in
a table partitioned by sale day. Duplicates share the same day, so a batch reads only the partitions it
touches, and the streaming query itself is stateless.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, expr, lit, to_date, when

from tillstats.functions.formulas import derive, to_named_columns
from tillstats.functions.parsing import to_local_time
from tillstats.operators.aggregation import summarize
from tillstats.operators.timeseries import daily_totals, fill_gaps
from tillstats.plans.cleaning import FINGERPRINT_COLUMNS, FINGERPRINT_DDL, clean_sales
from tillstats.schema import AMOUNT, CHANNEL, DAY, RECEIPT, SKU, STORE, TIME
from tillstats.session import run_concurrently
from tillstats.storage.incremental import (
    KeyedTable,
    partition_by_bucket,
    partition_by_day,
    partition_by_week,
)
from tillstats.storage.scratch import materialize
from tillstats.streaming.job import StreamJob

GRACE_DAYS = 1


def deduplicate_valid_sales(
    raw: DataFrame, columns: Sequence[str], order_col: str = "received_at"
) -> DataFrame:
    """Return distinct valid sales with fingerprint, time, day, ``columns`` and the minimum ``order_col`` per sale."""
    return clean_sales(
        raw, list(dict.fromkeys([*FINGERPRINT_COLUMNS, TIME, *columns])), order_col
    ).withColumn(DAY, to_date(TIME))


class FeedJob(StreamJob):
    """A job that processes each sale, or each fact about a sale, exactly once."""

    # Schema of the deduplication key.
    identity = f"{FINGERPRINT_DDL}, {DAY} date"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        keys = [field.split()[0] for field in self.identity.split(",")]
        partition_expr = f"nvl({partition_by_day(DAY)}, {partition_by_bucket(FINGERPRINT_COLUMNS[0])})"
        self.seen = KeyedTable(
            spark, f"{path}/seen", self.identity, keys, partition_expr
        )

    @abstractmethod
    def sightings(self, messages: DataFrame) -> DataFrame:
        """Return one record per deduplication key in ``messages``, with the columns :meth:`apply` needs."""

    @abstractmethod
    def apply(self, new_records: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the materialized records that no earlier batch contained."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.has_batch(batch_id):
            return
        new_records = materialize(self.sightings(batch_df), self.spark)
        if self.seen.next_batch_id():
            new_records = materialize(self.seen.lacking(new_records))
        self.apply(new_records, batch_id)
        # Commit the deduplication keys last, so that retrying a failed batch treats the same records as new.
        self.seen.upsert(batch_id, new_records)


class StoreMoments(FeedJob):
    """Descriptive statistics of the amount per store, computed from central moment sums that merge exactly."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        metrics_ddl = "n bigint, mean double, m2 double, m3 double, m4 double, minimum double, maximum double"
        self.table = KeyedTable(
            spark,
            f"{path}/moments",
            f"{STORE} bigint, {metrics_ddl}",
            [STORE],
            partition_by_bucket(STORE),
        )

    def sightings(self, messages: DataFrame) -> DataFrame:
        return deduplicate_valid_sales(
            messages.where(f"{STORE} IS NOT NULL"), [STORE, AMOUNT]
        )

    def apply(self, new_records: DataFrame, batch_id: int) -> None:
        batch_moments = summarize(
            new_records,
            [STORE],
            n="count(*)",
            mean=f"avg({AMOUNT})",
            m2=f"count(*) * var_pop({AMOUNT})",
            m3=f"count(*) * nvl(skewness({AMOUNT}), 0) * pow(var_pop({AMOUNT}), 1.5D)",
            m4=f"count(*) * nvl(kurtosis({AMOUNT}) + 3, 0) * pow(var_pop({AMOUNT}), 2)",
            minimum=f"min({AMOUNT})",
            maximum=f"max({AMOUNT})",
        )
        combined = batch_moments.unionByName(self.table.read(keys_of=new_records))
        store_window = f"OVER (PARTITION BY {STORE})"
        merged = summarize(
            derive(
                combined,
                d=f"mean - sum(n * mean) {store_window} / sum(n) {store_window}",
            ),
            [STORE],
            n="sum(n)",
            mean="sum(n * mean) / sum(n)",
            m2="sum(m2 + n * d * d)",
            m3="sum(m3 + 3 * d * m2 + n * pow(d, 3))",
            m4="sum(m4 + 4 * d * m3 + 6 * d * d * m2 + n * pow(d, 4))",
            minimum="min(minimum)",
            maximum="max(maximum)",
        )
        self.table.upsert(batch_id, merged)

    def read(self) -> DataFrame:
        distribution_stats = to_named_columns(
            std_pop="if(minimum < maximum, sqrt(m2 / n), 0D)",
            skewness="if(minimum < maximum, try_divide(sqrt(n) * m3, pow(m2, 1.5D)), NULL)",
            kurtosis="if(minimum < maximum, try_divide(n * m4, m2 * m2) - 3, NULL)",
        )
        return self.table.read().select(
            STORE, "n", "mean", *distribution_stats, "minimum", "maximum"
        )


class ChannelSeries(FeedJob):
    """A gap-filled daily series per channel. A late sale updates its day and the adjacent gap-filled days."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{CHANNEL} string, {DAY} date, n_rows bigint, amount double, is_filled boolean"
        self.table = KeyedTable(
            spark,
            f"{path}/series",
            schema,
            [CHANNEL, DAY],
            partition_by_bucket(CHANNEL),
        )

    def sightings(self, messages: DataFrame) -> DataFrame:
        return deduplicate_valid_sales(messages, [CHANNEL, AMOUNT]).dropna(
            subset=[CHANNEL, DAY]
        )

    def apply(self, new_records: DataFrame, batch_id: int) -> None:
        existing = self.table.read(keys_of=new_records.select(CHANNEL))
        observed = existing.where("NOT is_filled").drop("is_filled")
        combined = observed.unionByName(
            daily_totals(new_records, TIME, AMOUNT, [CHANNEL])
        )
        totals = summarize(
            combined, [CHANNEL, DAY], n_rows="sum(n_rows)", amount="sum(amount)"
        )
        self.table.upsert(batch_id, fill_gaps(totals, [CHANNEL]).subtract(existing))

    def read(self) -> DataFrame:
        return self.table.read().drop("n_rows")


class StoreDailyTotals(FeedJob):
    """Totals per store and local day. Sales that arrive after a one-day grace period are tracked separately.

    Lateness depends on a sale's earliest arrival, which may not be the first one processed. The job
    therefore records two facts about a sale, each at most once: that it exists, and that it arrived on
    time. A sale counts as late until the second fact is recorded, then moves to the on-time totals.
    """

    identity = f"{FeedJob.identity}, fact string"
    _SHOWN = (STORE, DAY, TIME, RECEIPT, SKU, AMOUNT)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        store_day_ddl = f"{STORE} bigint, {DAY} date"
        metrics_ddl = (
            "n_rows bigint, total_amount double, late_rows bigint, late_amount double"
        )
        self.totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"{store_day_ddl}, {metrics_ddl}",
            [STORE, DAY],
            partition_by_week(DAY),
        )
        sale_ddl = f"{FINGERPRINT_DDL}, {store_day_ddl}, {TIME} timestamp_ntz, {RECEIPT} bigint, {SKU} string, {AMOUNT} double"
        late_ddl = f"{sale_ddl}, is_late boolean"
        self._late = KeyedTable(
            spark,
            f"{path}/late_sales",
            late_ddl,
            [*FINGERPRINT_COLUMNS, DAY],
            partition_by_week(DAY),
        )

    def sightings(self, messages: DataFrame) -> DataFrame:
        sales = deduplicate_valid_sales(messages, [STORE, RECEIPT, SKU, AMOUNT]).dropna(
            subset=[STORE, DAY]
        )
        is_on_time = (
            datediff(to_date(to_local_time(col("received_at"))), DAY) <= GRACE_DAYS
        )
        facts = when(is_on_time, lit(["exists", "on_time"])).otherwise(lit(["exists"]))
        return sales.withColumn("fact", explode(facts))

    def apply(self, new_records: DataFrame, batch_id: int) -> None:
        deltas = derive(
            new_records,
            on_time="if(fact = 'on_time', 1L, 0L)",
            late="if(fact = 'on_time', -1L, 1L)",
        )
        increments = summarize(
            deltas,
            [STORE, DAY],
            n_rows="sum(on_time)",
            total_amount=f"sum(on_time * {AMOUNT})",
            late_rows="sum(late)",
            late_amount=f"sum(late * {AMOUNT})",
        )
        late_updates = summarize(
            deltas,
            [*FINGERPRINT_COLUMNS, *self._SHOWN],
            shift="sum(late)",
            is_late="sum(late) > 0",
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.add(batch_id, increments),
            lambda: self._late.upsert(batch_id, late_updates.where("shift != 0")),
        )

    def read(self) -> DataFrame:
        return self.totals.read().withColumn(
            "late_amount", expr("if(late_rows > 0, late_amount, 0D)")
        )

    def late_sales(self) -> DataFrame:
        """Return the sales currently classified as late."""
        return self._late.read().where("is_late").select(*self._SHOWN)
