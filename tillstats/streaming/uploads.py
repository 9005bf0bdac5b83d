"""Daily store totals from the stream of uploaded report files."""

from pyspark.sql import DataFrame, SparkSession

from tillstats.operators.aggregation import full_outer_join_all, summarize
from tillstats.plans.cleaning import clean_sales
from tillstats.schema import AMOUNT, STORE
from tillstats.session import run_concurrently
from tillstats.sources.delimited import REJECTION_DDL
from tillstats.sources.uploads import IS_EMPTY, parse_uploads, get_quarantined_lines
from tillstats.storage.incremental import AppendTable, KeyedTable, partition_by_week
from tillstats.storage.scratch import materialize
from tillstats.streaming.job import StreamJob


class StoreFileTotals(StreamJob):
    """Maintain totals from the latest file received per store and day, breaking ties by highest ``file_id``.

    The stored table is the only state. Late files are always accepted, but never overwrite a newer file.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        file_ddl = "received_at timestamp_ltz, file_id bigint, n_rows bigint, total_amount double, rejected_lines bigint"
        schema = f"{STORE} bigint, report_day date, n_uploads bigint, {file_ddl}"
        self.table = KeyedTable(
            spark,
            f"{path}/totals",
            schema,
            [STORE, "report_day"],
            partition_by_week("report_day"),
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", f"file_id bigint, {REJECTION_DDL}"
        )

    def changes(self, source: DataFrame) -> DataFrame:
        return source

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_uploads(batch))
        sales = clean_sales(
            parsed.where("reason IS NULL"), ["file_id", AMOUNT], "line_no"
        )
        per_file_dfs = [
            batch.where(f"NOT {IS_EMPTY}").selectExpr(
                "file_id", *self.table.keys, "received_at", "1L AS n_uploads"
            ),
            summarize(
                sales, ["file_id"], n_rows="count(*)", total_amount=f"sum({AMOUNT})"
            ),
            summarize(parsed, ["file_id"], rejected_lines="count(reason)"),
        ]
        metric_columns = ["n_rows", "total_amount", "rejected_lines"]
        new_totals = materialize(
            full_outer_join_all(per_file_dfs, ["file_id"]).fillna(0, metric_columns)
        )
        latest_file_expr = (
            "max(struct(received_at, file_id, n_rows, total_amount, rejected_lines))"
        )
        versions = new_totals.unionByName(self.table.read(keys_of=new_totals))
        merged = summarize(
            versions, self.table.keys, n_uploads="sum(n_uploads)", file=latest_file_expr
        ).select("*", "file.*")
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                batch_id, get_quarantined_lines(batch, parsed)
            ),
            lambda: self.table.upsert(batch_id, merged),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("received_at")
