"""Sales ingestion from delimited exports, daily store files and the point-of-sale feed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstats.functions.formulas import to_named_columns
from tillstats.plans import loading
from tillstats.plans.consolidation import CONSOLIDATED_SALES, run_consolidation
from tillstats.plans.history import SalesHistory, reconcile_with_feed
from tillstats.plans.store_days import StoreDayTable, split_into_arrival_batches
from tillstats.schema import ROW_NO, STORE
from tillstats.sources.delimited import Exports
from tillstats.sources.tables import EXPORT_LINES, FEED, SALES, UPLOADS
from tillstats.sources.uploads import IS_EMPTY, with_header_layout
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import materialize, materialize_sized

log = logging.getLogger(__name__)


def _read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read the export lines table in ``data_dir``, falling back to Latin-1 text files if it contains no tables."""
    if EXPORT_LINES.is_in(spark, data_dir):
        return Exports.of_table(EXPORT_LINES.read(spark, data_dir))
    return Exports.of_files(spark, data_dir)


def load_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid sales from the delimited exports, casting types but leaving values otherwise unchanged.

    Writes the sales, the load counts and a list of files with missing columns, and quarantines malformed lines.
    """
    results = ResultFolder.for_job(spark, "load_sales_csv", output_dir)
    loading.run_load(_read_exports(spark, data_dir), results)
    return loading.read_loaded_sales(results).drop(ROW_NO)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of the export load: rejected, dropped and valid rows, duplicates, channels and stores."""
    return loading.summarize_load(
        loading.with_outcome(_read_exports(spark, data_dir).parse())
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine export lines with too many fields or an unparseable number so that they can be repaired."""
    rejected_df = loading.rejected_lines(_read_exports(spark, data_dir).parse())
    return ResultFolder.for_job(spark, "csv_rejected_lines", output_dir).write(
        "quarantine", rejected_df
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns for each uploaded store file, and log incomplete files."""
    layouts_df = with_header_layout(UPLOADS.read(spark, data_dir)).select(
        "*", *to_named_columns(is_empty=IS_EMPTY)
    )
    audit_df = materialize(layouts_df.drop("file_bytes", "positions"))
    loading.warn_of_missing_columns(loading.find_incomplete_files(audit_df))
    return audit_df.selectExpr(
        *(
            "file_id",
            STORE,
            "is_empty",
            "header_fields AS n_columns",
            "missing_columns",
            "unexpected_columns",
        ),
        "size(missing_columns) = 0 AS is_complete",
    )


def store_files_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert store files into the sales table in arrival order. A resent file replaces that store's day."""
    table = StoreDayTable(
        spark, ResultFolder.for_job(spark, "store_files_upsert", output_dir).path
    )
    for batch in split_into_arrival_batches(UPLOADS.read(spark, data_dir), batches):
        table.apply(batch)
    return table.read()


def sales_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history partitioned by day, merge in the feed without duplicates, and return the daily totals."""
    history = SalesHistory(
        spark, ResultFolder.for_job(spark, "sales_history_merge", output_dir).path
    )
    history.load(SALES.read(spark, data_dir))
    history.merge(FEED.read(spark, data_dir))
    return history.daily_totals.read()


def consolidate_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine and deduplicate valid sales from the history, exports, current store files and feed, tagged by source.

    Writes the table as ``sales.parquet``, the input to the full analysis. Also writes the unreadable lines and
    files, and the row outcomes for each source.
    """
    results = ResultFolder.for_job(spark, "consolidate_sales", output_dir)
    history, lines, uploads, messages = (
        table.read(spark, data_dir) for table in (SALES, EXPORT_LINES, UPLOADS, FEED)
    )
    run_consolidation(history, Exports.of_table(lines), uploads, messages, results)
    return results.read(CONSOLIDATED_SALES)


def daily_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily store totals that differ between the history and the feed, and log whether they all match."""
    mismatches = materialize_sized(
        reconcile_with_feed(SALES.read(spark, data_dir), FEED.read(spark, data_dir))
    )
    if mismatches.rows:
        log.warning(
            "History and feed are not identical: %d daily store total(s) differ",
            mismatches.rows,
        )
    else:
        log.info("History and feed have identical daily store totals")
    return mismatches.frame
