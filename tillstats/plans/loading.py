"""Load stage: parse delimited exports into a typed table of valid sales, a quarantine table and a summary."""

import logging

from pyspark.sql import DataFrame

from tillstats.errors import InsufficientDataError
from tillstats.functions.formulas import derive
from tillstats.operators.aggregation import summarize
from tillstats.plans.cleaning import IS_VALID, deduplicate_sales
from tillstats.schema import CHANNEL, ROW_NO, SALE_COLUMNS, STORE
from tillstats.session import run_concurrently
from tillstats.sources.delimited import REJECTION_COLUMNS, Exports
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import materialize

log = logging.getLogger(__name__)


def _get_file_columns(df: DataFrame) -> list[str]:
    return [name for name in ("file_id", "file_path") if name in df.columns]


def find_incomplete_files(layouts: DataFrame) -> DataFrame:
    """Return the files that lack required columns, with their missing columns and actual header names."""
    return layouts.where("size(missing_columns) > 0").select(
        *_get_file_columns(layouts), "missing_columns", "header_names"
    )


def warn_of_missing_columns(incomplete_files: DataFrame) -> None:
    """Log a warning for each distinct header from :func:`find_incomplete_files`, followed by the totals."""
    header_counts = summarize(
        incomplete_files,
        ["missing_columns", "header_names"],
        n_files="count(*)",
        example="min(file_id)",
    )
    n_files = n_headers = 0
    for header in header_counts.toLocalIterator():
        n_files = n_files + header.n_files
        n_headers = n_headers + 1
        log.warning(
            "%d file(s), such as file %d, lack the columns %s; found %s",
            header.n_files,
            header.example,
            header.missing_columns,
            header.header_names,
        )
    if n_files:
        log.warning(
            "In all, %d file(s) with %d different header(s) are incomplete",
            n_files,
            n_headers,
        )


def with_outcome(parsed_lines: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: 'rejected' for malformed lines, 'discarded' for invalid sales, else 'loaded'."""
    outcome_expr = f"CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN {IS_VALID} THEN 'loaded' ELSE 'discarded' END"
    return derive(parsed_lines, outcome=outcome_expr)


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their source location and rejection reason."""
    return parsed_lines.where("reason IS NOT NULL").select(
        *_get_file_columns(parsed_lines), *REJECTION_COLUMNS
    )


def summarize_load(classified_lines: DataFrame) -> DataFrame:
    """Return one row with line counts by outcome, plus the duplicate count, channels and stores of loaded lines.

    Raises ``InsufficientDataError`` if no line could be parsed.
    """
    sales = deduplicate_sales(
        classified_lines, ["outcome", CHANNEL, STORE], lines="count(*)"
    )
    group_counts = summarize(
        sales, ["outcome", CHANNEL, STORE], lines="sum(lines)", sales="count(*)"
    )
    summary = summarize(
        derive(group_counts, loaded="outcome = 'loaded'"),
        [],
        rejected_lines="sum(if(outcome = 'rejected', lines, 0))",
        rows_read="sum(if(outcome = 'rejected', 0, lines))",
        rows_valid="sum(if(loaded, lines, 0))",
        pct_discarded="try_divide(100 * (rows_read - rows_valid), rows_read)",
        duplicate_rows="sum(if(loaded, lines - sales, 0))",
        channels=f"sort_array(collect_set(if(loaded, {CHANNEL}, NULL)))",
        stores=f"sort_array(collect_set(if(loaded, {STORE}, NULL)))",
    )
    materialized_summary = materialize(summary)
    if not materialized_summary.select("rows_read").first()[0]:
        raise InsufficientDataError("The input has no readable rows")
    return materialized_summary


def run_load(exports: Exports, results: ResultFolder) -> None:
    """Parse the lines once, and write ``lines`` (by outcome), ``incomplete_files``, ``quarantine`` and ``summary``."""
    classified_lines, _ = run_concurrently(
        results.spark,
        lambda: results.write(
            "lines", with_outcome(exports.parse()), partition_by=["outcome"]
        ),
        lambda: warn_of_missing_columns(
            results.write(
                "incomplete_files", find_incomplete_files(exports.layouts.frame)
            )
        ),
    )
    results.write_all(
        quarantine=lambda: rejected_lines(
            classified_lines.where("outcome = 'rejected'")
        ),
        summary=lambda: summarize_load(classified_lines),
    )


def read_loaded_sales(results: ResultFolder) -> DataFrame:
    """Read the valid sales written by :func:`run_load`, including duplicates. ``row_no`` follows file order."""
    return (
        results.read("lines")
        .where("outcome = 'loaded'")
        .select(ROW_NO, "file_id", *SALE_COLUMNS)
    )
