"""Reports per store, uploaded file and sales slice, and reproducible samples."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstats.errors import InsufficientDataError
from tillstats.operators.bootstrap import mean_intervals, normal_reference_test
from tillstats.operators.frequencies import FrequencyTable, build_frequency_table
from tillstats.operators.sampling import sample_rows
from tillstats.plans import group_reports
from tillstats.queries import inputs
from tillstats.schema import AMOUNT, DISCOUNT, IS_OUTLIER, ROW_NO, STORE, UNITS
from tillstats.settings import DEFAULT_SEED
from tillstats.sources.tables import UPLOADS
from tillstats.sources.uploads import read_upload_folders
from tillstats.storage.results import ResultFolder

log = logging.getLogger(__name__)

_HAS_STORE = f"{STORE} IS NOT NULL"


def _load_amount_frequencies(spark: SparkSession, data_dir: str) -> FrequencyTable:
    return build_frequency_table(
        inputs.cleaned(spark, data_dir, STORE, AMOUNT).where(_HAS_STORE),
        AMOUNT,
        [STORE],
    )


def _read_uploads(data_dir: str, results: ResultFolder) -> DataFrame:
    if UPLOADS.is_in(results.spark, data_dir):
        return UPLOADS.read(results.spark, data_dir)
    uploads_df, misplaced_df = read_upload_folders(results.spark, data_dir)
    if count := results.write("quarantine", misplaced_df).count():
        log.warning(
            "%d file(s) lie in no store's day folder; see %s",
            count,
            results.path_of("quarantine"),
        )
    if uploads_df.isEmpty():
        raise InsufficientDataError(
            f"No file under {data_dir} lies in a store's day folder"
        )
    return uploads_df


def store_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's amount distribution and the rank correlation between amount and discount."""
    sales_df = inputs.prepared(spark, data_dir, STORE, AMOUNT, DISCOUNT).where(
        _HAS_STORE
    )
    return group_reports.compute_amount_statistics(sales_df, [STORE])


def store_bootstrap_intervals(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap a 95% CI for each store's mean amount, using 40,000 resamples of up to 500 cleaned sales."""
    return mean_intervals(_load_amount_frequencies(spark, data_dir), seed)


def store_normal_reference_test(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run a rank test of each store's amounts against a normal sample with the same mean and standard deviation."""
    return normal_reference_test(_load_amount_frequencies(spark, data_dir), seed)


def store_report_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format each store's key metrics for the Chilean locale, and write a text report with one line per store."""
    results = ResultFolder.for_job(spark, "store_report_text", output_dir)
    sales_df = inputs.prepared(spark, data_dir, STORE, AMOUNT, IS_OUTLIER)
    summaries_df = results.write(
        "texts", group_reports.format_store_summaries(sales_df)
    )
    group_reports.write_store_lines(summaries_df, results.path_of("report"))
    return summaries_df


def store_file_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write statistics, tests and a bootstrap interval for each uploaded store file, partitioned by report day.

    If ``data_dir`` contains no tables, it is read as a directory tree organized by store and day. Files outside
    that layout are counted and listed in the ``quarantine`` table.
    """
    results = ResultFolder.for_job(spark, "store_file_reports", output_dir)
    reports_df = group_reports.report_uploads(
        _read_uploads(data_dir, results), seed
    ).hint("rebalance", "report_day")
    return results.write("reports", reports_df, ["report_day"])


def slice_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write statistics, tests and a bootstrap interval for each of 32 consecutive slices of the prepared sales."""
    reports_df = group_reports.report_slices(
        inputs.prepared(spark, data_dir, AMOUNT, DISCOUNT), seed
    )
    return ResultFolder.for_job(spark, "slice_reports", output_dir).write(
        "reports", reports_df
    )


def slice_consistency(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Check whether each slice's report matches at two levels of parallelism, and list the fields that differ."""
    return group_reports.check_slice_reproducibility(
        inputs.prepared(spark, data_dir, AMOUNT, DISCOUNT), seed
    )


def seeded_sample(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible uniform sample of the valid sales, as used for scatter plots."""
    sales = inputs.valid(spark, data_dir, ROW_NO, STORE, UNITS, DISCOUNT, AMOUNT)
    return sample_rows(sales, ROW_NO, size, seed=seed).drop("group_rows")


def seeded_store_samples(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible uniform sample of each store's valid sales, or all of them if fewer than ``size``."""
    sales = inputs.valid(spark, data_dir, ROW_NO, STORE, AMOUNT).where(_HAS_STORE)
    return sample_rows(sales, ROW_NO, size, [STORE], seed).selectExpr(
        ROW_NO, STORE, "group_rows AS store_rows", AMOUNT
    )
