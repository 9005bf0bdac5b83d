"""Statistical reports on sale amounts per store, uploaded file or slice."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string

from tillstats.functions.formatting import (
    number_text,
    format_p_value,
    format_percent,
    verdict_text,
)
from tillstats.functions.formulas import derive, to_named_columns
from tillstats.operators.aggregation import full_outer_join_all, summarize
from tillstats.operators.bootstrap import mean_intervals, normal_reference_test
from tillstats.operators.correlation import compute_correlations
from tillstats.operators.descriptive import (
    compute_population_statistics,
    compute_sample_statistics,
)
from tillstats.operators.frequencies import FrequencyTable, build_frequency_table
from tillstats.operators.normality import shapiro_wilk
from tillstats.operators.reconcile import find_mismatches
from tillstats.operators.sampling import split_into_slices
from tillstats.plans.cleaning import clean_sales
from tillstats.plans.hypotheses import compare_stores_one_vs_rest
from tillstats.schema import AMOUNT, DISCOUNT, IS_OUTLIER, ROW_NO, STORE
from tillstats.session import (
    run_concurrently,
    derive_session,
    materialize_small,
    create_local_dataframe,
)
from tillstats.settings import DEFAULT_SEED, validate_seed, task_count
from tillstats.sources.uploads import parse_uploads
from tillstats.storage.scratch import materialize

log = logging.getLogger(__name__)

SLICES = 32
STATISTICS = (
    "n",
    "mean",
    "median",
    "std_pop",
    "skewness",
    "kurtosis",
    "p5",
    "p95",
    "rho",
)
REPORT_COLUMNS = (*STATISTICS, "shapiro_p", "ci_low", "ci_high", "reference_p")
# Floating-point sums vary slightly with summation order.
RUN_TOLERANCE = 1e-9

# Rank correlation is not meaningful for three or fewer pairs, so report it as 0.
_RHO = "CASE WHEN n_pairs > 3 THEN spearman_rho WHEN n > 0 THEN 0D END"


def _compute_frequencies_and_correlation(
    sales: DataFrame, by: Sequence[str]
) -> tuple[FrequencyTable, DataFrame]:
    frequencies, correlations = run_concurrently(
        sales.sparkSession,
        lambda: build_frequency_table(sales, AMOUNT, by),
        lambda: compute_correlations(sales, [AMOUNT, DISCOUNT], by),
    )
    return frequencies, correlations.select(
        *by, *to_named_columns(n_pairs="n"), "spearman_rho"
    )


def compute_amount_statistics(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute amount statistics and the amount-discount rank correlation per group of materialized sales."""
    frequencies, correlations = _compute_frequencies_and_correlation(sales, by)
    return derive(
        full_outer_join_all(
            [compute_population_statistics(frequencies), correlations], by
        ),
        rho=_RHO,
    ).select(*by, *STATISTICS)


def build_group_reports(
    sales: DataFrame, groups: DataFrame, by: Sequence[str], seed: int | Column
) -> DataFrame:
    """Join statistics of the materialized ``sales`` onto ``groups``. Empty groups get n = 0 and nulls.

    Extends :func:`compute_amount_statistics` with the Shapiro-Wilk p-value (1 if the test cannot run), the
    bootstrap confidence interval of the mean, and the p-value of a comparison with simulated normal amounts.
    """
    frequencies, correlations = _compute_frequencies_and_correlation(sales, by)
    metric_dfs = run_concurrently(
        sales.sparkSession,
        lambda: compute_population_statistics(frequencies),
        lambda: shapiro_wilk(frequencies).select(
            *by, *to_named_columns(shapiro_p="nvl(p_value, 1D)")
        ),
        lambda: mean_intervals(frequencies, seed).select(*by, "ci_low", "ci_high"),
        lambda: normal_reference_test(frequencies, seed).select(
            *by, *to_named_columns(reference_p="p_value")
        ),
    )
    reports = derive(
        full_outer_join_all([groups, correlations, *metric_dfs], by), rho=_RHO
    )
    return reports.fillna(0, ["n"]).select(*groups.columns, *REPORT_COLUMNS)


def report_slices(
    sales: DataFrame, seed: int = DEFAULT_SEED, slices: int = SLICES
) -> DataFrame:
    """Build a report per consecutive, equal-sized slice of materialized prepared sales. Slice i uses seed + i."""
    sliced_sales, row_ranges = split_into_slices(sales, ROW_NO, slices)
    slice_bounds = [
        (slice_no, *row_range)
        for slice_no, row_range in zip_longest(
            range(slices), row_ranges, fillvalue=(None, None)
        )
    ]
    groups = create_local_dataframe(
        sales.sparkSession,
        slice_bounds,
        "slice_no int, first_row_no bigint, last_row_no bigint",
    )
    return build_group_reports(
        sliced_sales, groups, ["slice_no"], expr(f"{validate_seed(seed)}L + slice_no")
    )


def compare_slice_reports(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return whether two runs match on each slice and which fields differ. Logs a warning per mismatched slice."""
    mismatches = find_mismatches(
        first, second, ["slice_no"], absolute=RUN_TOLERANCE, relative=RUN_TOLERANCE
    )
    aggregations = {
        "agrees": "count(field_name) = 0",
        "differing_fields": "sort_array(collect_list(field_name))",
    }
    comparison = materialize_small(
        summarize(
            first.join(mismatches, "slice_no", "left"),
            ["slice_no", "n"],
            **aggregations,
        )
    )
    for row in comparison.where("NOT agrees").collect():
        log.warning(
            "The two runs differ on slice %d in %s", row.slice_no, row.differing_fields
        )
    return comparison


def check_slice_reproducibility(
    sales: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare slice reports computed with the session's partition count and with about 50% more partitions."""
    spark = sales.sparkSession

    def build_reports(num_partitions: int) -> DataFrame:
        conf_overrides = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        repartitioned = sales.select(ROW_NO, AMOUNT, DISCOUNT).repartition(
            num_partitions, ROW_NO
        )
        return materialize(
            report_slices(
                materialize(repartitioned, derive_session(spark, conf_overrides)), seed
            ),
            spark,
        )

    partition_counts = task_count(spark), task_count(spark) * 3 // 2 + 1
    return compare_slice_reports(
        *run_concurrently(
            spark, *(partial(build_reports, count) for count in partition_counts)
        )
    )


def report_uploads(uploads: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build a report of each upload's deduplicated valid sales, including its ``rejected_lines`` count."""
    parsed_lines = materialize(parse_uploads(uploads))
    sales = materialize(
        clean_sales(
            parsed_lines.where("reason IS NULL"),
            ["file_id", AMOUNT, DISCOUNT],
            "line_no",
        )
    )
    rejected_counts = summarize(
        parsed_lines, ["file_id"], rejected_lines="count(reason)"
    )
    groups = full_outer_join_all(
        [uploads.select("file_id", STORE, "report_day"), rejected_counts], ["file_id"]
    )
    return build_group_reports(
        sales, groups.fillna(0, ["rejected_lines"]), ["file_id"], seed
    )


def format_store_summaries(sales: DataFrame) -> DataFrame:
    """Format each store's count, median, standard deviation, outlier rate and one-vs-rest test in Chilean locale."""
    sales = sales.where(f"{STORE} IS NOT NULL")
    metric_dfs = run_concurrently(
        sales.sparkSession,
        lambda: compute_sample_statistics(
            build_frequency_table(sales, AMOUNT, [STORE])
        ).select(STORE, "n", "median", "std"),
        lambda: compare_stores_one_vs_rest(sales).select(STORE, "p_value", "rejects"),
        lambda: summarize(sales, [STORE], n_outliers=f"count_if({IS_OUTLIER})"),
    )
    formatted_columns = to_named_columns(
        rows_text=number_text("n", 0),
        median_text=number_text("median"),
        std_text=number_text("std"),
        outliers_text=format_percent("100 * n_outliers / n"),
        p_text=format_p_value("p_value"),
        verdict_text=verdict_text("rejects"),
    )
    return full_outer_join_all(metric_dfs, [STORE]).select(STORE, *formatted_columns)


def write_store_lines(summaries: DataFrame, path: str) -> None:
    """Write one UTF-8 line per row of :func:`format_store_summaries`, sorted by store across files in name order."""
    template = "Local %d: %s ventas | mediana %s | desviación %s | atípicas %s | p %s | difiere del resto: %s"
    summaries.orderBy(STORE).select(
        format_string(template, *summaries.columns)
    ).write.text(path)
