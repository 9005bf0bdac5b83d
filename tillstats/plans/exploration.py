"""Exploratory analysis stage: measure distributions, correlations and channel comparisons."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstats.functions.distributions import correlation_p, is_significant
from tillstats.functions.formulas import derive, stack
from tillstats.operators.aggregation import GLOBAL_GROUP_KEY, WEIGHT
from tillstats.operators.charts import compute_density_curve, compute_histogram
from tillstats.operators.contingency import chi_squared_test
from tillstats.operators.correlation import compute_correlations
from tillstats.operators.descriptive import compute_sample_statistics
from tillstats.operators.frequencies import (
    FrequencyTable,
    unpivot_dimensions,
    build_frequency_table,
)
from tillstats.operators.normality import normality_test
from tillstats.operators.outliers import compute_boxplot_statistics
from tillstats.operators.ranks import compare_samples
from tillstats.plans.preprocessing import build_measure_frequencies
from tillstats.schema import AMOUNT, CHANNEL, MEASURES, STORE
from tillstats.session import run_concurrently
from tillstats.storage.results import ResultFolder


def get_normal_measures(normality_results: DataFrame) -> list[str]:
    """Return the measures that pass the normality test. The input has six rows, one per measure."""
    return [row.measure for row in normality_results.where("is_normal").collect()]


def build_correlation_heatmap(
    correlations: DataFrame, normal_measures: Sequence[str]
) -> DataFrame:
    """Build all 36 labelled heatmap cells from the pairwise correlations.

    Uses Pearson's coefficient when both measures are in ``normal_measures`` and Spearman's otherwise.
    An asterisk in the label marks a significant correlation.
    """
    both_normal = col("measure_a").isin(*normal_measures) & col("measure_b").isin(
        *normal_measures
    )
    labelled = derive(
        correlations.withColumn("linear", both_normal),
        method="if(linear, 'Pearson', 'Spearman')",
        r="if(linear, pearson_r, spearman_rho)",
        p_value=correlation_p("r", "n"),
        label=f"format_number(r, 2) || if({is_significant()}, '*', '')",
    )
    diagonal = {"method": "'-'", "r": "1D", "p_value": "0D", "label": "'1.00'"}
    cells = (
        {"measure_a": a, "measure_b": b, "n": "n"}
        | (diagonal if a == b else {name: name for name in diagonal})
        for a, b in product(("measure_a", "measure_b"), repeat=2)
    )
    return labelled.select(stack(cells)).distinct()


def compute_channel_store_association(
    sales: DataFrame, weight: str | None = None
) -> DataFrame:
    """Run a chi-squared independence test of channel and store, with Cramér's V as the effect size."""
    result = chi_squared_test(sales, CHANNEL, STORE, weight)
    return derive(result, rejects=is_significant()).withColumnsRenamed(
        {"n_first": "n_channels", "n_second": "n_stores"}
    )


def compare_amounts_by_channel(
    sales: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compare amounts across channels with at least two sales. Amounts are skewed, so the verdict is rank-based."""
    result = compare_samples(sales, AMOUNT, CHANNEL, min_rows=2, weight=weight)
    return derive(result, rejects=is_significant("kruskal_p")).drop(
        GLOBAL_GROUP_KEY, "n_excluded"
    )


def compute_amount_frequencies(
    sales: DataFrame, dimensions: Sequence[str], weight: str | None = None
) -> FrequencyTable:
    """Build the amount frequency table per ``dimension`` and ``group_value``, optionally weighted by ``weight``."""
    amounts = unpivot_dimensions(
        sales, dimensions, [AMOUNT, weight] if weight else [AMOUNT]
    )
    return build_frequency_table(amounts, AMOUNT, ["dimension", "group_value"], weight)


def run_exploration(
    sales: DataFrame, measures: DataFrame, amounts: DataFrame, results: ResultFolder
) -> None:
    """Write the exploratory analyses of the prepared sales and their chart data.

    Only the correlations scan ``sales``. Everything else uses the measure values and materialized amount counts.
    """

    def analyse_measures() -> None:
        frequencies = build_measure_frequencies(measures)
        results.write_all(
            describe=lambda: compute_sample_statistics(frequencies),
            normality=lambda: normality_test(frequencies),
            histograms=lambda: compute_histogram(frequencies),
            densities=lambda: compute_density_curve(frequencies),
        )

    def analyse_groups() -> None:
        results.write_all(
            independence=lambda: compute_channel_store_association(amounts, WEIGHT),
            channel_amount=lambda: compare_amounts_by_channel(amounts, WEIGHT),
            boxes=lambda: compute_boxplot_statistics(
                compute_amount_frequencies(amounts, [CHANNEL, STORE], WEIGHT)
            ),
        )

    correlations, _, _ = run_concurrently(
        sales.sparkSession,
        lambda: compute_correlations(sales, MEASURES),
        analyse_measures,
        analyse_groups,
    )
    results.write(
        "correlation",
        build_correlation_heatmap(
            correlations, get_normal_measures(results.read("normality"))
        ),
    )
