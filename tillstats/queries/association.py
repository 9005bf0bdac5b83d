"""Normality tests and correlations for the measures, and association tests of channel with store and amount."""

from pyspark.sql import DataFrame, SparkSession

from tillstats.functions.distributions import correlation_p, is_significant
from tillstats.functions.formulas import derive
from tillstats.operators.correlation import compute_correlations, pearson
from tillstats.operators.frequencies import unpivot_measures, build_frequency_table
from tillstats.operators.normality import normality_test
from tillstats.operators.sketches import estimate_rank_correlations
from tillstats.plans import exploration
from tillstats.plans.preprocessing import build_measure_frequencies, measure_values
from tillstats.queries import inputs
from tillstats.schema import AGE, AMOUNT, CHANNEL, DISCOUNT, MEASURES, STORE
from tillstats.session import run_concurrently
from tillstats.storage.scratch import materialize


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each measure is normal: by Shapiro-Wilk under 5,000 values, by Kolmogorov-Smirnov from there."""
    return normality_test(inputs.load_measure_frequencies(spark, data_dir))


def normality_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test amount, discount and age for normality within each store."""
    measures = (AMOUNT, DISCOUNT, AGE)
    sales = inputs.prepared(spark, data_dir, STORE, *measures).where(
        f"{STORE} IS NOT NULL"
    )
    return normality_test(
        build_frequency_table(
            unpivot_measures(sales, measures, [STORE]), "value", [STORE, "measure"]
        )
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and its significance for every pair of measures."""
    correlations = pearson(
        inputs.prepared(spark, data_dir, *MEASURES), MEASURES
    ).withColumnRenamed("pearson_r", "r")
    return derive(
        correlations, p_value=correlation_p("r", "n"), significant=is_significant()
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled correlation heatmap, using Pearson if both measures are normal and Spearman otherwise."""
    sales = materialize(inputs.prepared(spark, data_dir, *MEASURES))
    correlations, normal_measures = run_concurrently(
        spark,
        lambda: compute_correlations(sales, MEASURES),
        lambda: exploration.get_normal_measures(
            normality_test(build_measure_frequencies(measure_values(sales)))
        ),
    )
    return exploration.build_correlation_heatmap(correlations, normal_measures)


def correlations_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of measures within each store."""
    sales = materialize(
        inputs.prepared(spark, data_dir, STORE, *MEASURES).where(f"{STORE} IS NOT NULL")
    )
    return derive(
        compute_correlations(sales, MEASURES, [STORE]),
        spearman_p=correlation_p("spearman_rho", "n"),
    )


def approx_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise Spearman correlations from approximate ranks of all rows; exact for small tables."""
    return estimate_rank_correlations(
        materialize(inputs.prepared(spark, data_dir, *MEASURES)), MEASURES
    )


def channel_store_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of independence between channel and store, with Cramér's V."""
    return exploration.compute_channel_store_association(
        inputs.prepared(spark, data_dir, CHANNEL, STORE)
    )


def channel_amount_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the amount differs between channels, using ANOVA and Kruskal-Wallis."""
    return exploration.compare_amounts_by_channel(
        inputs.prepared(spark, data_dir, CHANNEL, AMOUNT)
    )
