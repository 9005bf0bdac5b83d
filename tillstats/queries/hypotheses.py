"""Queries for the five business hypothesis tests, with breakdowns by month, store and product."""

from pyspark.sql import DataFrame, SparkSession

from tillstats.operators.correlation import compute_line_points
from tillstats.plans import hypotheses
from tillstats.plans.hypotheses import HYPOTHESIS_INPUTS
from tillstats.plans.preprocessing import amount_counts, with_age_group
from tillstats.queries import inputs
from tillstats.schema import (
    AGE,
    AMOUNT,
    CHANNEL,
    CUSTOMER,
    DISCOUNT,
    IS_OUTLIER,
    SKU,
    STORE,
    TIME,
    UNITS,
)
from tillstats.settings import DEFAULT_SEED
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import materialize


def app_vs_web_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sale amounts are higher in the app channel than in the web channel."""
    return hypotheses.channel_test(inputs.prepared(spark, data_dir, CHANNEL, AMOUNT))


def discount_units_effect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether the discount affects units sold, and write the regression line for plotting."""
    test_df = hypotheses.discount_test(
        inputs.prepared(spark, data_dir, DISCOUNT, UNITS)
    )
    ResultFolder.for_job(spark, "discount_units_effect", output_dir).write(
        "line", compute_line_points(test_df)
    )
    return test_df.drop("x_low", "x_high")


def discount_units_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 evenly spaced points on the regression line of units on discount, to overlay on a scatter plot."""
    line_df = compute_line_points(
        hypotheses.discount_test(inputs.prepared(spark, data_dir, DISCOUNT, UNITS))
    )
    return line_df.withColumnsRenamed({"x": DISCOUNT, "y": "fitted_units"})


def senior_amount_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether customers aged 60 or over have higher sale amounts than younger customers."""
    return hypotheses.age_test(
        with_age_group(inputs.prepared(spark, data_dir, AGE, AMOUNT))
    )


def store_amount_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sale amounts differ across stores with at least five sales."""
    return hypotheses.store_test(inputs.prepared(spark, data_dir, STORE, AMOUNT))


def frequency_discount_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a customer's mean discount varies with purchase frequency."""
    return hypotheses.frequency_test(
        inputs.prepared(spark, data_dir, CUSTOMER, TIME, DISCOUNT)
    )


def hypothesis_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run all five hypothesis tests and write their verdicts, effect sizes, details and chart data."""
    results = ResultFolder.for_job(spark, "hypothesis_suite", output_dir)
    sales_df = inputs.prepared(spark, data_dir, *HYPOTHESIS_INPUTS)
    hypotheses.run_hypotheses(
        sales_df, materialize(amount_counts(sales_df)), results, seed
    )
    return results.read("verdicts")


def hypotheses_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five verdicts per month, to check their stability over time."""
    return hypotheses.compute_monthly_verdicts(
        inputs.prepared(spark, data_dir, *HYPOTHESIS_INPUTS)
    )


def hypotheses_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the five tests excluding flagged outliers, and report whether the verdicts change."""
    return hypotheses.compare_subset_verdicts(
        inputs.prepared(spark, data_dir, *HYPOTHESIS_INPUTS, IS_OUTLIER),
        f"NOT {IS_OUTLIER}",
    )


def sku_discount_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the discount affects units sold for each product. Missing discounts are not imputed."""
    sales_df = inputs.cleaned(spark, data_dir, SKU, DISCOUNT, UNITS).where(
        f"{SKU} IS NOT NULL"
    )
    return hypotheses.discount_test(sales_df, [SKU]).drop("x_low", "x_high")


def store_vs_rest_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each store's sale amounts are higher or lower than those of the rest of the chain."""
    return hypotheses.compare_stores_one_vs_rest(
        inputs.prepared(spark, data_dir, STORE, AMOUNT)
    )
