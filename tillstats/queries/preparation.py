"""Data quality, cleaning and preprocessing queries for the sales history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstats.operators.descriptive import profile_columns, compute_scaling_params
from tillstats.operators.outliers import find_group_outliers
from tillstats.plans import preprocessing
from tillstats.plans.cleaning import clean_and_count, find_duplicate_sales
from tillstats.queries import inputs
from tillstats.schema import (
    AMOUNT,
    CUSTOMER,
    DISCOUNT,
    IS_OUTLIER,
    ROW_NO,
    SALE_COLUMNS,
    SKU,
    TIME,
    UNITS,
    UNIT_AMOUNT,
)
from tillstats.sources.tables import SALES
from tillstats.storage.results import ResultFolder


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the sales and write them along with the duplicate and invalid row counts."""
    results = ResultFolder.for_job(spark, "clean_sales", output_dir)
    return clean_and_count(
        SALES.read(spark, data_dir), partial(results.write, "sales"), results
    )


def preprocess_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the analysis table: prepared sales with derived measures, the outlier flag and standardized measures.

    Writes the table along with the missingness tests, outlier bounds and scaling parameters.
    """
    results = ResultFolder.for_job(spark, "preprocess_sales", output_dir)
    preprocessing.run_preprocessing(SALES.read(spark, data_dir), results)
    return results.read("sales")


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated sales with their first and last row numbers and the number of extra copies."""
    return find_duplicate_sales(SALES.read(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped or repaired by each preprocessing rule, per store."""
    return preprocessing.build_cleaning_funnel_by_store(SALES.read(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each raw sale column."""
    return profile_columns(SALES.read(spark, data_dir), SALE_COLUMNS)


def missingness_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether discounts and birth dates in the cleaned sales are missing completely at random (MCAR)."""
    preparation = preprocessing.prepare_sales(
        SALES.read(spark, data_dir), [AMOUNT, UNITS, DISCOUNT]
    )
    return preprocessing.missingness(preparation.cleaned, preparation.discount_fill)


def outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR bounds and outlier counts for amount and discount in the prepared sales."""
    return preprocessing.build_outlier_report(
        preprocessing.prepare_sales(
            SALES.read(spark, data_dir), [AMOUNT, DISCOUNT, IS_OUTLIER]
        )
    )


def scaler_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fill value, mean and scale used to standardize each measure, and write them for reuse."""
    scaling_df = compute_scaling_params(
        inputs.load_measure_frequencies(spark, data_dir)
    )
    return ResultFolder.for_job(spark, "scaler_parameters", output_dir).write(
        "scaling", scaling_df
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase frequency, mean discount, spending, and first and last sale."""
    return preprocessing.build_customer_profiles(
        inputs.prepared(spark, data_dir, CUSTOMER, TIME, DISCOUNT, AMOUNT)
    )


def sku_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid sales whose unit price is an outlier for their product, such as mistyped prices."""
    sales_df = preprocessing.with_unit_amount(
        inputs.valid(spark, data_dir, ROW_NO, SKU, UNITS, AMOUNT)
    )
    return find_group_outliers(
        sales_df.where(f"{SKU} IS NOT NULL").drop(UNITS, AMOUNT), UNIT_AMOUNT, [SKU]
    )
