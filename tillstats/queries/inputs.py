"""Loaders for a data directory's sales history at each processing stage: valid, cleaned and prepared."""

from pyspark.sql import DataFrame, SparkSession

from tillstats.operators.frequencies import FrequencyTable
from tillstats.plans.cleaning import clean_sales, filter_valid_sales
from tillstats.plans.preprocessing import (
    MEASURE_INPUTS,
    build_measure_frequencies,
    measure_values,
    prepare_sales,
)
from tillstats.sources.tables import SALES


def valid(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the given columns of the valid sales."""
    return filter_valid_sales(SALES.read(spark, data_dir)).select(*columns)


def cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``row_no`` and the given columns of the cleaned sales."""
    return clean_sales(SALES.read(spark, data_dir), columns)


def prepared(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``row_no`` and the given columns of the prepared sales."""
    return prepare_sales(SALES.read(spark, data_dir), columns).sales


def load_measure_frequencies(spark: SparkSession, data_dir: str) -> FrequencyTable:
    """Build the frequency table for the six measures of the prepared sales."""
    return build_measure_frequencies(
        measure_values(prepared(spark, data_dir, *MEASURE_INPUTS))
    )
