"""Daily sales time series. The chain-wide series aggregates prepared sales; all others aggregate cleaned sales."""

from pyspark.sql import DataFrame, SparkSession

from tillstats.operators import timeseries
from tillstats.operators.aggregation import GLOBAL_GROUP_KEY
from tillstats.operators.timeseries import HAS_MIN_OBSERVED_DAYS
from tillstats.plans.series import (
    aggregate_daily_amounts,
    run_chain_series,
    run_series_by_dimension,
)
from tillstats.queries import inputs
from tillstats.schema import AMOUNT, CHANNEL, SKU, STORE, TIME
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import materialize


def _load_daily_amounts(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return aggregate_daily_amounts(
        inputs.cleaned(spark, data_dir, key, TIME, AMOUNT), [key]
    )


def _load_packed_series(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return timeseries.build_series_arrays(
        _load_daily_amounts(spark, data_dir, key), [key]
    )


def _load_chain_daily_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        aggregate_daily_amounts(inputs.prepared(spark, data_dir, TIME, AMOUNT))
    )


def daily_sales_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide sales for every calendar day, interpolating days with no sales."""
    return timeseries.fill_gaps(
        _load_chain_daily_amounts(spark, data_dir), [GLOBAL_GROUP_KEY]
    ).drop(GLOBAL_GROUP_KEY)


def daily_stl_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose chain-wide daily sales into trend, weekly seasonality and remainder; empty under 15 days of sales."""
    series_df = timeseries.build_series_arrays(
        _load_chain_daily_amounts(spark, data_dir), [GLOBAL_GROUP_KEY]
    ).where(HAS_MIN_OBSERVED_DAYS)
    return timeseries.explode_decomposition(
        timeseries.with_decomposition(series_df), []
    )


def daily_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of chain-wide daily sales for up to 30 lags."""
    series_df = timeseries.build_series_arrays(
        _load_chain_daily_amounts(spark, data_dir), [GLOBAL_GROUP_KEY]
    )
    return timeseries.explode_autocorrelation(
        timeseries.with_autocorrelation(series_df, partial=True), []
    )


def daily_series_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the chain-wide daily series with its stationarity, trend, weekly seasonality and autocorrelation."""
    results = ResultFolder.for_job(spark, "daily_series_analysis", output_dir)
    run_chain_series(inputs.prepared(spark, data_dir, TIME, AMOUNT), results)
    return results.read("summary")


def all_series_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full time series analysis per channel, store and product, and write the results and components."""
    dimensions = (CHANNEL, STORE, SKU)
    results = ResultFolder.for_job(spark, "all_series_analysis", output_dir)
    run_series_by_dimension(
        inputs.cleaned(spark, data_dir, *dimensions, TIME, AMOUNT), dimensions, results
    )
    return results.read("summary")


def store_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily sales from its first day to its last, interpolating days with no sales."""
    return timeseries.fill_gaps(
        _load_daily_amounts(spark, data_dir, STORE), [STORE]
    ).drop("n_rows")


def store_adf_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller unit root test for each store with sales on at least 15 days."""
    tests_df = timeseries.with_unit_root_test(
        _load_packed_series(spark, data_dir, STORE).where(HAS_MIN_OBSERVED_DAYS)
    )
    return tests_df.selectExpr(
        STORE,
        "n_days",
        "adf_lag AS used_lag",
        "adf_statistic AS statistic",
        "adf_p AS p_value",
        "adf_stationary AS stationary",
    )


def store_kpss_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPSS level stationarity test for each store with sales on at least 15 days."""
    tests_df = timeseries.with_stationarity_test(
        _load_packed_series(spark, data_dir, STORE).where(HAS_MIN_OBSERVED_DAYS)
    )
    return tests_df.selectExpr(
        *(
            STORE,
            "n_days",
            "kpss_bandwidth AS bandwidth",
            "kpss_statistic AS statistic",
        ),
        *("kpss_p AS p_value", "kpss_stationary AS stationary"),
    )


def store_stl_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend, weekly seasonality and remainder by day for each store with sales on at least 15 days."""
    stl_df = timeseries.with_decomposition(
        _load_packed_series(spark, data_dir, STORE).where(HAS_MIN_OBSERVED_DAYS)
    )
    return timeseries.explode_decomposition(stl_df, [STORE])


def _compute_store_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    autocorrelation_df = timeseries.with_autocorrelation(
        _load_packed_series(spark, data_dir, STORE), partial=True
    )
    return timeseries.explode_autocorrelation(autocorrelation_df, [STORE])


def store_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each store's daily sales for up to 30 lags."""
    return _compute_store_lag_correlations(spark, data_dir).select(
        STORE, "lag_days", "acf"
    )


def store_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each store's daily sales for up to 30 lags, flagging significant lags."""
    return (
        _compute_store_lag_correlations(spark, data_dir)
        .where("lag_days > 0")
        .drop("acf")
    )


def sku_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's daily series: its date range, its mean and how much of it is interpolated."""
    return timeseries.summarize_gaps(_load_daily_amounts(spark, data_dir, SKU), [SKU])


def sku_seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strength of trend and weekly seasonality for each product with sales on at least 15 days."""
    stl_df = timeseries.with_decomposition(
        _load_packed_series(spark, data_dir, SKU).where(HAS_MIN_OBSERVED_DAYS)
    )
    return stl_df.select(SKU, "n_days", "trend_strength", "seasonal_strength")


def sku_acf_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak autocorrelation, its lag and the lag-7 autocorrelation of each product's daily sales."""
    autocorrelation_df = timeseries.with_autocorrelation(
        _load_packed_series(spark, data_dir, SKU)
    )
    return autocorrelation_df.select(SKU, "n_days", "peak_lag", "peak_acf", "acf_lag7")
