"""Time-series analysis of daily sales, for the chain as a whole and for its channels, stores and products."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstats.operators import timeseries
from tillstats.operators.aggregation import (
    GLOBAL_GROUP_KEY,
    ensure_group_keys,
    full_outer_join_all,
)
from tillstats.operators.frequencies import unpivot_dimensions
from tillstats.schema import AMOUNT, TIME
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import materialize

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = (
    *("n_days", "n_filled", "daily_mean"),
    *("adf_statistic", "adf_p", "adf_stationary"),
    *("kpss_statistic", "kpss_p", "kpss_stationary"),
    *("trend_strength", "seasonal_strength"),
    *("peak_lag", "peak_acf", "acf_lag7"),
)


def aggregate_daily_amounts(
    sales: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum amounts per group and local day. Without ``group_keys``, all sales form one group keyed by ``_scope``."""
    sales, group_keys = ensure_group_keys(sales, group_keys)
    return timeseries.daily_totals(sales, TIME, AMOUNT, group_keys)


def _analyse_series(
    daily_amounts: DataFrame, group_keys: Sequence[str], partial: bool = False
) -> DataFrame:
    """Compute and materialize each series' decomposition, autocorrelation and stationarity tests in one pass."""
    series = timeseries.build_series_arrays(daily_amounts, group_keys)
    return materialize(
        series.transform(timeseries.with_decomposition)
        .transform(timeseries.with_autocorrelation, partial)
        .transform(timeseries.with_stationarity_test)
        .transform(timeseries.with_unit_root_test)
    )


def run_chain_series(sales: DataFrame, results: ResultFolder) -> None:
    """Write the chain's gap-filled ``daily`` series, its ``components`` and ``autocorrelation``, and a ``summary``."""
    daily_amounts = materialize(aggregate_daily_amounts(sales))
    series = _analyse_series(daily_amounts, [GLOBAL_GROUP_KEY], partial=True)
    results.write_all(
        daily=timeseries.fill_gaps(daily_amounts, [GLOBAL_GROUP_KEY]).drop(
            GLOBAL_GROUP_KEY
        ),
        components=timeseries.explode_decomposition(series, []),
        autocorrelation=timeseries.explode_autocorrelation(series, []),
        summary=full_outer_join_all([series.select(*SUMMARY_COLUMNS)], []).fillna(
            0, ["n_days", "n_filled"]
        ),
    )
    n_days, n_filled = results.read("summary").select("n_days", "n_filled").first()
    if n_filled:
        log.warning(
            "%d of %d days had no sales and were filled by interpolation",
            n_filled,
            n_days,
        )
    if n_days - n_filled < timeseries.MIN_OBSERVED_DAYS:
        log.warning(
            "With sales on under %d days, the series is neither tested nor decomposed",
            timeseries.MIN_OBSERVED_DAYS,
        )


def run_series_by_dimension(
    sales: DataFrame, dimensions: Sequence[str], results: ResultFolder
) -> None:
    """Write a ``summary`` row for each level of each dimension, and the ``components`` partitioned by dimension."""
    group_keys = ["dimension", "group_value"]
    series = _analyse_series(
        aggregate_daily_amounts(
            unpivot_dimensions(sales, dimensions, [TIME, AMOUNT]), group_keys
        ),
        group_keys,
    )
    results.write(
        "components",
        timeseries.explode_decomposition(series, group_keys),
        partition_by=["dimension"],
    )
    results.write("summary", series.select(*group_keys, *SUMMARY_COLUMNS))
