"""Daily time series for any number of groups: gap filling, stationarity, weekly seasonality and autocorrelation.

Rows are aggregated to one total per group and day before they are shuffled by group, so the size of a series
is bounded by its date range, not by its sales volume. Each series is then collected into an array in a single row;
the ``with_...`` transforms add columns to these rows, and Spark evaluates chained transforms in one pass.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead, pandas_udf, to_date

from tillstats.functions import series as numerics
from tillstats.functions.distributions import holds, normal_tail, is_significant
from tillstats.functions.formulas import (
    derive,
    evaluate_once,
    to_named_columns,
    number,
    polynomial,
    quoted,
)
from tillstats.operators.aggregation import summarize
from tillstats.schema import DAY
from tillstats.settings import task_count

# Serialize the module with the tasks, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(numerics)

# Two weeks and a day: series with fewer observed days get no stationarity tests or decomposition.
MIN_OBSERVED_DAYS = 2 * numerics.PERIOD + 1
HAS_MIN_OBSERVED_DAYS = f"n_days - n_filled >= {MIN_OBSERVED_DAYS}"
MAX_LAG = 30

_GAP_SUMMARY = {
    "first_day": f"min({DAY})",
    "last_day": f"max({DAY})",
    "n_days": "int(sum(gap + 1))",
    "n_filled": "int(sum(gap))",
    "longest_gap": "max(gap)",
    "longest_gap_start": f"min_by(if(gap > 0, date_add({DAY}, 1), NULL), struct(-gap, {DAY}))",
    "daily_mean": "sum((amount + slope * gap / 2) * (gap + 1)) / sum(gap + 1)",
}
_IS_NON_CONSTANT = "array_min(amounts) < array_max(amounts)"
_Z_CRITICAL_95 = 1.959964

# MacKinnon's (1994) response surface for a unit-root regression with a constant: the valid range of the
# test statistic, the breakpoint between its two polynomials, and their coefficients.
_ADF_RANGE = (-18.83, 2.74)
_ADF_BREAK = -1.61
_ADF_LOWER = (2.1659, 1.4412, 0.038269)
_ADF_UPPER = (1.7339, 0.93202, -0.12745, -0.010368)

# (critical value, significance level) pairs for level stationarity (Kwiatkowski et al., 1992).
_KPSS_LEVELS = ((0.347, 0.10), (0.463, 0.05), (0.574, 0.025), (0.739, 0.01))

SeriesFunction = Callable[[np.ndarray], tuple | None]


def daily_totals(
    df: DataFrame, time_col: str, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and total ``amount`` per group and ``sale_day``, dropping rows with a null time or key."""
    totals = summarize(
        df.withColumn(DAY, to_date(time_col)),
        [*by, DAY],
        n_rows="count(*)",
        amount=f"sum({quoted(value_col)})",
    )
    return totals.dropna(subset=[*by, DAY])


def _with_gap_and_slope(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the number of missing days after each observed day (``gap``) and the ``slope`` to interpolate them."""
    window = Window.partitionBy(*by).orderBy(DAY)
    with_next = daily.withColumns(
        {"next_day": lead(DAY).over(window), "next_amount": lead("amount").over(window)}
    )
    return derive(
        with_next,
        gap=f"nvl(datediff(next_day, {DAY}) - 1, 0)",
        slope="nvl((next_amount - amount) / (gap + 1), 0)",
    )


def fill_gaps(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per calendar day in each group's date range, linearly interpolating missing days."""
    day_columns = to_named_columns(
        sale_day=f"date_add({DAY}, step)",
        n_rows="if(step = 0, n_rows, 0)",
        amount="amount + slope * step",
        is_filled="step > 0",
    )
    return derive(
        _with_gap_and_slope(daily, by), step="explode(sequence(0, gap))"
    ).select(*by, *day_columns)


def summarize_gaps(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with the date range, mean and gap statistics of its gap-filled series.

    ``longest_gap_start`` is the first day of the longest gap, the earliest if several tie.
    """
    return summarize(_with_gap_and_slope(daily, by), by, **_GAP_SUMMARY)


def build_series_arrays(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the output of :func:`summarize_gaps` with each gap-filled series in the array column ``amounts``."""
    segments = _with_gap_and_slope(
        daily.repartition(task_count(daily.sparkSession), *by), by
    )
    sorted_segments_expr = (
        f"sort_array(collect_list(struct({DAY}, amount, slope, gap)))"
    )
    aggregated = summarize(segments, by, **_GAP_SUMMARY, runs=sorted_segments_expr)
    fill_expr = "flatten(transform(runs, run -> transform(sequence(0, run.gap), step -> run.amount + run.slope * step)))"
    return aggregated.withColumn("amounts", evaluate_once(expr(fill_expr))).drop("runs")


def _apply_series_function(
    series: DataFrame, func: SeriesFunction, condition: str, **fields: str
) -> DataFrame:
    """Apply ``func`` to each series array that meets ``condition`` and add its results as the typed ``fields``."""
    null_result = (None,) * len(fields)

    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in fields.items()))
    def series_udf(batch: pd.Series) -> pd.DataFrame:
        results = [
            null_result if amounts is None else func(amounts) or null_result
            for amounts in batch
        ]
        return pd.DataFrame(
            {
                name: pd.Series(column, dtype=object)
                for name, column in zip(fields, zip(*results))
            }
        )

    result_df = series.withColumn(
        "found", series_udf(expr(f"if({condition}, amounts, NULL)"))
    )
    return result_df.select(*series.columns, "found.*")


def with_unit_root_test(series: DataFrame) -> DataFrame:
    """Add the augmented Dickey-Fuller test: ``adf_lag``, ``adf_statistic``, ``adf_p`` and ``adf_stationary``.

    All are null for a short series. ``adf_stationary`` is false if the regression is singular or an exact fit.
    """
    adf_df = _apply_series_function(
        series,
        numerics.dickey_fuller,
        HAS_MIN_OBSERVED_DAYS,
        adf_lag="int",
        adf_statistic="double",
    )
    t, (t_min, t_max) = "adf_statistic", map(number, _ADF_RANGE)
    surface = f"if({t} <= {number(_ADF_BREAK)}, {polynomial(t, _ADF_LOWER)}, {polynomial(t, _ADF_UPPER)})"
    return derive(
        adf_df,
        adf_p=f"CASE WHEN {t} < {t_min} THEN 0D WHEN {t} > {t_max} THEN 1D ELSE {normal_tail(f'-{surface}')} END",
        adf_stationary=f"if({HAS_MIN_OBSERVED_DAYS}, {is_significant('adf_p')}, NULL)",
    )


def with_stationarity_test(series: DataFrame) -> DataFrame:
    """Add the KPSS test: ``kpss_bandwidth``, ``kpss_statistic``, ``kpss_p`` and ``kpss_stationary``.

    The p-value is interpolated from the table of critical values, so it is clamped to [0.01, 0.10]. All are
    null for a short series. ``kpss_stationary`` is false for a constant series.
    """
    is_testable = f"{HAS_MIN_OBSERVED_DAYS} AND {_IS_NON_CONSTANT}"
    kpss_df = _apply_series_function(
        series,
        numerics.kpss,
        is_testable,
        kpss_bandwidth="int",
        kpss_statistic="double",
    )
    (first, first_p), *_, (last, last_p) = _KPSS_LEVELS
    branches = [
        f"WHEN kpss_statistic <= {first}D THEN {first_p}D",
        f"WHEN kpss_statistic >= {last}D THEN {last_p}D",
    ]
    for (low, low_p), (high, high_p) in pairwise(_KPSS_LEVELS):
        slope = number((high_p - low_p) / (high - low))
        branches.append(
            f"WHEN kpss_statistic < {high}D THEN {low_p}D + (kpss_statistic - {low}D) * {slope}"
        )
    is_stationary = f"if({HAS_MIN_OBSERVED_DAYS}, {holds('kpss_p')}, NULL)"
    return derive(
        kpss_df, kpss_p=f"CASE {' '.join(branches)} END", kpss_stationary=is_stationary
    )


def with_decomposition(series: DataFrame) -> DataFrame:
    """Add the STL arrays ``trends`` and ``seasonals``, and ``trend_strength`` and ``seasonal_strength``.

    All are null for a short series.
    """

    def decompose(amounts: np.ndarray) -> tuple:
        components = numerics.stl(amounts)
        remainder = amounts - sum(components)
        return *components, *(
            numerics.strength(component, remainder, amounts.mean())
            for component in components
        )

    return _apply_series_function(
        series,
        decompose,
        HAS_MIN_OBSERVED_DAYS,
        trends="array<double>",
        seasonals="array<double>",
        trend_strength="double",
        seasonal_strength="double",
    )


def with_autocorrelation(series: DataFrame, partial: bool = False) -> DataFrame:
    """Add the array ``acfs``, and ``pacfs`` if ``partial`` is set, for lags 0 to ``max_lag``.

    ``max_lag`` is at most 30 and less than half the series length. ``peak_lag`` is the positive lag with the
    highest autocorrelation, ``peak_acf``; ties go to the smallest lag. ``acf_lag7`` is the weekly autocorrelation.
    The results are null for a constant series or one too short for lag 1.
    """

    def compute_autocorrelations(amounts: np.ndarray) -> tuple:
        acf = numerics.autocorrelations(amounts, min(MAX_LAG, len(amounts) // 2 - 1))
        return acf, numerics.partial_autocorrelations(acf) if partial else None

    with_max_lag = derive(series, max_lag=f"int(least({MAX_LAG}, n_days div 2 - 1))")
    is_eligible = f"max_lag >= 1 AND {_IS_NON_CONSTANT}"
    lagged_acfs = f"slice(acfs, 2, {MAX_LAG})"
    return derive(
        _apply_series_function(
            with_max_lag,
            compute_autocorrelations,
            is_eligible,
            acfs="array<double>",
            pacfs="array<double>",
        ),
        peak_lag=f"int(array_position(transform({lagged_acfs}, acf -> acf >= array_max({lagged_acfs}) - 1e-12), true))",
        peak_acf="get(acfs, peak_lag)",
        acf_lag7=f"get(acfs, {numerics.PERIOD})",
    )


def explode_decomposition(decomposed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`with_decomposition` to one row per day and add the ``residual``."""
    exploded = decomposed.selectExpr("*", "posexplode(amounts) AS (day_no, amount)")
    components = to_named_columns(
        trend="trends[day_no]",
        seasonal="seasonals[day_no]",
        residual="amount - trend - seasonal",
    )
    return exploded.select(
        *by,
        *to_named_columns(sale_day="date_add(first_day, day_no)"),
        "amount",
        *components,
    )


def explode_autocorrelation(acf_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`with_autocorrelation` to one row per lag.

    ``significant`` flags partial autocorrelations outside the 95% confidence band for white noise.
    """
    lags = derive(
        acf_df.where("max_lag >= 1"), lag_days="explode(sequence(0, max_lag))"
    )
    significant = f"nvl(abs(pacf) > {_Z_CRITICAL_95}D / sqrt(n_days), false)"
    return lags.select(
        *by,
        "lag_days",
        *to_named_columns(
            acf="acfs[lag_days]", pacf="pacfs[lag_days]", significant=significant
        ),
    )
