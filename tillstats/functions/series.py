"""Numerical steps on one gap-free series. They run inside tasks, on NumPy alone, in linear memory."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PERIOD = 7
SEASONAL_SPAN = 15
TREND_SPAN = 13
LOW_PASS_SPAN = 9
INNER_ITERATIONS = 5

# What is left of a column after projection counts as nothing below this share of its length.
_SINGULARITY_TOLERANCE = 1e-9
_ROWS_PER_BLOCK = 50_000


def _lagged_products(series: np.ndarray, max_lag: int) -> np.ndarray:
    centred = series - series.mean()
    return np.correlate(np.pad(centred, (0, max_lag)), centred)


def autocorrelations(series: np.ndarray, max_lag: int) -> np.ndarray:
    """The unadjusted autocorrelations at lags 0 to ``max_lag`` of a series that is not constant."""
    products = _lagged_products(series, max_lag)
    return products / products[0]


def partial_autocorrelations(acf: np.ndarray) -> np.ndarray:
    """The partial autocorrelations for the same lags as ``acf``, by the Durbin-Levinson recursion."""
    partial, weights = [1.0], np.empty(0)
    for lag in range(1, len(acf)):
        last = (acf[lag] - weights @ acf[lag - 1 : 0 : -1]) / (1 - weights @ acf[1:lag])
        weights = np.append(weights - last * weights[::-1], last)
        partial.append(last)
    return np.array(partial)


def kpss(series: np.ndarray) -> tuple[int, float] | None:
    """The bandwidth of Hobijn, Franses and Ooms (2004) and the KPSS statistic for level stationarity."""
    n = len(series)
    pilot = _lagged_products(series, int(n ** (2 / 9) + 1e-9))
    spread = 2 * pilot.sum() - pilot[0]
    moment = 2 * pilot @ np.arange(len(pilot))
    if abs(spread) <= 1e-14 * pilot[0]:
        return None
    bandwidth = min(n - 1, int(1.1447 * (n * (moment / spread) ** 2) ** (1 / 3)))
    products = _lagged_products(series, bandwidth)
    long_run = (
        2 * products @ (1 - np.arange(bandwidth + 1) / (bandwidth + 1)) - products[0]
    )
    running = np.cumsum(series - series.mean())
    return bandwidth, running @ running / n / long_run


def _adf_r_factor(series: np.ndarray, lags: int) -> np.ndarray | None:
    """R of the QR decomposition of [1, level, ``lags`` earlier changes, change]; None if singular or exact."""
    changes = sliding_window_view(np.diff(series), lags + 1)
    levels = series[lags:-1] - series.mean()
    triangle = np.zeros((lags + 3, lags + 3))
    for start in range(0, len(levels), _ROWS_PER_BLOCK):
        block = changes[start : start + _ROWS_PER_BLOCK]
        level = levels[start : start + _ROWS_PER_BLOCK]
        design = np.column_stack(
            [np.ones(len(level)), level, block[:, :-1][:, ::-1], block[:, -1]]
        )
        triangle = np.linalg.qr(np.vstack([design, triangle]), mode="r")
    independent = np.abs(np.diag(triangle)) > _SINGULARITY_TOLERANCE * np.linalg.norm(
        triangle, axis=0
    )
    return triangle if independent.all() else None


def dickey_fuller(series: np.ndarray) -> tuple[int, float] | None:
    """The lag order with the lowest AIC and the augmented Dickey-Fuller statistic, with a constant.

    The candidate models are nested, so one decomposition gives the residuals of them all.
    """
    n = len(series)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    widest = _adf_r_factor(series, max_lag) if max_lag >= 0 else None
    if widest is None:
        return None
    unexplained = np.cumsum(widest[::-1, -1] ** 2)[::-1][2:]
    lag = int(
        np.argmin((n - 1 - max_lag) * np.log(unexplained) + 2 * np.arange(max_lag + 1))
    )

    triangle = _adf_r_factor(series, lag)
    if triangle is None:
        return None
    level_row = np.linalg.inv(triangle[:-1, :-1])[1]
    residual_std = abs(triangle[-1, -1]) / math.sqrt(n - 1 - lag - (lag + 2))
    return lag, level_row @ triangle[:-1, -1] / (
        residual_std * np.linalg.norm(level_row)
    )


def _loess(size: int, span: int, beyond: int = 0):
    """A locally linear tricube smoother for ``size`` points, also evaluated ``beyond`` steps past each end."""
    width = min(span, size)
    targets = np.arange(-beyond, size + beyond)
    starts = np.clip(targets - span // 2, 0, size - width)
    # Away from the ends all windows look alike, so weights are worked out once per shape of window.
    shifts, shape_of = np.unique(starts - targets, return_inverse=True)
    offsets = shifts[:, None] + np.arange(width)
    radius = np.abs(offsets).max(axis=1, keepdims=True) + (span - width) // 2
    weights = (1 - (np.abs(offsets) / radius) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    centre = (weights * offsets).sum(axis=1, keepdims=True)
    variance = (weights * (offsets - centre) ** 2).sum(axis=1, keepdims=True)
    kernels = (weights * (1 - centre * (offsets - centre) / variance))[shape_of]
    windows = starts[:, None] + np.arange(width)
    return lambda values: np.einsum("ij,ij->i", values[windows], kernels)


def stl(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trend and weekly season by STL (Cleveland and others, 1990), without robustness weights."""
    n = len(series)
    by_weekday = {
        size: _loess(size, SEASONAL_SPAN, beyond=1)
        for size in {n // PERIOD, math.ceil(n / PERIOD)}
    }
    low_pass = _loess(n, LOW_PASS_SPAN)
    smooth_trend = _loess(n, TREND_SPAN)
    week = np.ones(PERIOD) / PERIOD
    moving_averages = np.convolve(np.convolve(week, week), np.ones(3) / 3)

    trend = np.zeros(n)
    seasonal = np.zeros(n)
    cycles = np.empty(n + 2 * PERIOD)
    for _ in range(INNER_ITERATIONS):
        detrended = series - trend
        for weekday in range(PERIOD):
            same_day = detrended[weekday::PERIOD]
            cycles[weekday::PERIOD] = by_weekday[len(same_day)](same_day)
        seasonal = cycles[PERIOD:-PERIOD] - low_pass(
            np.convolve(cycles, moving_averages, "valid")
        )
        trend = smooth_trend(series - seasonal)
    return trend, seasonal


def strength(component: np.ndarray, remainder: np.ndarray, level: float) -> float:
    """The share of the variance of component plus remainder that the component explains, from 0 to 1."""
    total = np.var(component + remainder, ddof=1)
    return (
        0.0
        if total <= 1e-18 * level**2
        else max(0.0, 1 - np.var(remainder, ddof=1) / total)
    )
