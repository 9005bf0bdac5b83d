"""Naive reference implementations of the time-series statistics, using explicit loops and regressions."""

import math
from functools import cache

import numpy as np
import pandas as pd

from tests.brute_force.formulas import is_constant, least_squares, normal_tail


def fill_daily_gaps(sales):
    totals = sales.groupby("sale_day").monto_aplicado.agg(["size", "sum"])
    daily = totals.reindex(
        [day.date() for day in pd.date_range(totals.index.min(), totals.index.max())]
    )
    return pd.DataFrame(
        {
            "sale_day": daily.index,
            "n_rows": daily["size"].fillna(0).to_numpy(),
            "amount": daily["sum"].interpolate().to_numpy(),
            "is_filled": daily["sum"].isna().to_numpy(),
        }
    )


def autocorrelations(x):
    lags, e = min(30, len(x) // 2 - 1), x - x.mean()
    if lags < 1:
        return []
    return (
        [None] * (lags + 1)
        if is_constant(x)
        else [e[k:] @ e[: len(e) - k] / (e @ e) for k in range(lags + 1)]
    )


def partial_autocorrelation(acf, lag):
    if acf[0] is None:
        return None
    return np.linalg.solve(
        [[acf[abs(i - j)] for j in range(lag)] for i in range(lag)], acf[1 : lag + 1]
    )[-1]


def acf_peaks(x):
    acf = autocorrelations(x)
    if not acf or acf[0] is None:
        return dict.fromkeys(["peak_lag", "peak_acf", "acf_lag7"])
    lag = next(k for k in range(1, len(acf)) if acf[k] >= max(acf[1:]) - 1e-12)
    return {
        "peak_lag": lag,
        "peak_acf": acf[lag],
        "acf_lag7": acf[7] if len(acf) > 7 else None,
    }


def dickey_fuller(x):
    """Run the augmented Dickey-Fuller test and return (lag, statistic, p-value, is_stationary)."""
    diffs = np.diff(x)
    max_lag = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)

    def fit(lags, start):
        t = np.arange(start, len(diffs))
        design = np.column_stack(
            [np.ones(len(t)), x[t], *(diffs[t - k] for k in range(1, lags + 1))]
        )
        augmented = np.column_stack([design, diffs[t]])
        if (
            np.linalg.matrix_rank(
                augmented / (np.linalg.norm(augmented, axis=0) + 1e-300), 1e-10
            )
            < lags + 3
        ):
            return None
        coefficients, residuals = least_squares(design, diffs[t])
        rss = residuals @ residuals
        std_error = math.sqrt(rss / (len(t) - lags - 2)) * np.linalg.norm(
            np.linalg.pinv(design)[1]
        )
        return (
            len(t) * math.log(rss / len(t)) + 2 * (lags + 2),
            coefficients[1] / std_error,
        )

    candidates = [fit(lags, max_lag) for lags in range(max_lag + 1)]
    if None in candidates:
        return None, None, None, False
    lag = int(np.argmin([aic for aic, _ in candidates]))
    t = fit(lag, lag)[1]
    z = np.polyval(
        (
            [0.038269, 1.4412, 2.1659]
            if t <= -1.61
            else [-0.010368, -0.12745, 0.93202, 1.7339]
        ),
        t,
    )
    p = 0.0 if t < -18.83 else 1.0 if t > 2.74 else normal_tail(-z)
    return lag, t, p, p < 0.05


def kpss(x):
    """Run the KPSS test and return (bandwidth, statistic, p-value, is_stationary)."""
    if is_constant(x):
        return None, None, None, False
    n, e = len(x), x - x.mean()
    autocov = [e[j:] @ e[: n - j] / n for j in range(n)]
    pilot_lags = range(1, int(n ** (2 / 9)) + 1)
    s0 = autocov[0] + 2 * sum(autocov[j] for j in pilot_lags)
    s1 = 2 * sum(j * autocov[j] for j in pilot_lags)
    lags = min(n - 1, int(1.1447 * (n * (s1 / s0) ** 2) ** (1 / 3)))
    long_run_variance = autocov[0] + 2 * sum(
        (1 - j / (lags + 1)) * autocov[j] for j in range(1, lags + 1)
    )
    statistic = np.sum(np.cumsum(e) ** 2) / n**2 / long_run_variance
    p = np.interp(statistic, [0.347, 0.463, 0.574, 0.739], [0.10, 0.05, 0.025, 0.01])
    return lags, statistic, p, p > 0.05


@cache
def _local_line_matrix(size, span, beyond):
    """Build the LOESS smoother matrix: row i evaluates a weighted linear fit of the nearest points at point i."""
    matrix = np.zeros((size + 2 * beyond, size))
    for row, position in enumerate(range(-beyond, size + beyond)):
        nearest = np.argsort(np.abs(np.arange(size) - position), kind="stable")[:span]
        radius = np.abs(nearest - position).max() + max(0, span - size) // 2
        weights = (1 - (np.abs(nearest - position) / radius) ** 3) ** 3
        design = np.column_stack([np.ones(len(nearest)), nearest - position])
        matrix[row, nearest] = np.linalg.solve(
            design.T * weights @ design, design.T * weights
        )[0]
    return matrix


def stl(x):
    n, trend = len(x), np.zeros(len(x))
    for _ in range(5):
        cycles = np.zeros(n + 14)
        for weekday in range(7):
            subseries = (x - trend)[weekday::7]
            cycles[weekday::7] = _local_line_matrix(len(subseries), 15, 1) @ subseries
        low_pass = cycles
        for width in (7, 7, 3):
            low_pass = np.lib.stride_tricks.sliding_window_view(low_pass, width).mean(
                axis=1
            )
        seasonal = cycles[7:-7] - _local_line_matrix(n, 9, 0) @ low_pass
        trend = _local_line_matrix(n, 13, 0) @ (x - seasonal)
    return trend, seasonal, x - trend - seasonal


def stl_strengths(x):
    trend, seasonal, residual = stl(x)

    def strength(component):
        total_variance = (component + residual).var(ddof=1)
        return (
            0.0
            if total_variance <= 1e-18 * x.mean() ** 2
            else max(0.0, 1 - residual.var(ddof=1) / total_variance)
        )

    return {"trend_strength": strength(trend), "seasonal_strength": strength(seasonal)}


def is_long_enough(daily):
    return (~daily.is_filled).sum() >= 15


def summary(daily):
    x = daily.amount.to_numpy()
    names = [
        f"{test}_{metric}"
        for test in ("adf", "kpss")
        for metric in ("statistic", "p", "stationary")
    ]
    metrics = dict.fromkeys([*names, "trend_strength", "seasonal_strength"])
    if is_long_enough(daily):
        metrics = dict(zip(names, dickey_fuller(x)[1:] + kpss(x)[1:])) | stl_strengths(
            x
        )
    return {
        "n_days": len(x),
        "n_filled": daily.is_filled.sum(),
        "daily_mean": x.mean(),
        **metrics,
        **acf_peaks(x),
    }
