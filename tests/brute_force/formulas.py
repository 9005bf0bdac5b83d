"""Reference implementations of standard statistics on NumPy arrays."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

NORMAL = NormalDist()


def normal_tail(z):
    return math.erfc(z / math.sqrt(2)) / 2


def chi_squared_tail(x, dof):
    """Compute the chi-squared survival function using finite sums. Requires integer degrees of freedom."""
    if x <= 0:
        return 1.0
    powers = np.arange(dof % 2 / 2, dof / 2 - 0.25)
    series_sum = sum(
        math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1)) for k in powers
    )
    return series_sum + (math.erfc(math.sqrt(x / 2)) if dof % 2 else 0)


def incomplete_beta(x, a, b):
    """Compute the regularized incomplete beta function using its hypergeometric series."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2) + 1e-15:
        return 1 - incomplete_beta(1 - x, b, a)
    total, term, k = 1.0, 1.0, 0
    while term > 1e-17 * total:
        term *= x * (a + b + k) / (a + 1 + k)
        total, k = total + term, k + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return total / a * math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta)


def f_tail(f, dof_between, dof_within):
    return incomplete_beta(
        dof_within / (dof_within + dof_between * f), dof_within / 2, dof_between / 2
    )


def correlation_p(r, n):
    if r is None:
        return None
    return (
        0.0 if abs(r) >= 1 - 1e-12 else f_tail(r * r * (n - 2) / (1 - r * r), 1, n - 2)
    )


def rejects(p_value):
    return p_value is not None and p_value < 0.05


def non_null_values(column):
    return np.asarray(pd.Series(column).dropna(), dtype=float)


def is_constant(x):
    return len(set(x)) <= 1


def ranks(x):
    return pd.Series(np.asarray(x, dtype=float)).rank().to_numpy()


def pearson(x, y):
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    return (
        None
        if len(x) < 3 or is_constant(x) or is_constant(y)
        else float(np.corrcoef(x, y)[0, 1])
    )


def spearman(x, y):
    return pearson(ranks(x), ranks(y))


def fences(x):
    q1, q3 = np.quantile(x, [0.25, 0.75])
    return q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def is_out_of_bounds(x, lower, upper):
    return (x < lower - 1e-9) | (x > upper + 1e-9)


def population_shape(x):
    if is_constant(x):
        return {"std_pop": 0.0, "skewness": None, "kurtosis": None}
    m2, m3, m4 = (np.mean((x - x.mean()) ** power) for power in (2, 3, 4))
    return {
        "std_pop": math.sqrt(m2),
        "skewness": m3 / m2**1.5,
        "kurtosis": m4 / m2**2 - 3,
    }


def describe(x):
    series = pd.Series(x, dtype=float)
    zero_variance = is_constant(x)
    std = 0.0 if zero_variance and len(x) > 1 else series.std()
    return {
        "n": len(x),
        "mean": series.mean(),
        "median": series.median(),
        "std": std,
        "skewness": 0.0 if zero_variance and len(x) > 2 else series.skew(),
        "kurtosis": 0.0 if zero_variance and len(x) > 3 else series.kurt(),
        "minimum": series.min(),
        **{
            f"p{percentile}": series.quantile(percentile / 100)
            for percentile in (5, 25, 75, 95)
        },
        "maximum": series.max(),
        "cv_pct": 100 * std / (series.mean() + 1e-10),
    }


def _tie_term(pooled):
    return sum(
        int(t) ** 3 - int(t) for t in np.unique(pooled, return_counts=True)[1] if t > 1
    )


def mann_whitney(a, b, two_sided):
    """Return the Mann-Whitney U statistic, effect size and p-value."""
    if not len(a) or not len(b):
        return None, None, None
    b, n, n_pairs = np.sort(b), len(a) + len(b), len(a) * len(b)
    u = (np.searchsorted(b, a, "left") + np.searchsorted(b, a, "right")).sum() / 2
    pooled = np.concatenate([a, b])
    if is_constant(pooled):
        return u, u / n_pairs, 1.0
    sigma = math.sqrt(n_pairs / 12 * (n + 1 - _tie_term(pooled) / (n * (n - 1))))
    deviation = abs(u - n_pairs / 2) if two_sided else u - n_pairs / 2
    return (
        u,
        u / n_pairs,
        min(1.0, (1 + two_sided) * normal_tail((deviation - 0.5) / sigma)),
    )


def kruskal_wallis(groups):
    if len(groups) < 2 or is_constant(pooled := np.concatenate(groups)):
        return None, None
    n = len(pooled)
    ranks_by_group = np.split(
        ranks(pooled), np.cumsum([len(group) for group in groups])[:-1]
    )
    h = (
        12
        / (n * (n + 1))
        * sum(
            len(group) * (group.mean() - (n + 1) / 2) ** 2 for group in ranks_by_group
        )
    )
    h /= 1 - _tie_term(pooled) / (n**3 - n)
    return h, chi_squared_tail(h, len(groups) - 1)


def anova(groups):
    if len(groups) < 2 or all(map(is_constant, groups)):
        return None, None
    pooled, k = np.concatenate(groups), len(groups)
    ms_between = sum(
        len(group) * (group.mean() - pooled.mean()) ** 2 for group in groups
    ) / (k - 1)
    ms_within = sum(len(group) * group.var() for group in groups) / (len(pooled) - k)
    return ms_between / ms_within, f_tail(
        ms_between / ms_within, k - 1, len(pooled) - k
    )


def shapiro_wilk(x):
    x, n = np.sort(x), len(x)
    if n < 3 or is_constant(x):
        return None, None
    scores = np.array(
        [NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    unit_scores = scores / np.linalg.norm(scores)
    u = n**-0.5
    tail_weights = [
        unit_scores[-1]
        + np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], u)
    ]
    if n > 5:
        tail_weights.append(
            unit_scores[-2]
            + np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u)
        )
    if n == 3:
        weights = np.array([-1, 0, 1]) * math.sqrt(0.5)
    else:
        mid_weights = scores[len(tail_weights) : -len(tail_weights)]
        mid_weights = (
            mid_weights
            / np.linalg.norm(mid_weights)
            * math.sqrt(1 - 2 * np.sum(np.square(tail_weights)))
        )
        weights = np.concatenate(
            [-np.array(tail_weights), mid_weights, tail_weights[::-1]]
        )
    w = min(1.0, (weights @ (x - x.mean())) ** 2 / (n * x.var()))
    if n == 3 or w == 1:
        return w, max(
            0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        )
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mu = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        log_sigma = np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)
    else:
        y = math.log(1 - w)
        mu = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        log_sigma = np.polyval([0.0030302, -0.082676, -0.4803], math.log(n))
    return w, normal_tail((y - mu) / math.exp(log_sigma))


def kolmogorov_smirnov(x):
    if is_constant(x):
        return None, None
    n = len(x)
    fitted = NormalDist(x.mean(), x.std(ddof=1))
    cdf_values = np.array([fitted.cdf(value) for value in np.sort(x)])
    d = max(
        (np.arange(1, n + 1) / n - cdf_values).max(),
        (cdf_values - np.arange(n) / n).max(),
    )
    return d, 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * k * k * d * d * n) for k in range(1, 200)
    )


def normality(x):
    if len(x) < 3:
        return {
            "n": len(x),
            "test_name": "N/A",
            "statistic": None,
            "p_value": None,
            "is_normal": None,
        }
    name, test = (
        ("Shapiro-Wilk", shapiro_wilk)
        if len(x) < 5000
        else ("Kolmogorov-Smirnov", kolmogorov_smirnov)
    )
    statistic, p = test(x)
    return {
        "n": len(x),
        "test_name": name,
        "statistic": statistic,
        "p_value": p,
        "is_normal": (p or 0) > 0.05,
    }


def bin_numbers(x, bins):
    width = (x.max() - x.min()) / bins
    return (
        np.minimum(np.floor((x - x.min()) / width + 1e-9), bins - 1).astype(int)
        if width
        else np.zeros(len(x), int)
    )


def least_squares(design, y):
    """Fit ordinary least squares and return the coefficients and residuals."""
    scale = np.where(np.abs(design).max(axis=0) > 0, np.abs(design).max(axis=0), 1)
    coefficients = np.linalg.lstsq(design / scale, y, rcond=1e-10)[0] / scale
    return coefficients, y - design @ coefficients


def r_squared(design, y):
    return 1 - np.mean(least_squares(design, y)[1] ** 2) / y.var()
