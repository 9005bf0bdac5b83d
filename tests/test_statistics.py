"""Tests for the statistical operators, using published examples and degenerate samples."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.brute_force import formulas
from tests.comparing import assert_same_rows
from tillstats.operators.charts import compute_density_curve, compute_histogram
from tillstats.operators.contingency import chi_squared_test
from tillstats.operators.correlation import (
    compute_correlations,
    compute_line_points,
    pearson,
    fit_simple_regression,
)
from tillstats.operators.descriptive import compute_sample_statistics
from tillstats.operators.frequencies import build_frequency_table
from tillstats.operators.normality import normality_test, shapiro_wilk
from tillstats.operators.ranks import compare_samples, mann_whitney
from tillstats.operators.reconcile import find_mismatches
from tillstats.plans.exploration import build_correlation_heatmap

# The first data set of Anscombe (1973), and the weights of eleven men in Shapiro and Wilk (1965).
ANSCOMBE = list(
    zip(
        [10, 8, 13, 9, 11, 14, 6, 4, 12, 7, 5],
        [8.04, 6.95, 7.58, 8.81, 8.33, 9.96, 7.24, 4.26, 10.84, 4.82, 5.68],
    )
)
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


@pytest.fixture
def samples(frame):
    return lambda groups: frame(
        [(name, x) for name, values in groups.items() for x in values],
        "g string, x double",
    )


def test_sample_statistics_handle_small_constant_and_large_offset_samples(
    samples, either_way
):
    groups = {
        "none": [None],
        "one": [3],
        "two": [1, 2],
        "three": [1, 2, 9],
        "flat": [0.1] * 7,
        "far": 1e9 + np.arange(99) ** 2,
    }
    expected = [
        {"g": name, **formulas.describe(formulas.non_null_values(values))}
        for name, values in groups.items()
    ]
    assert_same_rows(
        compute_sample_statistics(build_frequency_table(samples(groups), "x", ["g"])),
        expected,
    )


def test_shapiro_wilk_matches_published_result(samples):
    result = shapiro_wilk(build_frequency_table(samples({"men": WEIGHTS}), "x")).first()
    assert (result.statistic, result.p_value) == pytest.approx(
        (0.78881, 0.006704), abs=1e-5
    )


def test_normality_test_is_selected_by_sample_size(samples, either_way):
    rng = np.random.default_rng(3)
    groups = {
        f"n{n}": rng.normal(50, 5, n).round(2)
        for n in (2, 3, 4, 5, 6, 11, 12, 4999, 5000)
    }
    groups |= {
        "flat": [0.1] * 9,
        "flat and long": [0.1] * 5000,
        "even": [1, 2, 3],
        "tied": [1, 1, 2],
        "none": [None],
    }
    expected = [
        {"g": name, **formulas.normality(formulas.non_null_values(values))}
        for name, values in groups.items()
    ]
    assert_same_rows(
        normality_test(build_frequency_table(samples(groups), "x", ["g"])), expected
    )


@pytest.mark.parametrize(
    "counts", [(200_000, 3, 90_000), (1, 257, 258, 259, 260, 1), (300, 1)]
)
def test_shapiro_wilk_preserves_precision_with_many_ties(frame, counts):
    values = [float(i * i) for i in range(len(counts))]
    freq_table = build_frequency_table(
        frame(zip(values, counts), "x double, times bigint"), "x", weight="times"
    )
    assert shapiro_wilk(freq_table).first().statistic == pytest.approx(
        formulas.shapiro_wilk(np.repeat(values, counts))[0], rel=1e-10
    )


def test_statistics_of_trillions_of_rows_do_not_overflow(frame):
    df = frame(
        [(1.0, True, 10**12), (2.0, True, 3 * 10**12), (1.0, False, 4 * 10**12)],
        "x double, a boolean, times bigint",
    )
    freq_table = build_frequency_table(df, "x", weight="times")
    assert mann_whitney(
        df, "x", col("a"), weight="times"
    ).first().effect == pytest.approx(0.875)
    assert compute_sample_statistics(freq_table).first().kurtosis == pytest.approx(
        1 / (3 / 8 * 5 / 8) - 6
    )
    two_point_limit = formulas.NORMAL.pdf(formulas.NORMAL.inv_cdf(5 / 8)) ** 2 / (
        3 / 8 * 5 / 8
    )
    assert shapiro_wilk(freq_table).first().statistic == pytest.approx(
        two_point_limit, rel=1e-8
    )


def test_mann_whitney_counts_pairs_and_retains_degenerate_groups(frame):
    a, b = [1, 4, 4, 6], [2, 4, 5]
    rows = [("mixed", x, x_in_a) for x_in_a, xs in ((True, a), (False, b)) for x in xs]
    rows += [
        ("equal", 7, True),
        ("equal", 7, False),
        ("one-sided", 1, True),
        ("unlabelled", 1, None),
    ]
    by_group = {
        row.g: row
        for row in mann_whitney(
            frame(rows, "g string, x int, a boolean"), "x", col("a"), ["g"]
        ).collect()
    }
    assert by_group["mixed"].u == sum((x > y) + (x == y) / 2 for x in a for y in b)
    assert by_group["equal"][1:] == (1, 1, 0.5, 0.5, 1.0)
    assert by_group["one-sided"][1:] == (1, 0, None, None, None)
    assert by_group["unlabelled"][1:] == (0, 0, None, None, None)


@pytest.mark.parametrize(
    ("groups", "has_f", "has_h"),
    [
        ({"a": [0.1] * 3, "b": [0.3] * 3}, False, True),
        ({"a": [0.1] * 3, "b": [0.1] * 3}, False, False),
        ({"a": [1, 2, 3], "lonely": [9], None: [4, 5]}, False, False),
        ({}, False, False),
    ],
)
def test_group_comparisons_are_null_where_undefined(samples, groups, has_f, has_h):
    (result,) = compare_samples(samples(groups), "x", "g", min_rows=2).collect()
    assert [value is not None for value in result[-4:]] == [has_f, has_f, has_h, has_h]


@pytest.mark.parametrize(
    ("counts", "dof", "chi2"),
    [
        ([[12, 5], [7, 9]], 1, 1.455996),
        ([[5, 5], [5, 6]], 1, 0),
        ([[9, 0, 0], [0, 4, 0], [0, 0, 2]], 4, 30),
        ([[3, 4]], 0, 0),
        ([], 0, 0),
    ],
)
def test_chi_squared_with_continuity_correction_and_empty_cells(
    frame, counts, dof, chi2
):
    rows = [
        (i, j)
        for i, row_counts in enumerate(counts)
        for j, count in enumerate(row_counts)
        for _ in range(count)
    ]
    result = chi_squared_test(
        frame([*rows, (None, 1)], "a int, b int"), "a", "b"
    ).first()
    assert (result.dof, result.chi2) == pytest.approx((dof, chi2), abs=1e-6)
    assert result.p_value == pytest.approx(formulas.chi_squared_tail(result.chi2, dof))
    assert (result.cramers_v is None) == (dof == 0)


def test_simple_regression_matches_anscombe(frame):
    fit_df = fit_simple_regression(frame(ANSCOMBE, "x int, y double"), "x", "y")
    result = fit_df.first()
    assert (result.slope, result.intercept, result.r2, result.p_value) == pytest.approx(
        (0.5001, 3.0001, 0.6665, 0.00217), abs=5e-5
    )
    points = compute_line_points(fit_df).collect()
    assert (len(points), points[0].x, points[-1].x, points[-1].y) == pytest.approx(
        (100, 4, 14, 10.0014), abs=1e-4
    )


def test_correlations_are_scale_invariant_and_skip_incomplete_rows(frame):
    df = frame([*ANSCOMBE, (None, 1.0)], "x double, y double").selectExpr(
        "*", "1e9 + 3 * y AS moved", "exp(y) AS bent", "0.1D AS flat"
    )
    pearson_r = {row[:2]: row.pearson_r for row in pearson(df, df.columns).collect()}
    spearman_rho = {
        (row.measure_a, row.measure_b): row.spearman_rho
        for row in compute_correlations(df, df.columns).collect()
    }
    assert (
        pearson_r["x", "y"]
        == pytest.approx(0.81642, abs=1e-5)
        == pearson_r["x", "moved"]
    )
    assert (
        spearman_rho["x", "y"] == spearman_rho["x", "bent"]
        and spearman_rho["y", "bent"] == 1
    )
    assert pearson_r["x", "flat"] is None and spearman_rho["x", "flat"] is None


def test_heatmap_uses_pearson_only_between_normal_measures(frame):
    schema = "measure_a string, measure_b string, n bigint, pearson_r double, spearman_rho double"
    pairs_df = frame(
        [
            ("a", "b", 100, -0.314, 0.9),
            ("a", "c", 100, 0.9, -0.001),
            ("b", "c", 100, None, None),
        ],
        schema,
    )
    cells = {
        row[:2]: (row.method, row.label)
        for row in build_correlation_heatmap(pairs_df, ["a", "b"]).collect()
    }
    assert len(cells) == 9 and cells["c", "c"] == ("-", "1.00")
    assert cells["a", "b"] == cells["b", "a"] == ("Pearson", "-0.31*")
    assert (cells["c", "a"], cells["c", "b"]) == (
        ("Spearman", "-0.00"),
        ("Spearman", None),
    )


def test_charts_handle_constant_values_and_extreme_outliers(samples):
    freq_table = build_frequency_table(
        samples({"flat": [2, 2], "wide": [*range(100), 1e12], "none": [None]}),
        "x",
        ["g"],
    )
    bins_df = (
        compute_histogram(freq_table)
        .groupBy("g")
        .agg(F.count("*"), F.sum("n_rows"), F.min("bin_low"), F.max("bin_high"))
    )
    assert sorted(map(tuple, bins_df.collect())) == [
        ("flat", 1, 2, 1.5, 2.5),
        ("wide", 10_000, 101, 0, 1e12),
    ]
    assert dict(compute_density_curve(freq_table).groupBy("g").count().collect()) == {
        "wide": 200
    }


def test_find_mismatches_reports_each_differing_field(frame):
    left_df = frame(
        [(1, 1.0, None), (2, 1.0, 5), (3, 1.0, 5), (4, 0.0, 0)],
        "k int, a double, b int",
    )
    right_df = frame(
        [(1, 1.004, None), (2, 1.0, None), (3, 1.1, 5)], "k int, a double, b int"
    )
    mismatches_df = find_mismatches(left_df, right_df, ["k"], absolute=0.005).select(
        "k", "field_name", "difference"
    )
    assert sorted(map(tuple, mismatches_df.collect())) == [
        (2, "b", "changed"),
        (3, "a", "changed"),
        (4, "a", "only_left"),
        (4, "b", "only_left"),
    ]
    assert find_mismatches(left_df, left_df, ["k"]).isEmpty()
