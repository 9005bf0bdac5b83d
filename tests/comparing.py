"""Order-insensitive row comparison with a floating-point tolerance."""

import math
from numbers import Integral, Real

import numpy as np
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 1e-9
# Subtracting amounts loses absolute precision, and for p-values near 1 a square root amplifies rounding error.
LOOSE_TOLERANCE_COLUMNS = {
    "fitted",
    "predicted",
    "residual",
    "trend",
    "seasonal",
    "rmse",
    "shapiro_p",
    "p_value",
}
LOOSE_ABSOLUTE_TOLERANCE = 1e-7
RANDOM_COLUMNS = ("ci_low", "ci_high", "reference_p")


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def _normalize_value(value):
    value = value.item() if isinstance(value, np.generic) else value
    return None if value != value else value


def _values_match(column, actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, Real):
        abs_tol = (
            LOOSE_ABSOLUTE_TOLERANCE
            if column in LOOSE_TOLERANCE_COLUMNS
            else ABSOLUTE_TOLERANCE
        )
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=abs_tol
        )
    return actual == expected


def assert_same_rows(actual, expected, unchecked=()) -> None:
    """Assert that columns match in order and rows match in any order. NaN in ``expected`` is treated as null."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    expected = (
        collect_records(expected) if isinstance(expected, DataFrame) else expected
    )
    expected = [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in expected
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    columns = [name for name in actual[0] if name not in unchecked]
    assert columns == [name for name in expected[0] if name not in unchecked]
    float_cols = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]
    int_cols = {
        name
        for name in columns
        if any(isinstance(row[name], Integral) for row in actual)
    }

    def sort_key(row):
        exact_values = [
            str(
                int(row[name])
                if name in int_cols and row[name] is not None
                else row[name]
            )
            for name in columns
            if name not in float_cols
        ]
        return exact_values, [
            -math.inf if row[name] is None else float(f"{row[name]:.9g}")
            for name in float_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatched_cols = [
            name
            for name in columns
            if not _values_match(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n  found  {actual_row}\n  wanted {expected_row}"
