"""Property-based tests for the time-series functions, plus short, constant and very long series."""

import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import made_up
from tests.brute_force import expected, series as textbook
from tests.brute_force.tables import Tables
from tests.comparing import assert_same_rows
from tillstats.functions import series as numerics
from tillstats.queries import series

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=40
)
noisy_series = st.builds(
    lambda n, seed, drift: np.random.default_rng(seed).gamma(2, 100, n)
    + drift * np.arange(n),
    st.integers(15, 160),
    st.integers(0, 1000),
    st.floats(0, 50),
)


@deterministic_settings
@given(noisy_series)
def test_series_functions_match_reference_implementations(x):
    assert numerics.dickey_fuller(x) == pytest.approx(textbook.dickey_fuller(x)[:2])
    assert numerics.kpss(x) == pytest.approx(textbook.kpss(x)[:2])
    assert np.allclose(numerics.stl(x), textbook.stl(x)[:2])


@deterministic_settings
@given(noisy_series, st.floats(1e-6, 1e9))
def test_stationarity_tests_are_scale_invariant(x, scale):
    for stationarity_test in (numerics.dickey_fuller, numerics.kpss):
        assert stationarity_test(x * scale) == pytest.approx(stationarity_test(x))


@deterministic_settings
@given(
    st.integers(15, 5000),
    st.floats(-5, 5),
    st.lists(st.floats(0, 100), min_size=7, max_size=7),
)
def test_stl_remainder_is_zero_for_linear_trend_with_weekly_seasonality(
    n, slope, weekly_pattern
):
    x = 1000 + slope * np.arange(n) + np.resize(weekly_pattern, n)
    assert np.allclose(sum(numerics.stl(x)), x, atol=1e-7)


def test_dickey_fuller_is_independent_of_block_size(monkeypatch):
    x = np.random.default_rng(1).normal(size=500).cumsum()
    baseline = numerics.dickey_fuller(x)
    monkeypatch.setattr(numerics, "_ROWS_PER_BLOCK", 64)
    assert numerics.dickey_fuller(x) == pytest.approx(baseline)


def test_handles_constant_linear_and_short_series(spark, tmp_path):
    amounts_by_store = {
        1: [700.0] * 30,
        2: [100.0 + 3 * day for day in range(30)],
        3: [5.0],
        4: [5.0, 9.0, 2.0],
        5: [5.0, 9.0, 2.0, 4.0],
        6: [100.0 + 50 * (day % 7 == 5) for day in range(70)],
        7: [1.0 + day * day % 11 for day in range(14)],
    }
    sales = [
        made_up.make_sale(
            local_id=store,
            monto_aplicado=amount,
            fecha=str(made_up.FIRST_DAY + datetime.timedelta(day)),
        )
        for store, amounts in amounts_by_store.items()
        for day, amount in enumerate(amounts)
    ]
    tables = Tables(made_up.write_sales(tmp_path, sales))
    actual_df = series.all_series_analysis(spark, tables.folder, f"{tmp_path}/out")
    assert_same_rows(actual_df, expected.all_series_analysis(tables))
    assert actual_df.where("group_value = '6'").select(
        "peak_lag", "seasonal_strength"
    ).first() == (7, pytest.approx(1))
    assert spark.read.parquet(
        f"{tmp_path}/out/components/dimension=local_id"
    ).count() == len(sales)
    assert_same_rows(
        series.store_partial_autocorrelation(spark, tables.folder),
        expected.store_partial_autocorrelation(tables),
    )
