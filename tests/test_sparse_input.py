"""Query behaviour on sparse input: empty tables, missing groups and constant columns."""

import pytest

from tests import made_up
from tests.brute_force import expected
from tests.brute_force.tables import Tables
from tests.comparing import RANDOM_COLUMNS, assert_same_rows
from tests.running import QUERIES, prefetch_query_results
from tillstats.errors import InsufficientDataError

EMPTY_INPUT_ROW_COUNTS = {
    "column_profile": 15,
    "clean_sales": 0,
    "preprocess_sales": 0,
    "missingness_tests": 5,
    "outlier_limits": 3,
    "explore_sales": 64,
    "pearson_matrix": 15,
    "channel_store_crosstab": 0,
    "approx_outlier_limits": 2,
    "approx_distinct_counts": 1,
    "discount_units_effect": 1,
    "daily_series_analysis": 1,
    "slice_reports": 32,
    "seeded_sample": 0,
    "daily_totals_reconcile": 0,
    "sales_history_merge": 0,
    "store_files_upsert": 0,
    "consolidate_sales": 0,
    "stream_store_daily_totals": 0,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in made_up.SCHEMAS:
        made_up.write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def uniform(tmp_path_factory):
    """Six sales that differ only in their amount."""
    sales = [made_up.make_sale(monto_aplicado=100.0 * i * i) for i in range(1, 7)]
    return Tables(made_up.write_sales(tmp_path_factory.mktemp("uniform"), sales))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty):
    return prefetch_query_results(request, spark, empty)


@pytest.fixture(scope="module")
def on_uniform_sales(request, spark, uniform):
    return prefetch_query_results(request, spark, uniform.folder)


@pytest.mark.parametrize(("name", "rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_empty_tables_return_expected_row_counts(on_empty_tables, name, rows):
    assert len(on_empty_tables[name].result()) == rows


@pytest.mark.parametrize(
    "name", ["load_summary", "load_sales_csv", "model_coefficients"]
)
def test_jobs_requiring_rows_raise_on_empty_input(spark, empty, name):
    with pytest.raises(InsufficientDataError):
        QUERIES[name](spark, empty)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "preprocess_sales",
            "scaler_parameters",
            "missingness_tests",
            "correlation_matrix",
            "discount_units_effect",
        ),
        *(
            "hypotheses_by_month",
            "store_vs_rest_tests",
            "store_report_text",
            "slice_reports",
            "daily_series_analysis",
        ),
    ],
)
def test_constant_columns_match_brute_force(on_uniform_sales, uniform, name):
    assert_same_rows(
        on_uniform_sales[name].result(),
        getattr(expected, name)(uniform),
        RANDOM_COLUMNS,
    )


@pytest.mark.parametrize(
    ("name", "hypothesis"),
    [
        ("app_vs_web_amount", "h1"),
        ("senior_amount_test", "h3"),
        ("store_amount_test", "h4"),
        ("frequency_discount_test", "h5"),
        ("hypothesis_suite", "h1"),
    ],
)
def test_missing_groups_raise_error_naming_the_hypothesis(
    spark, uniform, name, hypothesis
):
    with pytest.raises(InsufficientDataError, match=hypothesis):
        QUERIES[name](spark, uniform.folder)


def test_falls_back_to_other_channels_with_warning(spark, tmp_path, caplog):
    sales = [
        made_up.make_sale(canal=channel, monto_aplicado=1.0 + i)
        for i, channel in enumerate(["WEB", "POS", "cct", None] * 3)
    ]
    tables = Tables(made_up.write_sales(tmp_path, sales))
    result_df = QUERIES["app_vs_web_amount"](spark, tables.folder)
    assert_same_rows(result_df, expected.app_vs_web_amount(tables))
    assert result_df.first()[:2] == ("CCT", "POS") and "stand in" in caplog.text


def test_all_null_measures_stay_null(spark, tmp_path):
    sales = [
        made_up.make_sale(
            boleta=i, porcentaje_descuento=None, fecha=None, codigo_cliente=None
        )
        for i in range(3)
    ]
    preprocessed = QUERIES["preprocess_sales"](
        spark, made_up.write_sales(tmp_path, sales)
    ).collect()
    assert [row[-7:] for row in preprocessed] == [
        (False, 0, 0, None, 0, None, None)
    ] * 3


@pytest.mark.parametrize(("extra_amount", "is_mcar"), [(0.0, True), (500.0, False)])
def test_birth_date_missingness_uses_other_measures_when_discount_is_all_null(
    spark, tmp_path, extra_amount, is_mcar
):
    sales = [
        made_up.make_sale(porcentaje_descuento=None, monto_aplicado=100.0 + i)
        for i in range(8)
    ]
    sales += [
        row
        | {
            "fecha_nacimiento": None,
            "monto_aplicado": row["monto_aplicado"] + extra_amount,
        }
        for row in sales
    ]
    result_df = QUERIES["missingness_tests"](
        spark, made_up.write_sales(tmp_path, sales)
    )
    by_measure = {
        row.measure: row
        for row in result_df.collect()
        if row.missing_column == "fecha_nacimiento"
    }
    assert by_measure["porcentaje_descuento"][2:8] == (8, 8, None, None, None, is_mcar)
    assert (by_measure["monto_aplicado"].differs, by_measure["unidades"].p_value) == (
        not is_mcar,
        1,
    )
