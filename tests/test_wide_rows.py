"""Check that full-width sales rows are never aggregated in the scan task. Uses synthetic sales."""

import re

import pytest

from tests import made_up
from tillstats.plans import preprocessing
from tillstats.plans.cleaning import clean_and_count, clean_sales
from tillstats.schema import ROW_NO, SALE_COLUMNS
from tillstats.sources.tables import SALES
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import materialize


def is_shuffled_after_scan(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    operators = " ".join(re.findall("Aggregate|Sort|Exchange|FileScan", plan))
    return operators.count("Exchange FileScan") == operators.count("FileScan") > 0


@pytest.fixture
def raw(spark, tmp_path):
    """Raw sales: 100 copies of one sale, two duplicate pairs, one spelling variant and one invalid row."""
    sales = [made_up.make_sale(boleta=1)] * 100 + [
        made_up.make_sale(boleta=None),
        made_up.make_sale(boleta=2),
    ] * 2
    sales += [
        made_up.make_sale(boleta=2, canal=" pos"),
        made_up.make_sale(boleta=3, unidades=0),
    ]
    made_up.write_table(
        tmp_path,
        "ventas",
        [{ROW_NO: row_no, **sale} for row_no, sale in enumerate(sales)][::-1],
    )
    return SALES.read(spark, str(tmp_path))


def test_cleaning_repartitions_before_deduplicating(spark, raw, either_way, tmp_path):
    def check_and_materialize(sales_df):
        assert is_shuffled_after_scan(sales_df)
        return materialize(sales_df)

    results = ResultFolder(spark, f"{tmp_path}/out")
    for sales_df in (
        clean_and_count(raw, check_and_materialize, results),
        check_and_materialize(clean_sales(raw)),
    ):
        assert sales_df.columns == [ROW_NO, *SALE_COLUMNS]
        assert sorted(row.row_no for row in sales_df.collect()) == [0, 100, 101, 104]
    assert results.read("counts").collect() == [(106, 101, 1, 4)]


def test_preprocessing_repartitions_before_deduplicating(
    spark, raw, tmp_path, monkeypatch
):
    shuffle_checks = []

    def check_and_materialize(sales_df):
        shuffle_checks.append(is_shuffled_after_scan(sales_df))
        return materialize(sales_df)

    monkeypatch.setattr(preprocessing, "materialize", check_and_materialize)
    results = ResultFolder(spark, f"{tmp_path}/out")
    preprocessing.run_preprocessing(raw, results)
    assert shuffle_checks == [True]
    assert sorted(row.row_no for row in results.read("sales").collect()) == [
        0,
        100,
        101,
        104,
    ]
