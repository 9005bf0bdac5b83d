"""Compare every deterministic query with its brute-force reference implementation on edge-case data."""

import pytest

from tests.brute_force import expected
from tests.comparing import RANDOM_COLUMNS, assert_same_rows
from tests.running import QUERIES, SPLIT_SETTINGS, prefetch_query_results

# Together, these queries cover every operator with a separate code path for large groups or large lookups.
SPLIT_QUERIES = """
    load_sales_csv preprocess_sales missingness_tests sku_price_outliers describe_amount_by_group level_frequencies
    channel_store_crosstab amount_average_ranks measure_histograms measure_densities amount_box_statistics
    correlations_by_store channel_amount_tests hypotheses_by_month store_vs_rest_tests residual_qq_points
    store_file_reports consolidate_sales
""".split()


@pytest.fixture(scope="module")
def in_another_zone(request, spark, odd):
    return prefetch_query_results(
        request, spark, odd.folder, {"spark.sql.session.timeZone": "Pacific/Auckland"}
    )


@pytest.fixture(scope="module")
def with_split_groups(request, spark, odd):
    return prefetch_query_results(request, spark, odd.folder, SPLIT_SETTINGS)


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(expected, name)])
def test_matches_brute_force_in_any_time_zone(in_another_zone, odd, name):
    assert_same_rows(
        in_another_zone[name].result(), getattr(expected, name)(odd), RANDOM_COLUMNS
    )


@pytest.mark.parametrize("name", SPLIT_QUERIES)
def test_matches_brute_force_when_groups_are_split(with_split_groups, odd, name):
    assert_same_rows(
        with_split_groups[name].result(), getattr(expected, name)(odd), RANDOM_COLUMNS
    )
