"""Tests that randomized and sketch-based results stay within their error bounds and are reproducible."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, lit

from tests import made_up
from tests.brute_force import expected, formulas
from tests.comparing import RANDOM_COLUMNS, assert_same_rows, collect_records
from tillstats.operators import sampling, sketches
from tillstats.plans import group_reports
from tillstats.queries import description, model, stores
from tillstats.sources.tables import SALES, UPLOADS


def assert_bootstrap_interval(actual, amounts):
    """Assert that each bound is within 0.5 percentage points of its nominal percentile in an independent bootstrap."""
    rng = np.random.default_rng(0)
    resample_size = min(500, len(amounts))
    means = (
        sum(rng.choice(np.asarray(amounts), 200_000) for _ in range(resample_size))
        / resample_size
    )
    for bound, levels in (
        (actual["ci_low"], [0.02, 0.03]),
        (actual["ci_high"], [0.97, 0.98]),
    ):
        low, high = np.quantile(means, levels)
        assert low * (1 - 1e-12) <= bound <= high * (1 + 1e-12)


def assert_reference_p(actual, amounts):
    """Assert that the p-value implies an integer Mann-Whitney U and an effect size within 2/sqrt(draws) of expected."""
    if amounts.nunique() == 1:
        assert actual["reference_p"] == 1
        return
    n, m = len(amounts), min(1000, len(amounts))
    expected_effect = (
        ((amounts - amounts.mean()) / amounts.std(ddof=0))
        .map(formulas.NORMAL.cdf)
        .mean()
    )
    tie_term = sum(t**3 - t for t in amounts.value_counts())
    u_std = math.sqrt(n * m / 12 * (n + m + 1 - tie_term / (n + m) / (n + m - 1)))
    u_deviation = 0.5 - u_std * formulas.NORMAL.inv_cdf(actual["reference_p"] / 2)
    assert abs(u_deviation / n / m - abs(expected_effect - 0.5)) <= 2 / math.sqrt(m)
    u_statistic = n * m / 2 + u_deviation
    assert actual["reference_p"] == 1 or u_statistic == pytest.approx(
        round(u_statistic), abs=1e-3
    )


def assert_rank_error(estimate, values, quantile):
    sorted_values, n = np.sort(values), len(values)
    low = max(1, math.floor((quantile - 0.001) * n))
    high = min(n, math.ceil((quantile + 0.001) * n) + 1)
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def strata(sales):
    return [
        sales.local_id,
        *(
            pd.qcut(sales[name].astype(float).rank(method="first"), 10)
            for name in ("row_no", "monto_aplicado")
        ),
    ]


@pytest.fixture
def numbered(spark):
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS g", "double(id * id % 1009) AS x"
    )


def test_sample_is_uniform_and_preserves_values(spark, medium):
    sample_pdf = stores.seeded_sample(spark, medium.folder).toPandas()
    is_sampled = medium.valid.row_no.isin(sample_pdf.row_no)
    assert len(sample_pdf) == is_sampled.sum() == 2000
    assert list(sample_pdf.sort_values("row_no").monto_aplicado) == list(
        medium.valid[is_sampled].sort_values("row_no").monto_aplicado
    )
    for stratum in strata(medium.valid):
        assert (
            stratum.value_counts(normalize=True)
            .sub(stratum[is_sampled].value_counts(normalize=True), fill_value=0)
            .abs()
            .max()
            < 0.03
        )


def test_store_sample_sizes_are_exact(spark, medium):
    sample_pdf = stores.seeded_store_samples(spark, medium.folder).toPandas()
    store_counts = medium.valid.groupby("local_id").size()
    assert sample_pdf.row_no.is_unique
    assert (
        sample_pdf.groupby("local_id").size().to_dict()
        == store_counts.clip(upper=500).to_dict()
    )
    assert (
        dict(zip(sample_pdf.local_id, sample_pdf.store_rows)) == store_counts.to_dict()
    )


def test_group_sample_depends_only_on_group_rows_and_seed(numbered, either_way):
    def sample_hot_key(df, seed):
        return {
            row.id
            for row in sampling.sample_rows(df, "id", 25, ["g"], seed)
            .where("g = 0")
            .collect()
        }

    assert (
        sample_hot_key(numbered, 1)
        == sample_hot_key(numbered.where("g < 5").repartition(3), 1)
        != sample_hot_key(numbered, 2)
    )


def test_sampling_recovers_from_insufficient_candidates(numbered, monkeypatch):
    baseline_df = sampling.sample_rows(numbered, "id", 25, ["g"])
    monkeypatch.setattr(sampling, "CANDIDATE_MARGIN", -2)
    assert_same_rows(sampling.sample_rows(numbered, "id", 25, ["g"]), baseline_df)


def test_split_has_exact_size_and_is_balanced_across_strata(spark, medium):
    subsets = dict(
        model.train_test_assignment(spark, medium.folder)
        .select("row_no", "subset")
        .collect()
    )
    is_train = medium.prepared.row_no.map(subsets) == "train"
    assert (len(subsets), is_train.sum()) == (len(is_train), 7 * len(is_train) // 10)
    for stratum in strata(medium.prepared):
        stratum_stats = is_train.groupby(stratum, observed=True).agg(["mean", "size"])
        assert (
            (stratum_stats["mean"] - 0.7).abs() <= 3 / np.sqrt(stratum_stats["size"])
        ).all()


@pytest.mark.parametrize("n", [0, 1, 2, 90])
def test_split_size_is_rounded_down_exactly(spark, n):
    assert (
        sampling.split_train_test(spark.range(n), "id")
        .where("subset = 'train'")
        .count()
        == 7 * n // 10
    )


def test_split_depends_on_seed_but_not_partitioning(numbered):
    def get_train_ids(df, seed):
        return {
            row.id
            for row in sampling.split_train_test(df, "id", seed)
            .where("subset = 'train'")
            .collect()
        }

    assert (
        get_train_ids(numbered, 5)
        == get_train_ids(numbered.repartition(5), 5)
        != get_train_ids(numbered, -5)
    )


@pytest.mark.parametrize("seed", ["42", 4.2, True, None, 2**70])
def test_rejects_invalid_seed(numbered, seed):
    with pytest.raises(ValueError, match="seed"):
        sampling.split_train_test(numbered, "id", seed)


def test_bootstrap_intervals_match_an_independent_simulation(spark, odd):
    actual = {
        row["local_id"]: row
        for row in collect_records(stores.store_bootstrap_intervals(spark, odd.folder))
    }
    amounts = dict(list(odd.cleaned.groupby("local_id").monto_aplicado))
    assert actual.keys() == amounts.keys()
    for store, row in actual.items():
        n = len(amounts[store])
        assert (row["n"], row["resample_size"], row["mean"]) == pytest.approx(
            (n, min(n, 500), amounts[store].mean())
        )
        assert_bootstrap_interval(row, amounts[store])


def test_normal_reference_effect_is_close_to_expected_value(spark, medium):
    actual = {
        row.local_id: row
        for row in stores.store_normal_reference_test(spark, medium.folder).collect()
    }
    for store, amounts in medium.cleaned.groupby("local_id").monto_aplicado:
        row, n, m = actual[store], len(amounts), min(1000, len(amounts))
        assert (row.n, row.n_reference) == (n, m)
        if amounts.nunique() == 1:
            assert (row.effect, row.p_value) == (0.5, 1)
            continue
        z_scores = (amounts - amounts.mean()) / amounts.std(ddof=0)
        assert abs(
            row.effect - z_scores.map(formulas.NORMAL.cdf).mean()
        ) <= 2 / math.sqrt(m)
        tie_term = sum(t**3 - t for t in amounts.value_counts())
        u_std = math.sqrt(n * m / 12 * (n + m + 1 - tie_term / (n + m) / (n + m - 1)))
        assert row.p_value == pytest.approx(
            min(
                1,
                2 * formulas.normal_tail((abs(row.effect - 0.5) * n * m - 0.5) / u_std),
            )
        )


def test_slice_reports_have_valid_intervals(spark, odd):
    actual = sorted(
        collect_records(stores.slice_reports(spark, odd.folder)),
        key=lambda row: row["slice_no"],
    )
    for row, sales in zip(actual, expected.split_into_slices(odd), strict=True):
        assert_bootstrap_interval(row, sales.monto_aplicado)
        assert_reference_p(row, sales.monto_aplicado)


def test_file_reports_have_valid_intervals(spark, odd):
    actual = {
        row["file_id"]: row
        for row in collect_records(stores.store_file_reports(spark, odd.folder))
    }
    for upload in odd.uploads:
        row, amounts = actual[upload["file_id"]], upload["sales"].monto_aplicado
        if len(amounts):
            assert_bootstrap_interval(row, amounts)
            assert_reference_p(row, amounts)
        else:
            assert [row[name] for name in RANDOM_COLUMNS] == [None] * 3


def test_file_and_slice_reports_distinguish_skewed_from_uniform_amounts(spark, frame):
    uniform = pd.Series(np.arange(1.0, 1501))
    skewed = pd.Series([100.0] * 1350 + [9000.0] * 150)
    sales = [
        made_up.make_sale(boleta=i, monto_aplicado=amount)
        for i, amount in enumerate([*uniform, *skewed])
    ]
    files = [
        "\n".join([made_up.HEADER, *map(made_up.line_of, batch)])
        for batch in (sales[:1500], sales[1500:])
    ]
    uploads_df = frame(
        [
            made_up.make_upload(file_id, content).values()
            for file_id, content in enumerate(files)
        ],
        UPLOADS.schema,
    )
    prepared_df = frame(
        [(i, *sale.values()) for i, sale in enumerate(sales)], SALES.schema
    )
    for reports_df in (
        group_reports.report_uploads(uploads_df),
        group_reports.report_slices(prepared_df, slices=2),
    ):
        actual = collect_records(reports_df.orderBy(reports_df.columns[0]))
        for row, amounts in zip(actual, (uniform, skewed), strict=True):
            assert_bootstrap_interval(row, amounts)
            assert_reference_p(row, amounts)
        assert actual[0]["reference_p"] > 0.01 > actual[1]["reference_p"]


def test_slice_comparison_reports_mismatched_fields(frame, caplog):
    schema = "slice_no int, n bigint, mean double, ci_low double"
    first_run_df = frame(
        [(0, 5, 1.0, 0.5), (1, 5, 2.0, 1.5), (2, 0, None, None)], schema
    )
    second_run_df = frame(
        [(0, 5, 1.0 + 1e-12, 0.5), (1, 5, 2.001, None), (2, 0, None, None)], schema
    )
    actual = sorted(
        group_reports.compare_slice_reports(first_run_df, second_run_df).collect()
    )
    assert actual == [
        (0, 5, True, []),
        (1, 5, False, ["ci_low", "mean"]),
        (2, 0, True, []),
    ]
    assert (
        "differ on slice 1 in ['ci_low', 'mean']" in caplog.text
        and "slice 0" not in caplog.text
    )


def test_slice_reports_are_independent_of_parallelism(spark, odd):
    actual = stores.slice_consistency(spark, odd.folder).collect()
    assert [(row.agrees, row.differing_fields) for row in actual] == [(True, [])] * 32
    assert sum(row.n for row in actual) == len(odd.prepared)


def test_approx_percentiles_are_within_rank_error_bound(spark, medium):
    actual = {
        (row.dimension, row.group_value): row
        for row in description.approx_group_quantiles(spark, medium.folder).collect()
    }
    for dimension in ("all", "local_id", "sku"):
        for value, amounts in (
            medium.valid.assign(all="all").groupby(dimension).monto_aplicado
        ):
            row = actual.pop((dimension, str(value)))
            assert row.n == len(amounts)
            for percentile in (5, 25, 50, 75, 95):
                assert_rank_error(row[f"p{percentile}"], amounts, percentile / 100)
    assert not actual


def test_approx_outlier_limits_have_exact_counts(spark, odd):
    actual = description.approx_outlier_limits(spark, odd.folder).collect()
    assert sorted(row.measure for row in actual) == [
        "monto_aplicado",
        "porcentaje_descuento",
    ]
    for row in actual:
        values = formulas.non_null_values(odd.valid[row.measure])
        values = values[np.isfinite(values)]
        assert_rank_error(row.q1, values, 0.25)
        assert_rank_error(row.q3, values, 0.75)
        assert (row.lower_limit, row.upper_limit) == pytest.approx(
            (2.5 * row.q1 - 1.5 * row.q3, 2.5 * row.q3 - 1.5 * row.q1)
        )
        assert (row.n, row.n_outliers) == (
            len(values),
            formulas.is_out_of_bounds(values, row.lower_limit, row.upper_limit).sum(),
        )


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    tables = request.getfixturevalue(tables)
    actual = {
        row.local_id: row
        for row in description.approx_distinct_counts(spark, tables.folder).collect()
    }
    for store, sales in [(None, tables.valid), *tables.valid.groupby("local_id")]:
        row = actual.pop(store)
        assert row.n_rows == len(sales)
        assert row[2:] == pytest.approx(
            list(sales[["codigo_cliente", "boleta", "sku"]].nunique()), rel=0.05, abs=2
        )
    assert not actual


def test_approx_distinct_counts_ignore_duplicates_partitioning_and_order(spark):
    input_df = spark.range(0, 120_000, numPartitions=1).selectExpr(
        "int(log2(id + 1)) AS g", "id * 7 AS x"
    )

    def estimate(df):
        return {
            row.g: row.distinct
            for row in sketches.estimate_distinct(df, "g", {"distinct": "x"}).collect()
        }

    baseline = estimate(input_df)
    assert (
        baseline
        == estimate(input_df.union(input_df))
        == estimate(input_df.repartition(13))
        == estimate(input_df.sort(desc("x")))
    )
    assert baseline == pytest.approx(
        {None: 120_000, **dict(input_df.groupBy("g").count().collect())},
        rel=0.05,
        abs=2,
    )


def test_approx_spearman_is_within_tolerance_on_edge_case_columns(spark):
    df = spark.range(60_000).select(
        expr("double(id)").alias("even"),
        expr("1e9 + (id + hash(id) % 20000) / 1e6").alias("narrow"),
        expr("if(id % 20000 = 19999, 2, 1)").alias("nearly_flat"),
        expr("if(id % 3 = 0, 0, -exp(id / 1000))").alias("tied"),
        lit(0.1).alias("flat"),
    )
    pdf = df.toPandas()
    actual = sketches.estimate_rank_correlations(df, df.columns).collect()
    assert len(actual) == 10
    for row in actual:
        assert row.n == 60_000
        assert row.rho == pytest.approx(
            formulas.spearman(pdf[row.measure_a], pdf[row.measure_b]), abs=0.002
        )
