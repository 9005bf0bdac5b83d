"""Tests for model training with a holdout set, and for exact, collinear and underdetermined fits."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.brute_force import expected
from tests.brute_force.tables import Model, Tables
from tests.comparing import assert_same_rows
from tillstats.plans import model_diagnostics as diagnostics
from tillstats.plans.amount_model import AmountModel, train_on_history
from tillstats.queries import model
from tillstats.sources.tables import SALES


@pytest.fixture
def trained_on(spark, tmp_path):
    def train(n_rows, **column_fns):
        sales = [
            made_up.make_sale(
                boleta=i, **{name: fn(i) for name, fn in column_fns.items()}
            )
            for i in range(n_rows)
        ]
        return train_on_history(SALES.read(spark, made_up.write_sales(tmp_path, sales)))

    return train


def test_training_outputs_match_refit_on_saved_split(spark, small, tmp_path):
    summary = model.amount_model_training(spark, small.folder, str(tmp_path)).first()
    subsets = pd.read_parquet(tmp_path / "split").set_index("row_no").subset
    is_train = small.prepared.row_no.map(subsets) == "train"
    refit = SimpleNamespace(model=Model(small.prepared, small.discount_fill, is_train))
    errors = small.prepared[~is_train].monto_aplicado - refit.model.predict(
        small.prepared[~is_train]
    )
    (fit_metrics,) = expected.model_fit_quality(refit)

    expected_summary = {
        "n_train": 7 * len(is_train) // 10,
        "n_test": len(errors),
        "n_features": refit.model.k - 1,
        **{name: fit_metrics[name] for name in ("r2", "adj_r2", "aic", "bic")},
        "rmse_train": fit_metrics["rmse"],
        "rmse_test": math.sqrt((errors**2).mean()),
        "mae_test": errors.abs().mean(),
        "breusch_pagan_p": next(expected.breusch_pagan_test(refit))["p_value"],
        "reset_p": next(expected.ramsey_reset_test(refit))["p_value"],
        "shapiro_p": next(expected.residual_normality(refit))["p_value"],
        "max_vif": next(expected.feature_vif(refit))["vif"],
    }
    assert_same_rows([summary.asDict()], [expected_summary])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/coefficients"),
        expected.model_coefficients(refit),
    )
    saved_model = AmountModel.load(spark, f"{tmp_path}/model.json")
    channel_coefs = dict(
        saved_model.channel_terms.frame.where("distinct_level")
        .select("level", "coefficient")
        .collect()
    )
    assert saved_model.coefficients | channel_coefs == pytest.approx(
        dict(zip(["const", *refit.model.kept], refit.model.coefficients))
    )
    chart_row_counts = [
        pd.read_parquet(tmp_path / chart).n_rows.sum()
        for chart in ("residual_histogram", "residual_vs_fitted", "fitted_vs_actual")
    ]
    assert chart_row_counts == [summary.n_train, summary.n_train, summary.n_test]
    assert len(pd.read_parquet(tmp_path / "residual_qq")) == 1000


def test_exact_fit_has_coefficients_but_null_test_statistics(trained_on):
    training = trained_on(
        40,
        porcentaje_descuento=lambda i: i / 100,
        monto_aplicado=lambda i: 5000.0 - 30 * i,
    )
    assert training.fit.coefficients == pytest.approx(
        {"const": 5000, "porcentaje_descuento": -3000, "edad": 0}
    )
    assert {
        row[2:] for row in diagnostics.build_coefficient_table(training).collect()
    } == {(None, None, None)}
    assert diagnostics.compute_fit_metrics(training).first()[2:] == (
        0,
        1,
        1,
        None,
        None,
        0,
        0,
    )
    moments = diagnostics.compute_residual_moments(training)
    assert diagnostics.heteroscedasticity_test(training, moments).first() == (
        40,
        2,
        None,
        None,
        None,
        None,
        False,
    )
    assert diagnostics.linearity_test(training, moments).first() == (
        40,
        3,
        0,
        None,
        None,
        None,
        None,
    )
    residuals = diagnostics.compute_residual_frequencies(training)
    assert diagnostics.residual_normality_test(training, residuals).first() == (
        40,
        None,
        None,
        None,
    )
    assert (
        diagnostics.compute_residual_histogram(residuals).isEmpty()
        and diagnostics.compute_residual_qq_points(residuals).isEmpty()
    )
    assert diagnostics.build_vif_table(training).collect() == [
        ("edad", None, "problematic", 1),
        ("porcentaje_descuento", 1, "acceptable", 2),
    ]


def test_drops_store_collinear_with_channel(trained_on, caplog):
    training = trained_on(
        30,
        canal=lambda i: ["POS", "WEB"][i % 2],
        local_id=lambda i: [1, 9100][i % 2],
        monto_aplicado=lambda i: 1.0 + i * i,
    )
    assert diagnostics.build_collinearity_table(training).collect()[-1] == (
        4,
        "LOCAL_9100",
        False,
        "CANAL_WEB",
        pytest.approx(1),
    )
    assert "LOCAL_9100" in caplog.text and "LOCAL_9100" not in training.fit.coefficients
    # With only two distinct fitted values, the squared term is collinear with the existing features.
    assert (
        diagnostics.linearity_test(
            training, diagnostics.compute_residual_moments(training)
        )
        .first()
        .is_linear
        is None
    )


def test_finds_least_squares_solution_for_linearly_dependent_features(trained_on):
    rng = random.Random(2)
    training = trained_on(
        90,
        canal=lambda i: ["APP", "POS", "WEB"][i % 3],
        local_id=lambda i: 1 if i % 3 == 0 else 2,
        porcentaje_descuento=lambda i: rng.random(),
        monto_aplicado=lambda i: rng.uniform(1, 1000),
    )
    scored_pdf = training.residuals().toPandas()
    design_matrix = np.column_stack(
        [
            np.ones(90),
            scored_pdf.porcentaje_descuento,
            pd.get_dummies(scored_pdf.canal),
            scored_pdf.local_id == 2,
        ]
    )
    assert scored_pdf.residual @ design_matrix == pytest.approx(0, abs=1e-7)
    vifs = {
        row.feature: row.vif for row in diagnostics.build_vif_table(training).collect()
    }
    assert [name for name, vif in vifs.items() if vif] == ["porcentaje_descuento"]


def test_drops_channels_collinear_with_discount_or_other_channels(trained_on, tmp_path):
    rng = random.Random(3)
    training = trained_on(
        3000,
        canal=lambda i: ["POS", "WEB"][i % 2] if i else "APP",
        porcentaje_descuento=lambda i: rng.random(),
        monto_aplicado=lambda i: rng.uniform(1, 1000),
    )
    tables = Tables(str(tmp_path))
    assert list(training.dropped) == ["CANAL_WEB"]
    assert_same_rows(
        diagnostics.build_collinearity_table(training),
        expected.collinear_features(tables),
    )
    assert_same_rows(
        diagnostics.compute_fit_metrics(training), expected.model_fit_quality(tables)
    )

    training = trained_on(
        40,
        canal=lambda i: "ABCD"[i % 4],
        porcentaje_descuento=lambda i: 0.5 * (i % 4 == 2),
    )
    assert training.dropped == {"CANAL_C": ("porcentaje_descuento", pytest.approx(1))}


@pytest.fixture(scope="module")
def many_channels(tmp_path_factory):
    """Build a sales history with 1,200 distinct channel values and a feed that includes unseen channels."""
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("channels")
    sales = [
        made_up.random_sale(rng) | {"canal": f"CANAL {i % 1200}"} for i in range(2700)
    ]
    feed = [
        made_up.random_sale(rng) | {"canal": f"canal {1100 + i}"} for i in range(200)
    ]
    messages = [
        {"message_id": i, "received_at": made_up.timestamp_at_day(70), **sale}
        for i, sale in enumerate(feed)
    ]
    made_up.write_table(folder, "ventas_feed", messages)
    return Tables(made_up.write_sales(folder, sales))


def test_model_supports_high_cardinality_channels(spark, many_channels, split):
    training = train_on_history(SALES.read(spark, many_channels.folder))
    assert training.fit.k > 1200 and len(training.fit.coefficients) < 15
    assert_same_rows(
        diagnostics.build_coefficient_table(training),
        expected.model_coefficients(many_channels),
    )
    assert_same_rows(
        diagnostics.build_collinearity_table(training),
        expected.collinear_features(many_channels),
    )

    reference_model = many_channels.model
    expected_vifs = dict(
        zip(
            reference_model.kept,
            np.diag(np.linalg.inv(np.corrcoef(reference_model.design[:, 1:].T))),
        )
    )
    vif_rows = diagnostics.build_vif_table(training).orderBy("vif_rank").collect()
    assert {row.feature: row.vif for row in vif_rows} == pytest.approx(expected_vifs)
    assert [row.feature for row in vif_rows] == sorted(
        expected_vifs, key=lambda name: -round(expected_vifs[name], 6)
    )
    assert [row.vif_rank for row in vif_rows] == list(range(1, len(expected_vifs) + 1))


def test_features_support_high_cardinality_channels(spark, many_channels):
    assert_same_rows(
        model.model_features(spark, many_channels.folder),
        expected.model_features(many_channels),
    )


def test_saved_model_is_reused_across_feeds(spark, many_channels, tmp_path):
    model_path = f"{tmp_path}/models/amount.json"
    expected_rows = list(expected.score_new_sales(many_channels))
    assert_same_rows(
        model.score_new_sales(
            spark, many_channels.folder, f"{tmp_path}/first", model_path
        ),
        expected_rows,
    )
    # The second folder has no sales history, so the model cannot be retrained.
    made_up.write_table(
        tmp_path / "later", "ventas_feed", many_channels.rows("ventas_feed")[50:150]
    )
    scored_df = model.score_new_sales(
        spark, f"{tmp_path}/later", f"{tmp_path}/second", model_path
    )
    assert_same_rows(
        scored_df, [row for row in expected_rows if 50 <= row["message_id"] < 150]
    )


def test_single_row_is_fitted_exactly(trained_on):
    training = trained_on(1, fecha=lambda i: None)
    assert training.residuals().select(
        "fitted", "residual", "std_residual"
    ).collect() == [(1000, 0, None)]
    assert (
        training.fit.r2,
        training.fit.adjusted_r2,
        training.model.encoding.age_fill,
    ) == (None, None, None)
