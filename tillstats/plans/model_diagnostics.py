"""Goodness-of-fit metrics, regression diagnostics and the training stage for the amount model."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from tillstats.functions.distributions import (
    chi_squared_tail,
    f_tail,
    holds,
    student_two_sided,
)
from tillstats.functions.formulas import derive, to_named_columns, number
from tillstats.operators.aggregation import full_outer_join_all, summarize
from tillstats.operators.charts import (
    compute_histogram,
    compute_qq_points,
    compute_scatter_grids,
)
from tillstats.operators.frequencies import FrequencyTable, build_frequency_table
from tillstats.operators.grouped import with_row_number
from tillstats.operators.normality import SHAPIRO_SAMPLE_SIZE_LIMIT, shapiro_wilk
from tillstats.operators.regression import (
    Cells,
    Moments,
    added_term_test,
    breusch_pagan,
)
from tillstats.operators.sampling import split_train_test
from tillstats.plans.amount_model import (
    CATEGORIES,
    MODEL_FILE,
    NUMERIC_FEATURES,
    Encoding,
    TrainingResult,
    train_model,
)
from tillstats.schema import AMOUNT, ROW_NO
from tillstats.session import (
    run_concurrently,
    materialize_small,
    create_local_dataframe,
)
from tillstats.settings import DEFAULT_SEED
from tillstats.storage.results import ResultFolder

log = logging.getLogger(__name__)

MODERATE_VIF = 5
PROBLEMATIC_VIF = 10
RESIDUAL_BINS = 50
RESIDUAL_CHART = {"residual_vs_fitted": ("fitted", "residual")}
PREDICTION_CHART = {"fitted_vs_actual": (AMOUNT, "fitted")}

_HOLDS_IF_TESTED = f"nvl2(p_value, {holds()}, NULL)"
_IS_TRAIN = "subset = 'train'"
# The training stage plots residuals for the training set and predictions for the test set.
_AXES = {
    "train_fitted": f"if({_IS_TRAIN}, fitted, NULL)",
    "train_residual": f"if({_IS_TRAIN}, residual, NULL)",
    "test_actual": f"if({_IS_TRAIN}, NULL, {AMOUNT})",
    "test_fitted": f"if({_IS_TRAIN}, NULL, fitted)",
}
_STAGE_CHARTS = {
    "residual_vs_fitted": ("train_fitted", "train_residual"),
    "fitted_vs_actual": ("test_actual", "test_fitted"),
}


def _get_channel_terms(training: TrainingResult) -> DataFrame:
    return training.model.channel_terms.frame.where("distinct_level")


def _number_features(
    training: TrainingResult,
    features: DataFrame,
    output_column: str,
    first: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers ordered by the ``first`` columns, then feature order. Channels sort before stores by name."""
    position_expr = f"nvl(nullif(find_in_set(feature, '{','.join(NUMERIC_FEATURES)}'), 0), {len(NUMERIC_FEATURES) + 1})"
    channel_terms = training.model.channel_terms
    n_other_features = len(training.features) + len(training.dropped)
    features_with_position = replace(
        channel_terms,
        frame=derive(features, _place=position_expr),
        rows=channel_terms.rows + n_other_features,
    )
    return with_row_number(
        features_with_position, [*first, "_place", "feature"], output_column
    ).withColumn(output_column, col(output_column).cast("int"))


def build_coefficient_table(training: TrainingResult) -> DataFrame:
    """Return each term's coefficient with its classical standard error, t-value and two-sided p-value."""
    fit = training.fit
    terms = [
        (term, coefficient, fit.std_errors.get(term))
        for term, coefficient in fit.coefficients.items()
    ]
    table = create_local_dataframe(
        training.scored.sparkSession,
        terms,
        "term string, coefficient double, std_error double",
    )
    table = table.union(
        _get_channel_terms(training).select("level", "coefficient", "std_error")
    )
    return derive(
        table,
        t_value="coefficient / std_error",
        p_value=student_two_sided("t_value", str(fit.n - fit.k)),
    )


def build_collinearity_table(training: TrainingResult) -> DataFrame:
    """List each candidate feature, whether it was kept and, if dropped, the earlier feature it is collinear with."""
    rows = [
        (name, *training.dropped.get(name, (None, None)))
        for name in (*training.features, *training.dropped)
    ]
    table = create_local_dataframe(
        training.scored.sparkSession,
        rows,
        "feature string, correlated_with string, abs_r double",
    )
    table = table.unionByName(
        _get_channel_terms(training).selectExpr("level AS feature"),
        allowMissingColumns=True,
    )
    return _number_features(training, table, "feature_no").selectExpr(
        "feature_no", "feature", "abs_r IS NULL AS kept", "correlated_with", "abs_r"
    )


def build_vif_table(training: TrainingResult) -> DataFrame:
    """Rank the retained features by descending variance inflation factor (VIF) and rate their severity."""
    vif_by_feature = training.moments.variance_inflation(training.features)
    table = create_local_dataframe(
        training.scored.sparkSession,
        vif_by_feature.items(),
        "feature string, vif double",
    )
    table = derive(
        table.union(_get_channel_terms(training).select("level", "vif")),
        _mildness="-round(vif, 6)",
    )
    rating = f"""CASE WHEN vif <= {MODERATE_VIF} THEN 'acceptable'
                      WHEN vif <= {PROBLEMATIC_VIF} THEN 'moderate' ELSE 'problematic' END"""
    ranked = _number_features(training, table, "vif_rank", first=["_mildness"])
    return ranked.select("feature", "vif", *to_named_columns(rating=rating), "vif_rank")


def compute_fit_metrics(
    training: TrainingResult, mae: float | None = None
) -> DataFrame:
    """Return one row with R-squared, information criteria and error metrics for the training set.

    Computing the mean absolute error takes an extra pass over the training set unless ``mae`` is given.
    """
    fit = training.fit
    if mae is None:
        mae = training.residuals().selectExpr("avg(abs(residual))").first()[0]
    row = (
        fit.n,
        fit.k,
        fit.rss,
        fit.r2,
        fit.adjusted_r2,
        fit.aic,
        fit.bic,
        math.sqrt(fit.rss / fit.n),
        mae,
    )
    schema = "n bigint, k int, rss double, r2 double, adj_r2 double, aic double, bic double, rmse double, mae double"
    return create_local_dataframe(training.scored.sparkSession, [row], schema)


def compute_residual_moments(training: TrainingResult) -> Moments | None:
    """Compute the moments for the Breusch-Pagan and RESET tests in one extra pass. Return None for an exact fit."""
    if training.fit.is_exact:
        return None
    # Centring the fitted values gives an equivalent extended model and keeps its equations well conditioned.
    centred = f"(fitted - {number(training.moments.mean(AMOUNT))})"
    residuals = derive(
        training.residuals(),
        residual_2="residual * residual",
        fitted_2=f"{centred} * {centred}",
    )
    numeric_columns = [*NUMERIC_FEATURES, "residual", "residual_2", "fitted_2"]
    cells = Cells.of(
        residuals, numeric_columns, *CATEGORIES, training.model.encoding.store_features
    )
    return Moments.of(cells.pooling(list(training.dropped)))


def heteroscedasticity_test(
    training: TrainingResult, moments: Moments | None
) -> DataFrame:
    """Return one row with the Breusch-Pagan test of constant error variance, with nulls if it cannot be computed."""
    statistics = (
        breusch_pagan(moments, "residual_2", training.features)
        if moments
        else (None, None)
    )
    row = (training.fit.n, training.fit.k - 1, *statistics)
    result = derive(
        create_local_dataframe(
            training.scored.sparkSession,
            [row],
            "n bigint, dof int, lm double, f_statistic double",
        ),
        p_value=chi_squared_tail("lm", "dof"),
        f_p_value=f_tail("f_statistic", "dof", "n - dof - 1"),
        homoscedastic=holds(),
    )
    return result.select(
        "n", "dof", "lm", "p_value", "f_statistic", "f_p_value", "homoscedastic"
    )


def linearity_test(training: TrainingResult, moments: Moments | None) -> DataFrame:
    """Return one row with Ramsey's RESET test on squared fitted values, with nulls if it cannot be computed."""
    statistics = (
        added_term_test(moments, "residual", "fitted_2", training.features)
        if moments
        else (None, None)
    )
    row = (training.fit.n, training.fit.k, training.fit.rss, *statistics)
    schema = "n bigint, k int, rss double, rss_extended double, f_statistic double"
    result = create_local_dataframe(training.scored.sparkSession, [row], schema)
    return derive(
        result,
        p_value=f_tail("f_statistic", "1", "n - k - 1"),
        is_linear=_HOLDS_IF_TESTED,
    )


def compute_residual_frequencies(training: TrainingResult) -> FrequencyTable:
    """Build the frequency table of the standardised residuals. It has no values for an exact fit."""
    return build_frequency_table(training.residuals(), "std_residual")


def residual_normality_test(
    training: TrainingResult, frequencies: FrequencyTable
) -> DataFrame:
    """One row with the Shapiro-Wilk test of all residuals."""
    if training.fit.n >= SHAPIRO_SAMPLE_SIZE_LIMIT:
        log.warning(
            "The Shapiro-Wilk p-value means nothing for %d residuals; judge them by W",
            training.fit.n,
        )
    result = summarize(
        shapiro_wilk(frequencies),
        [],
        n=f"{training.fit.n}L",
        statistic="max(statistic)",
        p_value="max(p_value)",
    )
    return derive(result, is_normal=_HOLDS_IF_TESTED)


def compute_residual_histogram(frequencies: FrequencyTable) -> DataFrame:
    """Compute the histogram of the standardised residuals."""
    return compute_histogram(frequencies, RESIDUAL_BINS).select(
        "bin_no", "bin_low", "bin_high", "n_rows"
    )


def compute_residual_qq_points(frequencies: FrequencyTable) -> DataFrame:
    """Compute the Q-Q plot points of the standardised residuals."""
    return (
        compute_qq_points(frequencies)
        .drop(*frequencies.by)
        .withColumnRenamed("rank", "residual_rank")
    )


def _score_and_write(
    training: TrainingResult, split_sales: DataFrame, results: ResultFolder
) -> tuple[DataFrame, dict]:
    """Score all sales and write the ``split`` table, observing error metrics and axis ranges in the same pass."""
    scored = training.model.score(split_sales).select(
        ROW_NO, "subset", AMOUNT, *NUMERIC_FEATURES, *CATEGORIES, "fitted"
    )
    train_residual_expr = "0D" if training.fit.is_exact else f"{AMOUNT} - fitted"
    scored = derive(
        scored, residual=f"if({_IS_TRAIN}, {train_residual_expr}, {AMOUNT} - fitted)"
    )
    metric_columns = to_named_columns(
        mae_train=f"avg(abs({_AXES['train_residual']}))",
        n_test=f"count_if(NOT {_IS_TRAIN})",
        rmse_test=f"sqrt(avg(if({_IS_TRAIN}, NULL, residual * residual)))",
        mae_test=f"avg(if({_IS_TRAIN}, NULL, abs(residual)))",
        **{axis: f"array(min({expr}), max({expr}))" for axis, expr in _AXES.items()},
    )
    observation = Observation()
    return (
        results.write("split", scored.observe(observation, *metric_columns)),
        observation.get,
    )


def run_model_training(
    sales: DataFrame,
    encoding: Encoding,
    results: ResultFolder,
    seed: int = DEFAULT_SEED,
) -> None:
    """Train on a seeded 70% of the prepared sales; write the model, its diagnostics and a one-row ``summary``."""
    spark = sales.sparkSession
    split_sales = split_train_test(sales, ROW_NO, seed)
    training = train_model(split_sales, encoding, _IS_TRAIN)
    scored, metrics = _score_and_write(training, split_sales, results)
    training = replace(training, scored=scored.where(_IS_TRAIN))

    def write_residual_diagnostics() -> None:
        frequencies = compute_residual_frequencies(training)
        results.write_all(
            residual_normality=lambda: residual_normality_test(training, frequencies),
            residual_histogram=lambda: compute_residual_histogram(frequencies),
            residual_qq=lambda: compute_residual_qq_points(frequencies),
        )

    def write_specification_tests() -> None:
        moments = compute_residual_moments(training)
        results.write_all(
            breusch_pagan=heteroscedasticity_test(training, moments),
            ramsey_reset=linearity_test(training, moments),
        )

    def write_scatter_grids() -> None:
        grids = materialize_small(
            compute_scatter_grids(derive(scored, **_AXES), _STAGE_CHARTS, ends=metrics)
        )
        results.write_all(
            **{
                name: grids.where(col("chart") == name).coalesce(1)
                for name in _STAGE_CHARTS
            }
        )

    def write_model_and_metrics() -> None:
        test_metrics = [metrics[name] for name in ("n_test", "rmse_test", "mae_test")]
        training.model.save(spark, results.path_of(MODEL_FILE))
        results.write_all(
            coefficients=lambda: build_coefficient_table(training),
            collinearity=lambda: build_collinearity_table(training),
            vif=lambda: build_vif_table(training),
            fit_quality=compute_fit_metrics(training, metrics["mae_train"]),
            test_errors=create_local_dataframe(
                spark,
                [test_metrics],
                "n_test bigint, rmse_test double, mae_test double",
            ),
        )

    run_concurrently(
        spark,
        write_residual_diagnostics,
        write_specification_tests,
        write_scatter_grids,
        write_model_and_metrics,
    )
    results.write("summary", _build_summary(results))


def _build_summary(results: ResultFolder) -> DataFrame:
    columns_by_table = {
        "fit_quality": (
            "n AS n_train",
            "k - 1 AS n_features",
            "r2",
            "adj_r2",
            "aic",
            "bic",
            "rmse AS rmse_train",
        ),
        "test_errors": ("*",),
        "breusch_pagan": ("p_value AS breusch_pagan_p",),
        "ramsey_reset": ("p_value AS reset_p",),
        "residual_normality": ("p_value AS shapiro_p",),
        "vif": ("max(vif) AS max_vif",),
    }
    summary = full_outer_join_all(
        (
            results.read(table).selectExpr(*columns)
            for table, columns in columns_by_table.items()
        ),
        [],
    )
    return summary.select(
        "n_train",
        "n_test",
        *(name for name in summary.columns if name not in ("n_train", "n_test")),
    )
