"""Linear regression model of the sale amount: features, training, diagnostics and scoring.

Only :func:`amount_model_training` uses a holdout set; the other queries fit on all prepared sales.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tillstats.operators.charts import compute_scatter_grids
from tillstats.operators.regression import fit_two_feature_regression
from tillstats.operators.sampling import split_train_test
from tillstats.operators.selection import exact_median
from tillstats.plans import model_diagnostics as diagnostics
from tillstats.plans.amount_model import (
    CATEGORIES,
    MODEL_FILE,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    SCORING_INPUTS,
    Encoding,
    TrainingResult,
    channel_levels,
    load_or_train_model,
    train_on_history,
)
from tillstats.plans.cleaning import clean_sales
from tillstats.plans.preprocessing import prepare_sales, with_age
from tillstats.queries import inputs
from tillstats.schema import AGE, AMOUNT, DISCOUNT, MESSAGE_ID, ROW_NO, STORE
from tillstats.settings import DEFAULT_SEED
from tillstats.sources.tables import FEED, SALES
from tillstats.storage import files
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import materialize


def _train_model(spark: SparkSession, data_dir: str) -> TrainingResult:
    return train_on_history(SALES.read(spark, data_dir))


def model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each prepared sale's features, and write the sparse feature matrix, category levels and fill values."""
    results = ResultFolder.for_job(spark, "model_features", output_dir)
    preparation = prepare_sales(SALES.read(spark, data_dir), MODEL_INPUTS)
    encoding = Encoding.learn(preparation.sales, preparation.discount_fill)
    encoded_df = encoding.encode(preparation.sales)
    files.publish_json(spark, results.path_of("encoding.json"), asdict(encoding))
    channels = channel_levels(preparation.sales)
    results.write_all(
        channel_levels=channels.frame.dropna(),
        features=encoding.feature_matrix(encoded_df, channels),
    )
    return encoded_df.select(ROW_NO, AMOUNT, *NUMERIC_FEATURES, *CATEGORIES)


def collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are dropped from the model for being nearly collinear with an earlier feature."""
    return diagnostics.build_collinearity_table(_train_model(spark, data_dir))


def train_test_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random train/test split of the prepared sales, with exactly 70% for training."""
    return split_train_test(
        materialize(inputs.prepared(spark, data_dir, STORE)), ROW_NO, seed
    )


def amount_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the model on 70% of the sales and return fit metrics, holdout errors and assumption checks.

    Writes the split, the model, its coefficient and VIF tables, and the diagnostic chart data.
    """
    results = ResultFolder.for_job(spark, "amount_model_training", output_dir)
    preparation = prepare_sales(SALES.read(spark, data_dir), MODEL_INPUTS)
    encoding = Encoding.learn(preparation.sales, preparation.discount_fill)
    diagnostics.run_model_training(preparation.sales, encoding, results, seed)
    return results.read("summary")


def model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each term's coefficient and significance, and save the model."""
    training = _train_model(spark, data_dir)
    training.model.save(
        spark,
        ResultFolder.for_job(spark, "model_coefficients", output_dir).path_of(
            MODEL_FILE
        ),
    )
    return diagnostics.build_coefficient_table(training)


def model_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's explained variance, information criteria and error metrics."""
    return diagnostics.compute_fit_metrics(_train_model(spark, data_dir))


def model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted amount, residual and standardized residual for each prepared sale."""
    return (
        _train_model(spark, data_dir)
        .residuals()
        .select(ROW_NO, AMOUNT, "fitted", "residual", "std_residual")
    )


def breusch_pagan_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Breusch-Pagan test for heteroscedasticity on the model's residuals."""
    training = _train_model(spark, data_dir)
    return diagnostics.heteroscedasticity_test(
        training, diagnostics.compute_residual_moments(training)
    )


def ramsey_reset_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Ramsey RESET test for nonlinearity, using squared fitted values."""
    training = _train_model(spark, data_dir)
    return diagnostics.linearity_test(
        training, diagnostics.compute_residual_moments(training)
    )


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Shapiro-Wilk test of all the model's residuals."""
    training = _train_model(spark, data_dir)
    return diagnostics.residual_normality_test(
        training, diagnostics.compute_residual_frequencies(training)
    )


def feature_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and rate the model's features by variance inflation factor (VIF)."""
    return diagnostics.build_vif_table(_train_model(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the standardized residuals with 50 equal-width bins."""
    return diagnostics.compute_residual_histogram(
        diagnostics.compute_residual_frequencies(_train_model(spark, data_dir))
    )


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1,000 sorted standardized residuals with their normal quantiles, for a Q-Q plot."""
    return diagnostics.compute_residual_qq_points(
        diagnostics.compute_residual_frequencies(_train_model(spark, data_dir))
    )


def residual_scatter_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D bin counts for the residual vs. fitted and fitted vs. actual plots."""
    return compute_scatter_grids(
        _train_model(spark, data_dir).residuals(),
        diagnostics.RESIDUAL_CHART | diagnostics.PREDICTION_CHART,
    )


def store_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress amount on discount and age for each store, to show where the chain-wide model underfits."""
    sales_df = inputs.prepared(spark, data_dir, STORE, AMOUNT, DISCOUNT, AGE)
    imputed_df = sales_df.where(f"{STORE} IS NOT NULL").fillna(
        exact_median(sales_df, AGE) or 0.0, [AGE]
    )
    column_renames = {
        "first_slope": "discount_coefficient",
        "second_slope": "age_coefficient",
    }
    return fit_two_feature_regression(
        imputed_df, AMOUNT, DISCOUNT, AGE, [STORE]
    ).withColumnsRenamed(column_renames)


def score_new_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the amount of each distinct valid sale in the feed using the saved model.

    The model is loaded from ``model_path`` (by default in the output directory), or trained on the history if missing.
    """
    results = ResultFolder.for_job(spark, "score_new_sales", output_dir)
    model = load_or_train_model(
        spark,
        model_path or results.path_of(MODEL_FILE),
        lambda: SALES.read(spark, data_dir),
    )
    sales = with_age(
        clean_sales(FEED.read(spark, data_dir), SCORING_INPUTS, MESSAGE_ID)
    )
    return results.write(
        "scores",
        model.score(sales).selectExpr(
            MESSAGE_ID, AMOUNT, "fitted AS predicted", "residual"
        ),
    )
