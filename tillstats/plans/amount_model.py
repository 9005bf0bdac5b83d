"""Linear regression of sale amount on discount, customer age, channel and store.

The channel is free text with unbounded cardinality, so its terms are stored in a table.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, expr, isnull, lit, when

from tillstats.functions.formulas import derive, to_named_columns, number, text
from tillstats.operators.aggregation import WEIGHT, summarize, count_combinations
from tillstats.operators.grouped import with_row_number
from tillstats.operators.joins import join_lookup
from tillstats.operators.regression import (
    Cells,
    Collinearity,
    LeastSquaresFit,
    Moments,
    linear_prediction_expr,
)
from tillstats.operators.selection import exact_median
from tillstats.plans.preprocessing import prepare_sales
from tillstats.schema import (
    AGE,
    AMOUNT,
    BIRTH_DATE,
    CHANNEL,
    DISCOUNT,
    ROW_NO,
    STORE,
    TIME,
)
from tillstats.session import run_concurrently
from tillstats.storage import files
from tillstats.storage.scratch import Sized, materialize_sized

log = logging.getLogger(__name__)

MODEL_FILE = "model.json"
MODEL_INPUTS = (AMOUNT, DISCOUNT, AGE, CHANNEL, STORE)
SCORING_INPUTS = (AMOUNT, DISCOUNT, TIME, BIRTH_DATE, CHANNEL, STORE)
NUMERIC_FEATURES = (DISCOUNT, AGE)
CHANNEL_FEATURE, STORE_FEATURE = CATEGORIES = ("channel_feature", "store_feature")
TOP_STORES = 10
OTHER_STORES = "OTRO"

_CHANNEL_PREFIX = "CANAL_"
_STORE_PREFIX = "LOCAL_"


@dataclass(frozen=True)
class Encoding:
    """Imputation values and category levels. The first channel and store level in sort order are the baselines."""

    discount_fill: float | None
    age_fill: float | None
    baseline_channel: str | None
    store_levels: list[str]

    @classmethod
    def of(
        cls, counts: DataFrame, discount_fill: float | None, age_fill: float | None
    ) -> "Encoding":
        """Build an encoding from channel and store counts (``weight``). Stores outside the top ten map to 'OTRO'."""
        frequency_order = (isnull(STORE), desc(WEIGHT), STORE)
        baseline, stores = run_concurrently(
            counts.sparkSession,
            lambda: counts.select(CHANNEL).dropna().distinct().orderBy(CHANNEL).first(),
            lambda: summarize(counts, [STORE], weight="sum(weight)")
            .orderBy(*frequency_order)
            .take(TOP_STORES + 1),
        )
        top_levels = [
            str(row[STORE]) for row in stores[:TOP_STORES] if row[STORE] is not None
        ]
        other_level = [OTHER_STORES] if len(stores) > len(top_levels) else []
        return cls(
            discount_fill,
            age_fill,
            baseline and baseline[CHANNEL],
            sorted(top_levels + other_level),
        )

    @classmethod
    def learn(cls, sales: DataFrame, discount_fill: float | None) -> "Encoding":
        """Fit an encoding on materialized prepared sales."""
        encoding, age_fill = run_concurrently(
            sales.sparkSession,
            lambda: cls.of(derive(sales, weight="1L"), discount_fill, None),
            lambda: exact_median(sales, AGE),
        )
        return replace(encoding, age_fill=age_fill)

    @property
    def store_features(self) -> list[str]:
        """The names of the store indicator features, one per non-baseline level."""
        return [_STORE_PREFIX + level for level in self.store_levels[1:]]

    def encode(self, sales: DataFrame) -> DataFrame:
        """Impute discount and age, and add the active indicator names as ``channel_feature`` and ``store_feature``.

        These are null for a baseline level and for a null channel. An unknown store maps to 'OTRO'.
        """
        is_known_store = f"array_contains(array({', '.join(map(text, self.store_levels))}), string({STORE}))"
        has_feature = (
            f"store_level IN ({', '.join(map(text, self.store_levels[1:])) or 'NULL'})"
        )
        is_baseline = col(CHANNEL).eqNullSafe(lit(self.baseline_channel))
        features = {
            DISCOUNT: expr(f"nvl({DISCOUNT}, {number(self.discount_fill)})"),
            AGE: expr(f"nvl({AGE}, {number(self.age_fill)})"),
            CHANNEL_FEATURE: when(~is_baseline, concat(lit(_CHANNEL_PREFIX), CHANNEL)),
            STORE_FEATURE: expr(
                f"if({has_feature}, {text(_STORE_PREFIX)} || store_level, NULL)"
            ),
        }
        with_store_level = derive(
            sales,
            store_level=f"if({is_known_store}, string({STORE}), {text(OTHER_STORES)})",
        )
        return with_store_level.withColumns(features)

    def feature_matrix(self, encoded: DataFrame, channels: Sized) -> DataFrame:
        """Convert encoded sales to sparse feature vectors with sorted, zero-based ``indices`` and their ``values``.

        ``channels`` is the output of :func:`channel_levels`.
        """
        channel_offset = len(NUMERIC_FEATURES)
        store_offset = channel_offset + max(channels.frame.dropna().count() - 1, 0)
        stores = (
            f"cast(array({', '.join(map(text, self.store_features))}) AS array<string>)"
        )
        indicator_indices = (
            f"nvl2({CHANNEL_FEATURE}, {channel_offset} + level_no - 2, NULL)",
            f"{store_offset} + array_position({stores}, {STORE_FEATURE}) - 1",
        )
        sparse_columns = to_named_columns(
            indices=f"concat(sequence(0L, {channel_offset - 1}), array_compact(array({', '.join(indicator_indices)})))",
            values=f"concat(array({', '.join(NUMERIC_FEATURES)}), array_repeat(1D, size(indices) - {channel_offset}))",
        )
        return join_lookup(encoded, channels, [CHANNEL], "n_rows", [ROW_NO]).select(
            ROW_NO, AMOUNT, *sparse_columns
        )


def channel_levels(sales: DataFrame) -> Sized:
    """Return each channel's ``n_rows`` and one-based ``level_no``, ordered by channel with nulls last."""
    counts = count_combinations(sales, [CHANNEL])
    levels = counts.derived(
        counts.frame.select(
            CHANNEL, *to_named_columns(n_rows=WEIGHT, is_null=f"{CHANNEL} IS NULL")
        )
    )
    return counts.derived(
        with_row_number(levels, ["is_null", CHANNEL], "level_no").drop("is_null")
    )


def _build_design_matrix(encoding: Encoding, sales: DataFrame) -> DataFrame:
    """Encode sales. A numeric feature that was entirely null has no imputation value, so its nulls become 0."""
    return encoding.encode(sales).withColumns(
        {name: expr(f"nvl({name}, 0D)") for name in NUMERIC_FEATURES}
    )


@dataclass(frozen=True)
class AmountModel:
    """A fitted model for scoring sales. ``channel_terms`` is the output of :meth:`Moments.level_terms`."""

    encoding: Encoding
    coefficients: dict[str, float]
    channel_terms: Sized

    def score(self, sales: DataFrame) -> DataFrame:
        """Encode cleaned sales that have an age, and add ``fitted`` and ``residual``. Unseen channels contribute 0."""
        effects = self.channel_terms.frame.select(
            "n_rows",
            *to_named_columns(**{CHANNEL_FEATURE: "level"}, _effect="coefficient"),
        )
        design = join_lookup(
            _build_design_matrix(self.encoding, sales),
            self.channel_terms.derived(effects),
            [CHANNEL_FEATURE],
            "n_rows",
        )
        fitted = f"{linear_prediction_expr(self.coefficients, NUMERIC_FEATURES, STORE_FEATURE)} + nvl(_effect, 0D)"
        return derive(design, fitted=fitted, residual=f"{AMOUNT} - fitted").drop(
            "_effect"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new JSON file that references a Parquet table of channel terms written alongside it."""
        terms = self.channel_terms
        table_path = f"{path}.channels-{uuid.uuid4().hex}"
        terms.frame.write.parquet(table_path)
        channels = {
            "table": posixpath.basename(table_path),
            "rows": terms.rows,
            "text_bytes": terms.text_bytes,
        }
        payload = {
            "encoding": asdict(self.encoding),
            "coefficients": self.coefficients,
            "channels": channels,
        }
        files.publish_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AmountModel":
        """Load a saved model."""
        payload = files.read_json(spark, path)
        terms = spark.read.parquet(
            posixpath.join(posixpath.dirname(path), payload["channels"].pop("table"))
        )
        return cls(
            Encoding(**payload["encoding"]),
            payload["coefficients"],
            Sized(terms, **payload["channels"]),
        )


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its training artifacts, including the ``scored`` training sales and their moments."""

    model: AmountModel
    fit: LeastSquaresFit
    moments: Moments
    dropped: dict[str, Collinearity]
    scored: DataFrame

    @property
    def features(self) -> list[str]:
        """The model's non-channel features, in order."""
        return list(self.fit.coefficients)[1:]

    def residuals(self) -> DataFrame:
        """Return the scored training sales with the standardized residual ``std_residual``.

        With an intercept, residuals have zero mean. For an exact fit they are only rounding error and are set to 0.
        """
        scored = (
            self.scored.withColumn("residual", lit(0.0))
            if self.fit.is_exact
            else self.scored
        )
        return derive(
            scored, std_residual=f"residual / {number(self.fit.residual_std)}"
        )


def train_model(
    sales: DataFrame, encoding: Encoding, training_filter: str = "true"
) -> TrainingResult:
    """Fit the model on the prepared sales that match ``training_filter``, in a single pass.

    Features that are nearly collinear with an earlier one, measured over all sales, are dropped first.
    """
    design = derive(_build_design_matrix(encoding, sales), trains=training_filter)
    cells = Cells.of(
        design,
        [*NUMERIC_FEATURES, AMOUNT],
        *CATEGORIES,
        encoding.store_features,
        by=["trains"],
    )
    moments = Moments.of(cells)
    dropped = moments.collinear(NUMERIC_FEATURES, encoding.store_features)
    for feature, (collinear_with, abs_r) in dropped.items():
        log.warning(
            "Dropped the feature %s: it nearly duplicates %s (|r| = %.4f)",
            feature,
            collinear_with,
            abs_r,
        )

    if dropped or training_filter != "true":
        moments = Moments.of(cells.counting("trains").pooling(list(dropped)))
    features = [
        name
        for name in (*NUMERIC_FEATURES, *encoding.store_features)
        if name not in dropped
    ]
    fit = moments.fit(AMOUNT, features)
    model = AmountModel(
        encoding,
        fit.coefficients,
        materialize_sized(moments.level_terms(AMOUNT, features)),
    )
    return TrainingResult(
        model, fit, moments, dropped, model.score(sales.where(training_filter))
    )


def train_on_history(raw: DataFrame) -> TrainingResult:
    """Prepare raw sales and fit the model on all of them."""
    prepared = prepare_sales(raw, MODEL_INPUTS)
    return train_model(
        prepared.sales, Encoding.learn(prepared.sales, prepared.discount_fill)
    )


def load_or_train_model(
    spark: SparkSession, path: str, load_history: Callable[[], DataFrame]
) -> AmountModel:
    """Load the model at ``path``. ``load_history`` is called only if none exists, to train and save one first."""
    if not files.exists(spark, path):
        train_on_history(load_history()).model.save(spark, path)
    return AmountModel.load(spark, path)
