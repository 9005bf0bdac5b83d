"""Ordinary least squares from aggregated moments, with standard diagnostics.

Categorical features are never one-hot encoded. Each is a string column naming the row's active indicator,
and Spark aggregates the few numeric columns per combination. The cost per row is therefore independent of
the number of levels, and a single pass supports the fit, the collinearity check and the variance
inflation factors.

One categorical feature, whose values are the *levels*, may have any cardinality. Its indicators are mutually
exclusive, so centring the other columns within levels absorbs them as fixed effects (Frisch-Waugh-Lovell).
Only the small remaining system is solved on the driver; Spark then derives each level's coefficient from its means.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, desc, expr

from tillstats.errors import InsufficientDataError
from tillstats.functions.formulas import derive, to_named_columns, number, quoted, text
from tillstats.operators.aggregation import summarize
from tillstats.storage.scratch import materialize

INTERCEPT = "const"
COLLINEARITY_THRESHOLD = 0.999
# A variance ratio below this is rounding error: the fit is exact, or the column is linearly dependent.
NOISE_TOLERANCE = 1e-12
# A feature whose null space component exceeds this is a linear combination of the others.
_NULL_SPACE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least-squares fit of ``n`` rows on ``k`` terms, including the intercept and the levels.

    ``coefficients`` holds all terms except the levels. ``std_errors`` omits undefined standard errors.
    """

    n: int
    k: int
    coefficients: dict[str, float]
    std_errors: dict[str, float]
    rss: float
    tss: float

    @property
    def is_exact(self) -> bool:
        """Whether the residual sum of squares is zero."""
        return self.rss == 0

    @property
    def r2(self) -> float | None:
        """The fraction of variance explained; None for a constant target."""
        return 1 - self.rss / self.tss if self.tss else None

    @property
    def adjusted_r2(self) -> float | None:
        """``r2`` adjusted for the number of terms."""
        return (
            1 - (1 - self.r2) * (self.n - 1) / (self.n - self.k)
            if self.tss and self.n > self.k
            else None
        )

    @property
    def residual_std(self) -> float | None:
        """The sample standard deviation of the residuals; None for an exact fit."""
        return None if self.is_exact else math.sqrt(self.rss / (self.n - 1))

    @property
    def aic(self) -> float | None:
        """The Akaike information criterion, assuming normal errors."""
        return self._criterion(2)

    @property
    def bic(self) -> float | None:
        """The Bayesian information criterion, assuming normal errors."""
        return self._criterion(math.log(self.n))

    def _criterion(self, penalty: float) -> float | None:
        if self.is_exact:
            return None
        return penalty * self.k + self.n * (
            math.log(2 * math.pi * self.rss / self.n) + 1
        )


class Collinearity(NamedTuple):
    """The earlier feature that a dropped feature is collinear with, and their absolute correlation."""

    partner: str
    abs_r: float


def _array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(map(_array_literal if values.ndim > 1 else number, values))})"


def _dot_product_expr(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"


def _squared_norm_expr(matrix: np.ndarray, vector: str) -> str:
    """Build a SQL expression for the squared norm of ``matrix`` times an array column."""
    if not matrix.size:
        return "0D"
    return f"aggregate({_array_literal(matrix)}, 0D, (squares, line) -> squares + pow({_dot_product_expr('line', vector)}, 2))"


@dataclass(frozen=True)
class Cells:
    """Materialized moments of ``names`` (numeric columns and indicators) per ``level`` and indicator.

    Means are stored as ``offsets`` from ``origin``, the overall means, to limit cancellation in sums of products.
    Each cell has ``n_rows`` rows, of which ``n`` are included in the fit. The baseline consists of the null level
    and any level whose ``distinct_level`` is false.
    """

    frame: DataFrame
    names: list[str]
    origin: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        level_col: str,
        category_col: str,
        indicators: Sequence[str],
        by: Sequence[str] = (),
    ) -> "Cells":
        """Aggregate the non-null ``numeric_cols``. ``indicators`` are the ``category_col`` values used as model terms."""

        def build_agg_array_expr(agg_func: str) -> str:
            agg_exprs = [f"double({agg_func}({quoted(name)}))" for name in numeric_cols]
            indicator_exprs = [
                f"double({quoted(category_col)} <=> {text(name)})"
                for name in indicators
            ]
            return f"array({', '.join(agg_exprs + indicator_exprs)})"

        names = [*numeric_cols, *indicators]
        quoted_cols = list(map(quoted, numeric_cols))
        lower_triangle = (
            ", ".join(f"covar_pop({a}, {b})" for a in quoted_cols[: j + 1])
            for j, b in enumerate(quoted_cols)
        )
        cells_df = summarize(
            derive(df, level=quoted(level_col)),
            [*by, "level", category_col],
            n_rows="count(*)",
            means=build_agg_array_expr("avg"),
            lows=build_agg_array_expr("min"),
            highs=build_agg_array_expr("max"),
            covariances=f"array({', '.join(f'array({row})' for row in lower_triangle)})",
        )
        observation = Observation()
        mean_cols = to_named_columns(
            **{
                f"mean_{i}": f"nvl(sum(n_rows * means[{i}]) / sum(n_rows), 0)"
                for i in range(len(names))
            }
        )
        materialized_df = materialize(cells_df.observe(observation, *mean_cols))
        origin = np.array([observation.get[f"mean_{i}"] for i in range(len(names))])
        offsets_expr = f"zip_with(means, {_array_literal(origin)}, (mean, origin) -> mean - origin)"
        return cls(
            derive(
                materialized_df,
                n="n_rows",
                offsets=offsets_expr,
                distinct_level="level IS NOT NULL",
            ),
            names,
            origin,
        )

    def counting(self, condition: str) -> "Cells":
        """Return a copy with ``n`` set to 0 for cells whose ``by`` columns do not satisfy ``condition``."""
        return replace(
            self, frame=self.frame.withColumn("n", expr(f"if({condition}, n, 0)"))
        )

    def pooling(self, levels: Sequence[str]) -> "Cells":
        """Return a copy with a small set of ``levels`` merged into the baseline."""
        is_distinct = col("distinct_level") & ~col("level").isin(*levels)
        return replace(self, frame=self.frame.withColumn("distinct_level", is_distinct))


class _GramDecomposition(NamedTuple):
    """Eigendecomposition of the selected features' within-level Gram matrix, scaled by ``per_length``.

    ``root.T @ root`` is its pseudo-inverse, and the rows of ``flat`` span its null space.
    """

    columns: list[int]
    per_length: np.ndarray
    root: np.ndarray
    flat: np.ndarray

    @property
    def inverse(self) -> np.ndarray:
        """The pseudo-inverse in the features' original units."""
        return (self.root * self.per_length).T @ (self.root * self.per_length)


@dataclass(frozen=True)
class Moments:
    """Centred cross products of a set of cells, both overall (``products``) and ``within`` levels.

    ``n`` and ``offsets`` describe all included rows; ``baseline_n`` and ``baseline_offsets`` describe the baseline.
    ``levels`` is the number of non-baseline levels.
    """

    cells: Cells
    levels: int
    n: int
    offsets: np.ndarray
    baseline_n: int
    baseline_offsets: np.ndarray
    products: np.ndarray
    within: np.ndarray

    @classmethod
    def of(cls, cells: Cells) -> "Moments":
        """Merge the cells' moments, collecting one row per column pair regardless of the number of levels."""
        num_cols = len(cells.names)
        pairs_df = derive(
            derive(cells.frame, j=f"explode(sequence(0, {num_cols - 1}))"),
            i="explode(sequence(0, j))",
        )
        per_level_df = summarize(
            derive(
                pairs_df,
                own_level="if(distinct_level, level, NULL)",
                x="offsets[i]",
                y="offsets[j]",
            ),
            ["own_level", "i", "j"],
            size="sum(n)",
            sum_x="sum(n * x)",
            sum_y="sum(n * y)",
            sum_xy="sum(n * (x * y + nvl(get(get(covariances, j), i), 0)))",
            low="min(if(n > 0, lows[j], NULL))",
            high="max(if(n > 0, highs[j], NULL))",
        )
        totals = summarize(
            per_level_df,
            ["i", "j"],
            levels="count(own_level)",
            n="sum(size)",
            total="sum(sum_y)",
            baseline_n="sum(nvl2(own_level, 0, size))",
            baseline_total="sum(nvl2(own_level, 0, sum_y))",
            product="sum(sum_xy) - try_divide(sum(sum_x) * sum(sum_y), sum(size))",
            within="sum(sum_xy - try_divide(sum_x * sum_y, size))",
            varies="min(low) < max(high)",
        ).collect()
        diagonal = sorted(row for row in totals if row.i == row.j)
        if not diagonal or not diagonal[0].n:
            raise InsufficientDataError("There are no rows to fit a model on")

        products, within = np.zeros((2, num_cols, num_cols))
        for row in totals:
            if diagonal[row.i].varies and diagonal[row.j].varies:
                products[row.i, row.j] = products[row.j, row.i] = row.product
                within[row.i, row.j] = within[row.j, row.i] = row.within
        num_levels = diagonal[0].levels
        n = diagonal[0].n
        baseline_n = diagonal[0].baseline_n
        offsets = np.array([row.total for row in diagonal]) / n
        baseline_offsets = (
            np.array([row.baseline_total for row in diagonal]) / baseline_n
            if baseline_n
            else offsets
        )
        return cls(
            cells,
            num_levels,
            n,
            offsets,
            baseline_n,
            baseline_offsets,
            products,
            within,
        )

    def mean(self, column: str) -> float:
        """Return the mean of a column."""
        return float((self.cells.origin + self.offsets)[self.cells.names.index(column)])

    def product(self, first_col: str, second_col: str) -> float:
        """Return the sum of products of two columns' deviations from their means."""
        return float(
            self.products[
                self.cells.names.index(first_col), self.cells.names.index(second_col)
            ]
        )

    def fit(self, target: str, features: Sequence[str]) -> LeastSquaresFit:
        """Regress ``target`` on ``features`` and the levels. Dependent features get minimum-norm standardised slopes."""
        gram = self._system(features)
        target_idx = self.cells.names.index(target)
        inverse = gram.inverse
        baseline_means = self.cells.origin + self.baseline_offsets
        slopes = inverse @ self.within[gram.columns, target_idx]
        feature_means = baseline_means[gram.columns]
        tss = float(self.products[target_idx, target_idx])
        rss = min(
            float(
                self.within[target_idx, target_idx]
                - slopes @ self.within[gram.columns, target_idx]
            ),
            tss,
        )
        rss = rss if rss > NOISE_TOLERANCE * tss else 0.0

        terms = [INTERCEPT, *features]
        coefficients = dict(
            zip(
                terms,
                [
                    float(baseline_means[target_idx] - slopes @ feature_means),
                    *slopes.tolist(),
                ],
            )
        )
        k = len(terms) + self.levels
        intercept_factor = (
            1 / self.baseline_n + feature_means @ inverse @ feature_means
            if self.baseline_n
            else 0
        )
        variances = (
            np.array([intercept_factor, *np.diag(inverse)]) * rss / (self.n - k)
            if self.n > k
            else []
        )
        std_errors = {
            term: math.sqrt(variance)
            for term, variance in zip(terms, variances)
            if variance > 0
        }
        return LeastSquaresFit(self.n, k, coefficients, std_errors, rss, tss)

    def level_terms(self, target: str, features: Sequence[str]) -> DataFrame:
        """Return ``n_rows``, ``coefficient``, ``std_error`` and ``vif`` for each ``level`` in the :meth:`fit` model.

        A level that is not a ``distinct_level`` or has no included rows gets coefficient 0 and null diagnostics.
        """
        gram = self._system(features)
        fit = self.fit(target, features)
        weights = np.array([*(-fit.coefficients[name] for name in features), 1])
        mean_diffs_expr = f"slice(gaps, 1, {len(features)})"
        is_term = "distinct_level AND n > 0"
        error_variance = (
            fit.rss / (fit.n - fit.k) if fit.n > fit.k and not fit.is_exact else None
        )
        baseline_factor = number(1 / self.baseline_n if self.baseline_n else None)
        slope_factor, null_space_sq_norm = (
            _squared_norm_expr(matrix * gram.per_length, mean_diffs_expr)
            for matrix in (gram.root, gram.flat)
        )
        terms_df = derive(
            self._level_gaps([*features, target], self.baseline_offsets),
            factor=f"if({is_term}, 1 / n + {baseline_factor} + {slope_factor}, NULL)",
            is_dependent=f"squares * {null_space_sq_norm} > {number(_NULL_SPACE_TOLERANCE**2)}",
        )
        result_cols = to_named_columns(
            coefficient=f"if({is_term}, {_dot_product_expr(_array_literal(weights), 'gaps')}, 0D)",
            std_error=f"sqrt(factor * {number(error_variance)})",
            vif="if(factor IS NULL OR is_dependent, NULL, greatest(factor * squares, 1D))",
        )
        return terms_df.select("level", "n_rows", "distinct_level", *result_cols)

    def collinear(
        self, leading_features: Sequence[str], trailing_features: Sequence[str]
    ) -> dict[str, Collinearity]:
        """Return the features to drop: those with ``abs_r >= COLLINEARITY_THRESHOLD`` against an earlier retained one.

        The check order is ``leading_features``, the levels by name, then ``trailing_features``. At most two levels
        can reach the threshold with a given column, and two levels can only reach it with each other if they are
        the largest, so only a few candidate levels need checking.
        """
        features = [*leading_features, *trailing_features]
        gram = self._system(features)
        max_scaled_diff = f"array_max(zip_with(gaps, {_array_literal(gram.per_length)}, (gap, scale) -> abs(gap * scale)))"
        is_candidate = expr(
            f"n * {max_scaled_diff} >= {COLLINEARITY_THRESHOLD**2}D * sqrt(squares)"
        )
        levels_df = self._level_gaps(features, self.offsets).where("distinct_level")
        candidates = sorted(
            levels_df.orderBy(is_candidate.desc(), desc("n"), "level").take(
                2 * len(features) + 2
            )
        )

        level_counts = np.array([level.n for level in candidates], float)
        cross_products = (
            np.array([level.gaps for level in candidates]).reshape(-1, len(features))
            * level_counts[:, None]
        )
        level_products = (
            np.diag(level_counts) - np.outer(level_counts, level_counts) / self.n
        )
        products = np.block(
            [
                [self.products[np.ix_(gram.columns, gram.columns)], cross_products.T],
                [cross_products, level_products],
            ]
        )
        abs_corr = np.minimum(
            np.abs(products) * np.outer(*[_compute_inverse_norms(products)] * 2), 1
        )
        index_by_name = {
            name: i
            for i, name in enumerate(
                [*features, *(level.level for level in candidates)]
            )
        }

        retained, dropped = [], {}
        for name in [
            *leading_features,
            *(level.level for level in candidates),
            *trailing_features,
        ]:
            correlations = (
                Collinearity(
                    earlier,
                    float(abs_corr[index_by_name[name], index_by_name[earlier]]),
                )
                for earlier in retained
            )
            if collinearity := next(
                (corr for corr in correlations if corr.abs_r >= COLLINEARITY_THRESHOLD),
                None,
            ):
                dropped[name] = collinearity
            else:
                retained.append(name)
        return dropped

    def variance_inflation(self, features: Sequence[str]) -> dict[str, float | None]:
        """Return each feature's VIF, 1/(1 - R2) on the others and the levels; None if constant or linearly dependent."""
        gram = self._system(features)
        vifs = np.maximum((gram.root**2).sum(0), 1)
        dependent_mask = np.linalg.norm(gram.flat, axis=0) > _NULL_SPACE_TOLERANCE
        return {
            name: None if is_dependent else float(vif)
            for name, vif, is_dependent in zip(features, vifs, dependent_mask)
        }

    def _system(self, features: Sequence[str]) -> _GramDecomposition:
        indices = [self.cells.names.index(name) for name in features]
        overall, within = (
            matrix[np.ix_(indices, indices)] for matrix in (self.products, self.within)
        )
        inverse_norms = _compute_inverse_norms(overall)
        scaled_gram = within * np.outer(inverse_norms, inverse_norms)
        np.fill_diagonal(
            scaled_gram,
            np.diag(within) / np.where(inverse_norms > 0, np.diag(overall), np.inf),
        )
        eigenvalues, eigenvectors = np.linalg.eigh(scaled_gram)
        is_zero = eigenvalues <= NOISE_TOLERANCE
        return _GramDecomposition(
            indices,
            inverse_norms,
            (eigenvectors[:, ~is_zero] / np.sqrt(eigenvalues[~is_zero])).T,
            eigenvectors[:, is_zero].T,
        )

    def _level_gaps(self, columns: Sequence[str], offsets: np.ndarray) -> DataFrame:
        """Return each level's means of ``columns`` relative to ``offsets``, and its indicator's centred sum of squares."""
        indices = map(self.cells.names.index, columns)
        mean_diffs_expr = ", ".join(
            f"try_divide(sum(n * offsets[{i}]), sum(n)) - {number(offsets[i])}"
            for i in indices
        )
        keys = ["level", "distinct_level"]
        levels_df = summarize(
            self.cells.frame,
            keys,
            n_rows="sum(n_rows)",
            n="sum(n)",
            gaps=f"array({mean_diffs_expr})",
        )
        return derive(levels_df, squares=f"n * (1 - n / {self.n})")


def _compute_inverse_norms(products: np.ndarray) -> np.ndarray:
    """Return the scale factors that convert cross products to correlations; 0 for a constant column."""
    return np.where(np.diag(products) > 0, np.diag(products), np.inf) ** -0.5


def linear_prediction_expr(
    coefficients: Mapping[str, float], numeric_cols: Sequence[str], category_col: str
) -> str:
    """Build a SQL expression for the prediction, excluding the level effect. Terms without a coefficient contribute 0."""
    terms = [number(coefficients[INTERCEPT])]
    terms += [
        f"{number(coefficients[name])} * {quoted(name)}"
        for name in numeric_cols
        if name in coefficients
    ]
    if indicators := [
        name for name in coefficients if name not in (INTERCEPT, *numeric_cols)
    ]:
        effects = ", ".join(
            f"{text(name)}, {number(coefficients[name])}" for name in indicators
        )
        terms.append(f"nvl(try_element_at(map({effects}), {quoted(category_col)}), 0D)")
    return " + ".join(terms)


def breusch_pagan(
    moments: Moments, squared_residual_col: str, features: Sequence[str]
) -> tuple[float | None, float | None]:
    """Return the LM and F statistics of the Breusch-Pagan test (Koenker's variant); None where undefined."""
    auxiliary_fit = moments.fit(squared_residual_col, features)
    n, k = auxiliary_fit.n, auxiliary_fit.k
    if (
        n <= k
        or auxiliary_fit.tss
        <= NOISE_TOLERANCE * n * moments.mean(squared_residual_col) ** 2
    ):
        return None, None
    f_statistic = (
        None
        if auxiliary_fit.is_exact
        else auxiliary_fit.r2 / (k - 1) / (1 - auxiliary_fit.r2) * (n - k)
    )
    return n * auxiliary_fit.r2, f_statistic


def added_term_test(
    moments: Moments, residual_col: str, term: str, features: Sequence[str]
) -> tuple[float | None, float | None]:
    """Return the residual sum of squares after adding ``term`` to the model, and the partial F statistic.

    Only the component of the term orthogonal to the features can reduce the residuals, so the reduction
    is computed without subtracting two nearly equal sums. Both values are None if the test is undefined.
    """
    auxiliary_fit = moments.fit(term, features)
    dof = moments.n - auxiliary_fit.k - 1
    rss = moments.product(residual_col, residual_col)
    if (
        dof <= 0
        or auxiliary_fit.rss <= NOISE_TOLERANCE * moments.n * moments.mean(term) ** 2
    ):
        return None, None
    rss_reduction = moments.product(residual_col, term) ** 2 / auxiliary_fit.rss
    return (
        (rss - rss_reduction, rss_reduction / (rss - rss_reduction) * dof)
        if rss - rss_reduction > NOISE_TOLERANCE * rss
        else (None, None)
    )


def fit_two_feature_regression(
    df: DataFrame,
    target: str,
    first_feature: str,
    second_feature: str,
    by: Sequence[str],
    min_rows: int = 5,
) -> DataFrame:
    """Regress ``target`` on two features per group, solving in closed form with a single aggregation.

    ``intercept``, ``first_slope``, ``second_slope``, ``r2`` and ``rmse`` are null for a group with fewer than
    ``min_rows`` rows, a constant feature or collinear features. ``r2`` is also null for a constant target.
    """
    columns = {
        "a": quoted(first_feature),
        "b": quoted(second_feature),
        "y": quoted(target),
    }
    agg_exprs = {f"mean_{name}": f"avg({column})" for name, column in columns.items()}
    for (left_name, left_col), (right_name, right_col) in combinations_with_replacement(
        columns.items(), 2
    ):
        agg_exprs[f"cov_{left_name}{right_name}"] = (
            f"if(min({left_col}) < max({left_col}) AND min({right_col}) < max({right_col}), covar_pop({left_col}, {right_col}), 0D)"
        )
    is_solvable = f"n >= {min_rows} AND abs(cov_ab) < {COLLINEARITY_THRESHOLD}D * sqrt(cov_aa * cov_bb)"
    fits_df = derive(
        summarize(df, by, n="count(*)", **agg_exprs),
        determinant=f"if({is_solvable}, cov_aa * cov_bb - cov_ab * cov_ab, NULL)",
        first_slope="(cov_ay * cov_bb - cov_by * cov_ab) / determinant",
        second_slope="(cov_by * cov_aa - cov_ay * cov_ab) / determinant",
        intercept="mean_y - first_slope * mean_a - second_slope * mean_b",
        left_over="cov_yy - first_slope * cov_ay - second_slope * cov_by",
        mse=f"if(left_over <= {NOISE_TOLERANCE} * cov_yy, 0D, left_over)",
        r2="1 - try_divide(mse, cov_yy)",
        rmse="sqrt(mse)",
    )
    return fits_df.select(
        *by, "n", "intercept", "first_slope", "second_slope", "r2", "rmse"
    )
