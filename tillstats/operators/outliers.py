"""Outlier detection and box plot statistics based on Tukey's interquartile range (IQR) rule."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstats.functions.formulas import (
    derive,
    finite_or_null,
    number,
    quoted,
    stack,
    text,
)
from tillstats.operators.frequencies import (
    HAS_VALUE,
    FrequencyTable,
    build_frequency_table,
    quantile,
)
from tillstats.operators.joins import join_lookup
from tillstats.storage.scratch import materialize_sized

IQR_FACTOR = 1.5
# A value must be this far beyond a limit, so rounding error does not flag values exactly on the limit.
FENCE_TOLERANCE = 1e-9

_QUARTILES = {"q1": quantile(0.25), "q3": quantile(0.75)}
_LIMITS = {
    "lower_limit": f"q1 - {IQR_FACTOR}D * (q3 - q1)",
    "upper_limit": f"q3 + {IQR_FACTOR}D * (q3 - q1)",
}


def _outlier_side_expr(
    value: str, lower: str = "lower_limit", upper: str = "upper_limit"
) -> str:
    return f"CASE WHEN {value} < {lower} - {FENCE_TOLERANCE} THEN 'low' WHEN {value} > {upper} + {FENCE_TOLERANCE} THEN 'high' END"


class Fences(NamedTuple):
    """A column's quartiles and the Tukey fences derived from them; all None if the column has no values."""

    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        """The lower fence. Values below it are outliers."""
        return None if self.q1 is None else self.q1 - IQR_FACTOR * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        """The upper fence. Values above it are outliers."""
        return None if self.q1 is None else self.q3 + IQR_FACTOR * (self.q3 - self.q1)

    def side(self, column: str) -> str:
        """Return a SQL expression that is 'low' or 'high' for an outlier in ``column``, and null otherwise."""
        return _outlier_side_expr(
            finite_or_null(column), number(self.lower), number(self.upper)
        )


def is_outlier_expr(fences: Mapping[str, Fences]) -> str:
    """Return a non-null SQL predicate that is true if a row is an outlier in any column of ``fences``."""
    return (
        "("
        + " OR ".join(
            f"{limits.side(column)} IS NOT NULL" for column, limits in fences.items()
        )
        + ")"
    )


def outlier_counts_expr(fences: Mapping[str, Fences]) -> str:
    """Return an aggregate expression that builds the rows of :func:`count_outliers` as an array of structs."""

    def summary_exprs(
        measure: str, count_arg: str, limits: Fences, outlier_condition: str
    ) -> dict[str, str]:
        return {
            "measure": text(measure),
            "n": f"count({count_arg})",
            "q1": number(limits.q1),
            "q3": number(limits.q3),
            "lower_limit": number(limits.lower),
            "upper_limit": number(limits.upper),
            "n_outliers": f"count_if({outlier_condition})",
            "pct_outliers": f"try_divide(100 * count_if({outlier_condition}), count(*))",
        }

    summaries = [
        summary_exprs(
            column, finite_or_null(column), limits, is_outlier_expr({column: limits})
        )
        for column, limits in fences.items()
    ]
    summaries.append(
        summary_exprs("any_column", "*", Fences(None, None), is_outlier_expr(fences))
    )
    field_lists = (
        ", ".join(f"{expr} AS {name}" for name, expr in summary.items())
        for summary in summaries
    )
    return f"array({', '.join(f'struct({fields})' for fields in field_lists)})"


def count_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return limits and exact outlier counts for each ``measure`` in ``fences`` and for 'any_column', in one pass.

    ``n`` counts a measure's finite values; ``pct_outliers`` is a percentage of all rows.
    """
    return df.selectExpr(f"inline({outlier_counts_expr(fences)})")


def find_outliers_by_measure(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return one row per input row and ``measure`` in which it is an outlier. Supports streaming DataFrames.

    Adds the ``observed`` value, the ``side`` and the ``crossed_limit``.
    """
    checks = (
        {
            "measure": text(column),
            "observed": f"double({quoted(column)})",
            "side": limits.side(column),
            "crossed_limit": f"if({limits.side(column)} = 'low', {number(limits.lower)}, {number(limits.upper)})",
        }
        for column, limits in fences.items()
    )
    return df.select("*", stack(checks)).where("side IS NOT NULL")


def find_group_outliers(
    df: DataFrame, value_column: str, by: Sequence[str]
) -> DataFrame:
    """Return rows where ``value_column`` is an outlier within its group, with the group's limits and the ``side``."""
    quartiles_df = build_frequency_table(df, value_column, by).agg(
        **_QUARTILES, _load="sum(weight + missing)"
    )
    limits = materialize_sized(derive(quartiles_df, **_LIMITS).drop(*_QUARTILES))
    return derive(
        join_lookup(df, limits, by, "_load"),
        side=_outlier_side_expr(quoted(value_column)),
    ).where("side IS NOT NULL")


def compute_boxplot_statistics(table: FrequencyTable) -> DataFrame:
    """Compute box plot statistics for each group of a frequency table.

    The whiskers end at the most extreme non-outlier values, but never inside the box.
    ``n_hidden`` counts the outliers.
    """
    flagged = (
        table.where(HAS_VALUE)
        .annotate(**_QUARTILES)
        .derive(**_LIMITS, inside=f"{_outlier_side_expr('value')} IS NULL")
    )
    return flagged.agg(
        n="max(n)",
        whisker_low="least(min(if(inside, value, NULL)), min(q1))",
        q1="min(q1)",
        median=quantile(0.5),
        q3="max(q3)",
        whisker_high="greatest(max(if(inside, value, NULL)), max(q3))",
        n_hidden="sum(if(inside, 0, weight))",
    )
