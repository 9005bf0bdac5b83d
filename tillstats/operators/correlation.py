"""Pairwise Pearson and Spearman correlations, and simple linear regression.

Results are in long format with one row per group and column pair, where ``measure_a`` precedes
``measure_b`` in the input order. Rows with a missing value in any of the columns are dropped. A
correlation is null for fewer than three rows or a constant column.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, starmap

from pyspark.sql import DataFrame

from tillstats.functions.distributions import correlation_p
from tillstats.functions.formulas import derive, to_named_columns, quoted, stack, text
from tillstats.operators.aggregation import (
    ensure_group_keys,
    summarize,
    count_combinations,
)
from tillstats.operators.grouped import Grouped

MIN_PAIRS = 3

_PAIR_COLUMNS = ("measure_a", "measure_b", "n")


def _select_complete_rows(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Cast ``columns`` to doubles ``x0``, ``x1``, ... and return the complete rows and their group keys."""
    cast_exprs = {
        f"x{a}": f"double({quoted(column)})" for a, column in enumerate(columns)
    }
    return ensure_group_keys(
        df.select(*by, *to_named_columns(**cast_exprs)).dropna(subset=list(cast_exprs)),
        by,
    )


def _min_max_exprs(num_columns: int) -> dict[str, str]:
    return {
        f"{name}_{a}": f"{func}(x{a})"
        for a in range(num_columns)
        for name, func in (("low", "min"), ("high", "max"))
    }


def _compute_pair_coefficients(
    sums_df: DataFrame, columns: Sequence[str], **coefficients: str
) -> DataFrame:
    """Return one row of coefficients per column pair (a, b), from the centred cross products ``<prefix>_a_b``."""

    def pair_exprs(a: int, b: int) -> dict[str, str]:
        exprs = {"measure_a": text(columns[a]), "measure_b": text(columns[b])}
        exprs["both_vary"] = f"low_{a} < high_{a} AND low_{b} < high_{b}"
        for prefix in coefficients.values():
            exprs |= {
                prefix: f"{prefix}_{a}_{b}",
                f"{prefix}_squares": f"{prefix}_{a}_{a} * {prefix}_{b}_{b}",
            }
        return exprs

    def coefficient_expr(prefix: str) -> str:
        ratio = f"try_divide({prefix}, sqrt({prefix}_squares))"
        return f"if(n >= {MIN_PAIRS} AND both_vary, greatest(-1D, least(1D, {ratio})), NULL)"

    pairs_df = sums_df.select(
        "*", stack(starmap(pair_exprs, combinations(range(len(columns)), 2)))
    )
    return derive(
        pairs_df,
        **{name: coefficient_expr(prefix) for name, prefix in coefficients.items()},
    )


def pearson(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute ``pearson_r`` for every column pair in a single aggregation."""
    covariances = {
        f"linear_{a}_{b}": f"var_pop(x{a})" if a == b else f"covar_pop(x{a}, x{b})"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    }
    sums_df = summarize(
        *_select_complete_rows(df, columns, by),
        n="count(*)",
        **_min_max_exprs(len(columns)),
        **covariances,
    )
    return _compute_pair_coefficients(sums_df, columns, pearson_r="linear").select(
        *by, *_PAIR_COLUMNS, "pearson_r"
    )


def _compute_rank_sums(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], tally_first: bool
) -> DataFrame:
    df, by = _select_complete_rows(df, columns, by)
    table = (
        count_combinations(df, df.columns) if tally_first else derive(df, weight="1L")
    )
    indices = range(len(columns))
    agg_exprs = {f"mean_{a}": f"max(x{a}_mean)" for a in indices}
    for a, b in combinations_with_replacement(indices, 2):
        agg_exprs[f"linear_{a}_{b}"] = (
            f"sum(weight * (x{a} - x{a}_mean) * (x{b} - x{b}_mean))"
        )
        agg_exprs[f"ranked_{a}_{b}"] = f"sum(weight * x{a}_rank * x{b}_rank)"
    ranked = Grouped.of(table, by).rank(*(f"x{a}" for a in indices))
    return summarize(
        ranked.frame,
        by,
        n="nvl(sum(weight), 0)",
        **_min_max_exprs(len(columns)),
        **agg_exprs,
    )


def compute_correlations(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    tally_first: bool = False,
) -> DataFrame:
    """Compute ``pearson_r`` and ``spearman_rho`` for every column pair, using average ranks for ties.

    Each column is ranked once per group and reused for all its pairs. ``df`` is scanned several times
    and should be materialized unless ``tally_first`` is set. That option pre-aggregates duplicate
    rows, which is faster when value combinations repeat.
    """
    sums_df = _compute_rank_sums(df, columns, by, tally_first)
    pairs_df = _compute_pair_coefficients(
        sums_df, columns, pearson_r="linear", spearman_rho="ranked"
    )
    return pairs_df.select(*by, *_PAIR_COLUMNS, "pearson_r", "spearman_rho")


def fit_simple_regression(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x``, with the slope's ``p_value`` and Spearman's ``rho``.

    A constant ``y`` (``constant_y``) gives a valid result rather than nulls: ``slope``, ``r2`` and ``rho``
    are 0 and ``p_value`` is 1. Otherwise the fit statistics are null whenever the correlation is null.
    ``x_low`` and ``x_high`` give the range over which the line was fitted.
    """
    fitted_df = _compute_pair_coefficients(
        _compute_rank_sums(df, [x, y], by, tally_first=True),
        [x, y],
        r="linear",
        rank_r="ranked",
    )
    stat_columns = to_named_columns(
        constant_y="nvl(low_1 = high_1, false)",
        slope="if(constant_y, 0D, r * sqrt(try_divide(linear_1_1, linear_0_0)))",
        intercept="if(constant_y, low_1, mean_1 - slope * mean_0)",
        r2="if(constant_y, 0D, r * r)",
        p_value=f"if(constant_y, 1D, {correlation_p('r', 'n')})",
        rho="if(constant_y, 0D, rank_r)",
        rho_p=correlation_p("rank_r", "n"),
        x_low="low_0",
        x_high="high_0",
    )
    return fitted_df.select(*by, "n", *stat_columns)


def compute_line_points(
    regression_df: DataFrame, by: Sequence[str] = (), num_points: int = 100
) -> DataFrame:
    """Generate evenly spaced points (``x``, ``y``) along each line from :func:`fit_simple_regression`."""
    indexed_df = derive(
        regression_df.where("slope IS NOT NULL"),
        point_no=f"explode(sequence(0, {num_points - 1}))",
    )
    points_df = derive(
        indexed_df,
        along=f"point_no / {num_points - 1}",
        x="x_low * (1 - along) + x_high * along",
        y="intercept + slope * x",
    )
    return points_df.select(*by, "point_no", "x", "y")
