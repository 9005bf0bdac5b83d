"""Contingency tables and Pearson's test of independence. Rows with a null in either column are ignored."""

from pyspark.sql import DataFrame

from tillstats.functions.distributions import chi_squared_tail
from tillstats.functions.formulas import derive, to_named_columns
from tillstats.operators.aggregation import (
    WEIGHT,
    ensure_group_keys,
    summarize,
    count_combinations,
)
from tillstats.operators.grouped import Grouped
from tillstats.operators.joins import join_lookup
from tillstats.storage.scratch import Sized, materialize_sized

_EXPECTED_COUNT_EXPR = "double(first_total) * second_total / n"


def _count_cells_and_levels(
    frame: DataFrame, first_col: str, second_col: str, weight: str | None = None
) -> tuple[Sized, Sized]:
    """Return the non-empty cells, and the indexed levels of ``first_col`` with marginal totals and grand total ``n``."""
    cells = count_combinations(
        frame.dropna(subset=[first_col, second_col]), [first_col, second_col], weight
    )
    levels, by = ensure_group_keys(
        summarize(cells.frame, [first_col], first_total="sum(weight)", weight="1L")
    )
    marginals = materialize_sized(levels)
    indexed = (
        Grouped.of(marginals, by).accumulate(first_col, total="sum(first_total)").frame
    )
    stat_cols = to_named_columns(level_no="below", n_first="n", n="total")
    return cells, marginals.derived(
        indexed.select(first_col, "first_total", *stat_cols)
    )


def crosstab(frame: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return every cell, including empty ones, with ``observed``, ``expected`` and its ``contribution`` to chi-squared.

    Each level of ``second_col`` is exploded across the levels of ``first_col``, which should have the lower cardinality.
    """
    cells, levels = _count_cells_and_levels(frame, first_col, second_col)
    second_totals = count_combinations(cells.frame, [second_col], WEIGHT)
    all_levels_expr = f"explode(sequence(0L, {levels.rows - 1}L))"
    level_pairs = second_totals.frame.select(
        second_col, *to_named_columns(second_total=WEIGHT, level_no=all_levels_expr)
    )
    grid = join_lookup(
        level_pairs,
        levels.derived(derive(levels.frame, _load=f"{second_totals.rows}L")),
        ["level_no"],
        "_load",
    )
    stat_cols = to_named_columns(
        observed="nvl(weight, 0)",
        expected=_EXPECTED_COUNT_EXPR,
        contribution="pow(observed - expected, 2) / expected",
    )
    return grid.join(cells.frame, [first_col, second_col], "left").select(
        first_col, second_col, *stat_cols
    )


def chi_squared_test(
    frame: DataFrame, first_col: str, second_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row with ``chi2``, its ``p_value`` and Cramér's V, applying Yates's correction to 2x2 tables.

    Empty cells are never materialized: their combined contribution is the total count minus the expected counts
    of the non-empty cells. Rows are weighted by the ``weight`` column if given, and otherwise count once.
    """
    cells, levels = _count_cells_and_levels(frame, first_col, second_col, weight)
    with_second_total = (
        Grouped.of(cells, [second_col]).annotate(second_total="sum(weight)").frame
    )
    with_marginals = join_lookup(
        with_second_total,
        levels.derived(derive(levels.frame, _load="first_total")),
        [first_col],
        "_load",
    )
    per_level = summarize(
        derive(with_marginals, expected=_EXPECTED_COUNT_EXPR),
        [second_col],
        n="max(n)",
        n_first="max(n_first)",
        filled="sum(pow(weight - expected, 2) / expected)",
        empty="double(max(n) - sum(first_total)) * max(second_total) / max(n)",
        distance="max(abs(weight - expected))",
    )
    totals = summarize(
        per_level,
        [],
        n="nvl(max(n), 0)",
        n_first="nvl(max(n_first), 0)",
        n_second="count(*)",
        plain="sum(filled + empty)",
        distance="max(distance)",
    )
    # All four cells of a 2x2 table have the same absolute deviation from their expected counts.
    result = derive(
        totals,
        dof="if(n = 0, 0L, (n_first - 1) * (n_second - 1))",
        chi2="""CASE WHEN dof > 1 THEN plain
                     WHEN dof = 1 AND distance > 0.5D THEN plain * pow(1 - 0.5D / distance, 2)
                     ELSE 0D END""",
        p_value=f"if(dof = 0, 1D, {chi_squared_tail('chi2', 'dof')})",
        cramers_v="if(dof > 0, sqrt(chi2 / n / (least(n_first, n_second) - 1)), NULL)",
    )
    return result.drop("plain", "distance")
