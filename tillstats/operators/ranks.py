"""Average ranks and group comparison tests: Mann-Whitney, Kruskal-Wallis and one-way ANOVA.

Rows are pre-aggregated by group and value before ranking. The sum of squared mean-centred ranks gives
the tie-corrected variance term that both rank tests need, so ties require no extra pass.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame

from tillstats.functions.distributions import chi_squared_tail, f_tail, normal_tail
from tillstats.functions.formulas import derive, to_named_columns, quoted
from tillstats.operators.aggregation import (
    GLOBAL_GROUP_KEY,
    ensure_group_keys,
    summarize,
    count_combinations,
)
from tillstats.operators.frequencies import build_frequency_table
from tillstats.operators.grouped import Grouped
from tillstats.operators.joins import join_lookup
from tillstats.storage.scratch import materialize_sized

Alternative = Literal["greater", "two-sided"]


def with_average_rank(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``average_rank`` within its group (1-based, ties averaged) and its ``tie_size``.

    When chaining several calls, pass ``among`` to compute frequencies from a cheaper DataFrame with the same rows.
    """
    ranks_df = build_frequency_table(
        df if among is None else among, value_col, by
    ).frame.select(
        *by,
        *to_named_columns(
            _value="value",
            _load="weight + missing",
            average_rank="if(weight > 0, below + (weight + 1) / 2, NULL)",
            tie_size="nullif(weight, 0)",
        ),
    )
    keyed_df = derive(df, _value=f"double({quoted(value_col)})")
    return join_lookup(
        keyed_df, materialize_sized(ranks_df), [*by, "_value"], "_load"
    ).drop("_value")


def _with_u_test(sums_df: DataFrame, alternative: Alternative) -> DataFrame:
    """Add ``u``, ``effect`` and ``p_value`` from ``n_a``, ``n_b``, sample A's ``rank_sum`` and pooled ``rank_squares``."""
    deviation_expr, num_tails = {
        "greater": ("rank_sum", 1),
        "two-sided": ("abs(rank_sum)", 2),
    }[alternative]
    return derive(
        sums_df,
        pairs="nullif(double(n_a) * n_b, 0)",
        u="rank_sum + pairs / 2",
        effect="u / pairs",
        u_variance="try_divide(pairs * rank_squares, (n_a + n_b) * (n_a + n_b - 1D))",
        z=f"try_divide({deviation_expr} - 0.5D, sqrt(u_variance))",
        tail=normal_tail("z"),
        p_value=f"CASE WHEN u_variance = 0 THEN 1D WHEN u_variance > 0 THEN least(1D, {num_tails} * tail) END",
    )


def mann_whitney(
    df: DataFrame,
    value_col: str,
    in_a: Column,
    by: Sequence[str] = (),
    alternative: Alternative = "two-sided",
    weight: str | None = None,
) -> DataFrame:
    """Run a Mann-Whitney U test on ``value_col`` between rows where ``in_a`` is true (A) and false (B).

    ``u`` is the number of pairs in which sample A has the larger value, with ties counted as half, and
    ``effect`` is ``u`` as a fraction of all pairs. ``p_value`` uses the normal approximation with tie and
    continuity corrections, and is 1 if all values are equal. All three are null for a group missing either sample.
    ``weight`` is an optional column of frequency weights.
    """
    is_valid = "in_a IS NOT NULL AND value IS NOT NULL"
    observations_df = df.select(
        *by,
        in_a.alias("in_a"),
        *to_named_columns(
            value=f"double({quoted(value_col)})",
            times=quoted(weight) if weight else "1L",
        ),
    )
    # Keep rows in neither sample, with zero weight, so that their group still appears in the output.
    observations_df, by = ensure_group_keys(
        observations_df if by else observations_df.where(is_valid), by
    )
    weighted_df = observations_df.select(
        *by,
        "in_a",
        *to_named_columns(
            value=f"if({is_valid}, value, 0)", times=f"if({is_valid}, times, 0)"
        ),
    )
    return mann_whitney_from_counts(
        Grouped.of(
            count_combinations(weighted_df, [*by, "in_a", "value"], "times"), by
        ),
        alternative,
    )


def mann_whitney_from_counts(
    counts: Grouped, alternative: Alternative = "two-sided"
) -> DataFrame:
    """Run :func:`mann_whitney` on pre-aggregated counts with columns ``in_a``, ``value`` and ``weight``."""
    sums_df = counts.rank("value").agg(
        n_a="sum(if(in_a, weight, 0))",
        n_b="sum(if(in_a, 0, weight))",
        rank_sum="sum(if(in_a, weight * value_rank, 0))",
        rank_squares="sum(weight * value_rank * value_rank)",
    )
    return _with_u_test(sums_df, alternative).select(
        *counts.by, "n_a", "n_b", "u", "effect", "p_value"
    )


def _compute_sample_sums(
    df: DataFrame,
    value_col: str,
    sample_col: str,
    by: list[str],
    min_rows: int,
    weight: str | None = None,
) -> DataFrame:
    """Sum the centred values and ranks per sample. Null and undersized samples get zero weight."""
    input_cols = to_named_columns(
        sample=quoted(sample_col),
        value=f"double({quoted(value_col)})",
        times=quoted(weight) if weight else "1L",
    )
    keys = [*by, "sample", "value"]
    counts = count_combinations(
        df.select(*by, *input_cols).where("value IS NOT NULL"), keys, "times"
    )
    sized_df = (
        Grouped.of(counts, [*by, "sample"]).annotate(sample_rows="sum(weight)").frame
    )
    weighted_df = sized_df.select(
        *keys,
        *to_named_columns(
            weight=f"if(sample IS NOT NULL AND sample_rows >= {min_rows}, weight, 0)"
        ),
    )
    ranked = Grouped.of(counts.derived(weighted_df), by).rank("value")
    return ranked.agg(
        "sample",
        size="sum(weight)",
        n="max(n)",
        rank_sum="sum(weight * value_rank)",
        rank_squares="sum(weight * value_rank * value_rank)",
        deviation_sum="sum(weight * (value - value_mean))",
        deviation_squares="sum(weight * (value - value_mean) * (value - value_mean))",
        varies="min(value) < max(value)",
    )


def compare_samples(
    df: DataFrame,
    value_col: str,
    sample_col: str,
    by: Sequence[str] = (),
    min_rows: int = 1,
    weight: str | None = None,
) -> DataFrame:
    """Run one-way ANOVA and Kruskal-Wallis tests on ``value_col`` across the levels of ``sample_col``.

    Null levels are ignored. Levels with fewer than ``min_rows`` rows are excluded before ranking and
    counted in ``n_excluded``; ``n_groups`` and ``n`` count the remaining levels and rows. Both statistics are
    null with fewer than two levels. F is also null if within-level variance is zero, and H if all values are equal.
    ``weight`` is an optional column of frequency weights.
    """
    df, by = ensure_group_keys(df, by)
    ss_between_expr = "try_divide(deviation_sum * deviation_sum, size)"
    totals_df = summarize(
        _compute_sample_sums(df, value_col, sample_col, by, min_rows, weight),
        by,
        n="nvl(sum(size), 0)",
        n_groups="count_if(size > 0)",
        n_excluded="count_if(size = 0 AND sample IS NOT NULL)",
        squares_between=f"sum({ss_between_expr})",
        squares_within=f"sum(if(varies, greatest(deviation_squares - {ss_between_expr}, 0), 0))",
        rank_share="try_divide(sum(try_divide(rank_sum * rank_sum, size)), sum(rank_squares))",
    )
    results_df = derive(
        totals_df,
        f_statistic="try_divide(squares_between * (n - n_groups), squares_within * (n_groups - 1))",
        anova_p=f_tail("f_statistic", "n_groups - 1", "n - n_groups"),
        h_statistic="if(n_groups > 1, (n - 1) * rank_share, NULL)",
        kruskal_p=chi_squared_tail("h_statistic", "n_groups - 1"),
    )
    return results_df.drop("squares_between", "squares_within", "rank_share")


def mann_whitney_one_vs_rest(
    df: DataFrame, value_col: str, sample_col: str, min_rows: int = 1
) -> DataFrame:
    """Run a two-sided Mann-Whitney test of each ``sample_col`` level (``n_a`` rows) against the rest (``n_b``).

    All tests share one ranking. Null levels and levels with fewer than ``min_rows`` rows are excluded.
    """
    df, by = ensure_group_keys(df)
    sums_df = _compute_sample_sums(df, value_col, sample_col, by, min_rows).where(
        "size > 0 AND size < n"
    )
    levels_df = sums_df.select(
        GLOBAL_GROUP_KEY,
        "sample",
        "rank_sum",
        *to_named_columns(n_a="size", n_b="n - size", own_squares="rank_squares"),
    )
    pooled_df = (
        Grouped.of(materialize_sized(levels_df), by)
        .annotate(rank_squares="sum(own_squares)")
        .frame
    )
    results_df = _with_u_test(pooled_df, "two-sided").select(
        "sample", "n_a", "n_b", "u", "effect", "p_value"
    )
    return results_df.withColumnRenamed("sample", sample_col)
