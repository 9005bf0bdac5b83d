"""Shapiro-Wilk and Kolmogorov-Smirnov tests over all values of each group of a frequency table."""

from pyspark.sql import DataFrame

from tillstats.functions.distributions import (
    holds,
    kolmogorov_tail,
    normal_cdf,
    normal_density,
    normal_quantile,
    normal_tail,
)
from tillstats.functions.formulas import derive, to_named_columns, polynomial, text
from tillstats.operators.aggregation import union_all
from tillstats.operators.frequencies import (
    HAS_VALUE,
    SQUARED_DEVIATIONS,
    FrequencyTable,
)

MIN_VALUES = 3
KOLMOGOROV_MIN_VALUES = 5000
# From this sample size, Royston's polynomial for the mean of ln(1 - W) increases again, so eventually any sample passes.
SHAPIRO_SAMPLE_SIZE_LIMIT = 9_000_000

# Polynomial coefficients, lowest power first, from Royston (1995), algorithm AS R94: the corrections
# to the two outermost weights, and the normalising transformation of W for n <= 11 and n > 11.
_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_NEXT_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)

# Number of ranks scored individually at each end of a run of tied values.
_RUN_END = 128


def _with_normal_scores(table: FrequencyTable) -> FrequencyTable:
    """Explode each value into its ranks and add Blom's normal ``score``.

    Fully exploding a very frequent value would overload a single task. The middle of a long run of ties
    is therefore summed in closed form (Euler-Maclaurin), which is accurate to rounding error this far
    from the extremes: two rows, half a rank outside the middle, hold the antiderivatives with opposite
    ``edge`` signs. Summing ``score_sum`` and ``square_sum`` gives the totals over all ranks.
    """
    max_steps = 2 * _RUN_END + 2
    return table.derive(
        step=f"explode(sequence(0L, least(weight, {max_steps}) - 1))"
    ).derive(
        skipped=f"greatest(weight - {max_steps}, 0)",
        edge=f"if(skipped > 0, decode(step, {_RUN_END}, -1, {_RUN_END + 1}, 1, 0), 0)",
        position=f"below + 1 + step + if(step > {_RUN_END}, skipped, 0) + edge / 2",
        **normal_quantile("(position - 0.375D) / (n + 0.25D)", "score"),
        crowding=f"(n + 0.25D) * {normal_density('score')}",
        score_sum="if(edge = 0, score, -edge * (crowding + 1 / crowding / 24))",
        square_sum="if(edge = 0, score * score, edge * (position - score * (crowding + 1 / crowding / 12)))",
    )


def shapiro_wilk(table: FrequencyTable) -> DataFrame:
    """Compute the Shapiro-Wilk W ``statistic`` and ``p_value`` for each non-empty group using Royston's method.

    Both are null for fewer than three values or a constant group. The p-value is only approximate above 5,000
    values, and invalid at or above ``SHAPIRO_SAMPLE_SIZE_LIMIT``.
    """
    sums_df = _with_normal_scores(table.where(HAS_VALUE)).agg(
        n="max(n)",
        products="sum(score_sum * (value - mean))",
        score_squares="sum(square_sum)",
        squares="sum(if(step = 0, weight * (value - mean) * (value - mean), 0))",
        outer_score="max(if(position = n, score, NULL))",
        next_score="max(if(position = n - 1 AND n > 5, score, 0))",
        outer_range="max(value) - min(value)",
        next_range="max(if(position = n - 1, value, NULL)) - min(if(position = 2, value, NULL))",
    )

    def corrected_weight_expr(score: str, coefficients: tuple) -> str:
        return f"{score} / sqrt(score_squares) + {polynomial('root', coefficients)}"

    def z_score_expr(
        value: str, size: str, mean_coeffs: tuple, log_std_coeffs: tuple
    ) -> str:
        return f"({value} - {polynomial(size, mean_coeffs)}) / exp({polynomial(size, log_std_coeffs)})"

    small_sample_z = z_score_expr(
        f"-ln({polynomial('n', _SMALL_N_GAMMA_COEFFS)} - ln(1 - w))",
        "n",
        _SMALL_N_MEAN_COEFFS,
        _SMALL_N_LOG_STD_COEFFS,
    )
    results_df = derive(
        sums_df,
        root="1 / sqrt(n)",
        outer_weight=f"CASE WHEN n = 3 THEN sqrt(0.5D) WHEN n > 3 THEN {corrected_weight_expr('outer_score', _OUTER_WEIGHT_COEFFS)} END",
        next_weight=f"if(n > 5, {corrected_weight_expr('next_score', _NEXT_WEIGHT_COEFFS)}, 0)",
        inner_squares="score_squares - 2 * pow(outer_score, 2) - 2 * pow(next_score, 2)",
        inner_products="products - outer_score * outer_range - next_score * next_range",
        inner_scale="if(n > 3, sqrt((1 - 2 * pow(outer_weight, 2) - 2 * pow(next_weight, 2)) / inner_squares), 0)",
        contrast="outer_weight * outer_range + next_weight * next_range + inner_scale * inner_products",
        w="try_divide(contrast * contrast, squares)",
        statistic="if(w > 1, 1D, w)",
        z=f"if(n <= 11, {small_sample_z}, {z_score_expr('ln(1 - w)', 'ln(n)', _LARGE_N_MEAN_COEFFS, _LARGE_N_LOG_STD_COEFFS)})",
        p_value=f"""CASE WHEN w >= 1 THEN 1D
                         WHEN n = 3 AND w > 0 THEN greatest(0D, 6 / pi() * asin(sqrt(w)) - 2)
                         ELSE {normal_tail("z")} END""",
    )
    return results_df.select(*table.by, "n", "statistic", "p_value")


def kolmogorov_smirnov(table: FrequencyTable) -> DataFrame:
    """Compute the D ``statistic`` against a normal distribution with each group's mean and standard deviation.

    ``p_value`` is asymptotic and not corrected for the fitted parameters. Both are null for a constant group.
    """
    distances_df = (
        table.where(HAS_VALUE)
        .annotate(squares=SQUARED_DEVIATIONS)
        .derive(
            z="try_divide(value - mean, sqrt(try_divide(squares, n - 1)))",
            **normal_cdf("z", "expected"),
        )
        .agg(
            n="max(n)",
            statistic="max(greatest(expected - below / n, (below + weight) / n - expected))",
        )
    )
    return derive(distances_df, p_value=kolmogorov_tail("statistic * sqrt(n)"))


def normality_test(table: FrequencyTable) -> DataFrame:
    """Test each group for normality, choosing the test by sample size and reporting it in ``test_name``.

    Groups with fewer than three values get 'N/A' and a null ``is_normal``; constant groups are not normal.
    """
    results_by_test = {
        "N/A": table.where(f"n < {MIN_VALUES}").agg(
            n="max(n)", statistic="double(NULL)", p_value="double(NULL)"
        ),
        "Shapiro-Wilk": shapiro_wilk(
            table.where(f"n >= {MIN_VALUES} AND n < {KOLMOGOROV_MIN_VALUES}")
        ),
        "Kolmogorov-Smirnov": kolmogorov_smirnov(
            table.where(f"n >= {KOLMOGOROV_MIN_VALUES}")
        ),
    }
    results_df = union_all(
        derive(df, test_name=text(name)) for name, df in results_by_test.items()
    )
    flag_columns = to_named_columns(is_normal=f"if(n >= {MIN_VALUES}, {holds()}, NULL)")
    return results_df.select(
        *table.by, "n", "test_name", "statistic", "p_value", *flag_columns
    )
