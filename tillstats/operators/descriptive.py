"""Descriptive statistics, level counts and column profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstats.functions.formulas import (
    derive,
    finite_or_null,
    to_named_columns,
    quoted,
    stack,
    text,
)
from tillstats.operators.aggregation import summarize, count_combinations
from tillstats.operators.frequencies import FrequencyTable, quantile
from tillstats.operators.grouped import Grouped
from tillstats.session import create_local_dataframe

_SAMPLE_COLUMNS = (
    "n",
    "mean",
    "median",
    "std",
    "skewness",
    "kurtosis",
    "minimum",
    "p5",
    "p25",
    "p75",
    "p95",
    "maximum",
    "cv_pct",
)


def _compute_moments(table: FrequencyTable) -> DataFrame:
    return table.derive(deviation="value - mean", square="deviation * deviation").agg(
        n="max(n)",
        n_missing="sum(missing)",
        mean="max(mean)",
        minimum="min(value)",
        maximum="max(value)",
        m2="try_divide(sum(weight * square), max(n))",
        m3="try_divide(sum(weight * square * deviation), max(n))",
        m4="try_divide(sum(weight * square * square), max(n))",
        median=quantile(0.5),
        **{f"p{percent}": quantile(percent / 100) for percent in (5, 25, 75, 95)},
    )


def compute_sample_statistics(table: FrequencyTable) -> DataFrame:
    """Compute sample statistics for each group of a frequency table.

    ``std`` divides by n - 1; ``skewness`` and excess ``kurtosis`` are the bias-corrected G1 and G2,
    null for too few values and 0 for a constant group. ``cv_pct`` is the coefficient of variation.
    """
    stats_df = derive(
        _compute_moments(table),
        std="if(n < 2, NULL, sqrt(m2 * n / (n - 1)))",
        skewness="""CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0D
                         ELSE m3 / pow(m2, 1.5D) * sqrt(n * (n - 1D)) / (n - 2) END""",
        kurtosis="""CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0D
                         ELSE ((n + 1) * (m4 / m2 / m2 - 3) + 6) * (n - 1) / (n - 2) / (n - 3) END""",
        cv_pct="try_divide(100 * std, mean + 1e-10)",
    )
    return stats_df.select(*table.by, *_SAMPLE_COLUMNS)


def compute_population_statistics(table: FrequencyTable) -> DataFrame:
    """Compute population statistics for each group of a frequency table, without bias correction.

    ``skewness`` and excess ``kurtosis`` are null for a constant group.
    """
    shape_columns = to_named_columns(
        std_pop="sqrt(m2)",
        skewness="try_divide(m3, pow(m2, 1.5D))",
        kurtosis="try_divide(m4, m2 * m2) - 3",
    )
    return _compute_moments(table).select(
        *table.by, "n", "mean", "median", *shape_columns, "p5", "p95"
    )


def compute_scaling_params(table: FrequencyTable) -> DataFrame:
    """Compute each group's standardisation parameters for ``(nvl(x, fill_median) - mean) / scale``.

    ``mean`` and ``scale`` (the population standard deviation) describe the data after median imputation
    of the ``n_filled`` missing values. They are derived from the moments to avoid a second pass. A
    constant group has scale 1.
    """
    moments_df = derive(
        _compute_moments(table),
        filled="try_divide(n_missing, n + n_missing)",
        shift="median - mean",
    )
    param_columns = to_named_columns(
        n_filled="n_missing",
        fill_median="median",
        mean="mean + filled * shift",
        scale="if(minimum = maximum, 1D, sqrt((1 - filled) * (m2 + filled * shift * shift)))",
    )
    return moments_df.select(*table.by, *param_columns)


def rank_levels_by_count(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the row count, share and frequency rank of each dimension's non-null levels.

    Ties are broken by ascending level: numerically for integer columns, by code point otherwise.
    """
    dtypes = dict(df.dtypes)

    def level_exprs(name: str) -> dict[str, str]:
        numeric_expr = quoted(name) if dtypes[name].endswith("int") else "NULL"
        return {
            "dimension": text(name),
            "group_value": f"string({quoted(name)})",
            "number": f"bigint({numeric_expr})",
        }

    levels_df = df.select(stack(map(level_exprs, dimensions))).where(
        "group_value IS NOT NULL"
    )
    counts = count_combinations(levels_df, levels_df.columns)
    unit_weight_df = counts.frame.select(
        *levels_df.columns,
        *to_named_columns(n_rows="weight", rarity="-weight", weight="1L"),
    )
    groups = Grouped.of(counts.derived(unit_weight_df), ["dimension"])
    ranked_df = groups.accumulate(
        "rarity", "number", "group_value", total="sum(n_rows)"
    ).frame
    return ranked_df.select(
        "dimension",
        "group_value",
        "n_rows",
        *to_named_columns(share="n_rows / total", frequency_rank="below + 1"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, exact distinct count and numeric range in one scan and one large shuffle.

    NaN and infinite values count as null. Integers are compared as integers, so precision loss cannot merge them.
    """
    dtypes = dict(df.dtypes)

    def typed_value_exprs(name: str) -> dict[str, str]:
        defaults = {
            "column_name": text(name),
            "label": "string(NULL)",
            "whole": "bigint(NULL)",
            "real": "double(NULL)",
        }
        if dtypes[name] in ("double", "float"):
            return defaults | {"real": f"double({finite_or_null(name)})"}
        if dtypes[name].endswith("int"):
            return defaults | {"whole": f"bigint({quoted(name)})"}
        return defaults | {"label": f"string({quoted(name)})"}

    unpivoted_df = df.select(stack(map(typed_value_exprs, columns)))
    counts_df = summarize(unpivoted_df, unpivoted_df.columns, times="count(*)")
    placeholder_df = create_local_dataframe(
        df.sparkSession,
        [(name, None, None, None, 0) for name in columns],
        counts_df.schema,
    )
    values_df = derive(
        counts_df.unionByName(placeholder_df),
        number="nvl(double(whole), real)",
        absent="label IS NULL AND number IS NULL",
    )
    return summarize(
        values_df,
        ["column_name"],
        n_rows="sum(times)",
        n_null="sum(if(absent, times, 0))",
        n_distinct="count_if(NOT absent)",
        is_constant="n_distinct = 1",
        minimum="min(number)",
        maximum="max(number)",
    )
