"""Approximate statistics from small, mergeable sketches of all rows, for when exact results are not worth a shuffle."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstats.functions.formulas import (
    finite_or_null,
    to_named_columns,
    number,
    quoted,
    text,
)
from tillstats.operators.aggregation import summarize, union_all
from tillstats.operators.correlation import compute_correlations, pearson
from tillstats.operators.outliers import Fences
from tillstats.operators.selection import SortedColumn
from tillstats.session import run_concurrently, create_local_dataframe

# The relative rank error of an approximate quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14
# Maximum fraction of rows per rank bucket, ties aside. Inputs of up to EXACT_RANK_ROWS rows are ranked exactly.
RANK_RESOLUTION = 1 / 128
EXACT_RANK_ROWS = 50_000


def _approx_percentiles_expr(value_col: str, probabilities: Sequence[float]) -> str:
    return f"percentile_approx({finite_or_null(value_col)}, array({', '.join(map(number, probabilities))}), {QUANTILE_ACCURACY})"


def estimate_percentiles(
    df: DataFrame, value_col: str, dimensions: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact count ``n`` of finite values and an estimate ``p<percentile>`` of each percentile.

    The result has one row per ``dimension`` and non-null ``group_value``, plus one for 'all'. Each dimension is
    aggregated separately, because sketching many groups sorts the rows, which is only fast on a single simple key.
    """
    agg_exprs = {
        "n": f"count({finite_or_null(value_col)})",
        "estimates": _approx_percentiles_expr(
            value_col, [p / 100 for p in percentiles]
        ),
    }
    summary_dfs = [
        summarize(df, [], dimension="'all'", group_value="'all'", **agg_exprs)
    ]
    for dimension in dimensions:
        label_exprs = {
            "dimension": text(dimension),
            "group_value": f"string({quoted(dimension)})",
        }
        summary_dfs.append(
            summarize(
                df.dropna(subset=[dimension]), [dimension], **label_exprs, **agg_exprs
            ).drop(dimension)
        )
    percentile_cols = to_named_columns(
        **{
            f"p{percentile}": f"double(estimates[{i}])"
            for i, percentile in enumerate(percentiles)
        }
    )
    return union_all(summary_dfs).select(
        "dimension", "group_value", "n", *percentile_cols
    )


def estimate_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Return outlier fences for each column from the approximate quartiles of its finite values."""
    quartiles = df.agg(
        *to_named_columns(
            **{
                column: _approx_percentiles_expr(column, [0.25, 0.75])
                for column in columns
            }
        )
    ).first()
    return {column: Fences(*(quartiles[column] or (None, None))) for column in columns}


def estimate_distinct(
    df: DataFrame, group_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate counts of distinct non-null values.

    ``columns`` maps output names to input columns. The result has one row per non-null ``group_col`` value, plus
    a grand total row with a null group. The total merges the per-group sketches, so each input row is sketched
    once. Estimates depend only on the set of values, not on row order, duplicates or partitioning.
    """
    sketch_exprs = {
        name: f"hll_sketch_agg(nvl2({quoted(column)}, xxhash64({quoted(column)}), NULL), {DISTINCT_REGISTER_BITS})"
        for name, column in columns.items()
    }
    key = quoted(group_col)
    zero_count_df = create_local_dataframe(df.sparkSession, [(0,)], "n_rows bigint")
    per_group_df = summarize(
        df, [group_col], n_rows="count(*)", **sketch_exprs
    ).unionByName(zero_count_df, allowMissingColumns=True)
    rollup_keys = expr(f"explode(nvl2({key}, array({key}, NULL), array({key})))")
    # Unless a sketch has been merged with a full one, its estimate depends on the order of register updates.
    # A self-union leaves the registers unchanged and makes the estimate depend on them alone.
    merged_exprs = {name: f"hll_union_agg({quoted(name)})" for name in columns}
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
        for name, sketch in merged_exprs.items()
    }
    return summarize(
        per_group_df.withColumn(group_col, rollup_keys),
        [group_col],
        n_rows="sum(n_rows)",
        **estimate_exprs,
    )


def estimate_rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate Spearman's ``rho`` for every column pair over the complete rows of a materialized DataFrame.

    Each value is assigned the midrank of its bucket, found by binary search over a few hundred splits,
    so no rows are shuffled or sampled. Heavily tied values get their own buckets and keep their
    exact rank.
    """
    df = df.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
    ).dropna()
    sorted_columns = SortedColumn.each(df)
    if sorted_columns[0].size <= EXACT_RANK_ROWS:
        return compute_correlations(df, columns).selectExpr(
            "measure_a", "measure_b", "n", "spearman_rho AS rho"
        )

    bins_per_column = run_concurrently(
        df.sparkSession,
        *(partial(column.classes, RANK_RESOLUTION) for column in sorted_columns),
    )
    bucketed_df = Bucketizer(
        splitsArray=[
            [-math.inf, *(bin_.low for bin_ in bins), math.inf]
            for bins in bins_per_column
        ],
        inputCols=list(columns),
        outputCols=[f"{column}_class" for column in columns],
    ).transform(df)
    midrank_exprs = {
        column: f"array({', '.join(number((bin_.first + bin_.last) / 2) for bin_ in bins)})[int({column}_class) - 1]"
        for column, bins in zip(columns, bins_per_column)
    }
    return pearson(
        bucketed_df.select(*to_named_columns(**midrank_exprs)), columns
    ).withColumnRenamed("pearson_r", "rho")
