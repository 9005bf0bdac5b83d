"""Frequency tables: the pre-aggregated form from which every exact univariate statistic is computed.

The input is scanned once and aggregated map-side, before any shuffle, to one row per group and distinct value:

- ``value``: the value, as a double. Null represents the group's missing values.
- ``weight``: the number of rows with this value; 0 for the null value.
- ``missing``: the number of rows with a missing value where ``value`` is null; otherwise 0.
- ``below``: the number of smaller values in the group.
- ``n``, ``mean``, ``minimum``, ``maximum``: aggregates over all the group's values.

Without group keys the whole table is one group, and results include the constant key ``_scope``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstats.functions.formulas import to_named_columns, number, quoted, stack, text
from tillstats.operators.aggregation import ensure_group_keys, summarize
from tillstats.operators.grouped import Grouped
from tillstats.storage.scratch import materialize_sized

FrequencyTable = Grouped

HAS_VALUE = "weight > 0"
SQUARED_DEVIATIONS = "sum(weight * (value - mean) * (value - mean))"


def build_frequency_table(
    df: DataFrame, value_column: str, by: Sequence[str] = (), weight: str | None = None
) -> FrequencyTable:
    """Build the frequency table of ``value_column`` per group, optionally weighting rows by the ``weight`` column."""
    df, by = ensure_group_keys(df, by)
    values_df = df.select(
        *by,
        *to_named_columns(
            value=f"double({quoted(value_column)})",
            times=quoted(weight) if weight else "1L",
        ),
    )
    counts_df = summarize(
        values_df,
        [*by, "value"],
        weight="nvl2(value, sum(times), 0)",
        missing="nvl2(value, 0, sum(times))",
    )
    groups = Grouped.of(materialize_sized(counts_df), by)
    table = groups.accumulate(
        "value", total="sum(value * weight)", minimum="min(value)", maximum="max(value)"
    )
    return table.derive(mean="if(minimum = maximum, minimum, try_divide(total, n))")


def quantile(probability: float) -> str:
    """Return the aggregate expression for a group's exact, linearly interpolated quantile.

    The quantile is the mean of the sorted values over a rank interval of length 1, so each value
    is weighted by its overlap with that interval.
    """

    def cumulative_overlap_expr(position: str) -> str:
        return f"greatest(0D, least(1D, {position} - (n - 1) * {number(probability)}))"

    return f"sum(value * ({cumulative_overlap_expr('below + weight')} - {cumulative_overlap_expr('below')}))"


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``measures`` into (``measure``, ``value``) rows so they can all be processed in one pass."""
    return df.select(
        *id_columns,
        stack(
            {"measure": text(name), "value": f"double({quoted(name)})"}
            for name in measures
        ),
    )


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``dimensions`` into (``dimension``, ``group_value``) rows, casting to string and dropping nulls."""
    levels = stack(
        {"dimension": text(name), "group_value": f"string({quoted(name)})"}
        for name in dimensions
    )
    return df.select(levels, *id_columns).where("group_value IS NOT NULL")
