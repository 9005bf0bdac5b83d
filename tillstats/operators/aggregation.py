"""Helpers for grouped and global aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillstats.functions.formulas import to_named_columns, quoted, text
from tillstats.settings import task_count
from tillstats.storage.scratch import Sized, materialize_sized

WEIGHT = "weight"
GLOBAL_GROUP_KEY = "_scope"

_REPARTITION_ROWS_PER_TASK = range(5_000, 250_000)


def with_global_group_key(frame: DataFrame) -> DataFrame:
    """Add the constant key ``_scope`` so that per-group code also works on the whole table."""
    return frame.withColumn(GLOBAL_GROUP_KEY, lit(0))


def ensure_group_keys(
    frame: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Return ``frame`` and its group keys, adding the global group key if ``by`` is empty."""
    return (
        (frame, list(by)) if by else (with_global_group_key(frame), [GLOBAL_GROUP_KEY])
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def summarize(frame: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Compute one row of ``aggregates`` per group. A global aggregation returns one row even for empty input."""
    if list(by) == [GLOBAL_GROUP_KEY]:
        return with_global_group_key(frame.agg(*to_named_columns(**aggregates)))
    return frame.groupBy(*by).agg(*to_named_columns(**aggregates))


def full_outer_join_all(frames: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Full outer join ``frames`` in a single shuffle. Each must have at most one row per join key."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)
    return summarize(
        unioned,
        by,
        **{name: f"max({quoted(name)})" for name in unioned.columns if name not in by},
    )


def count_combinations(
    frame: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Sized:
    """Materialize the distinct combinations of ``columns``, with their row counts as ``weight``."""
    return materialize_sized(
        summarize(
            frame, columns, weight=f"sum({quoted(weight)})" if weight else "count(*)"
        )
    )


def count_values(
    frame: DataFrame,
    formulas: Mapping[str, str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the values of each formula per group in one scan, as ``_column`` (formula name), ``_value`` and ``weight``.

    Formulas are identified by index until after the aggregation, which is far cheaper than grouping by name.
    """
    unpivot_expr = f"posexplode(array({', '.join(f'double({formula})' for formula in formulas.values())})) AS (_column, _value)"
    unpivoted = frame.select(
        *by,
        *to_named_columns(_times=quoted(weight) if weight else "1L"),
        expr(unpivot_expr),
    )
    counts = summarize(unpivoted, [*by, "_column", "_value"], weight="sum(_times)")
    return counts.withColumn(
        "_column", expr(f"elt(_column + 1, {', '.join(map(text, formulas))})")
    )


def repartition_by_row_count(
    frame: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition a medium-sized table based on ``row_count``; sizing by bytes, Spark would use only one or two tasks.

    A tiny table is not worth the shuffle, and a large one already has enough partitions.
    """
    n_partitions = min(
        task_count(frame.sparkSession), row_count // _REPARTITION_ROWS_PER_TASK.start
    )
    return (
        frame.repartition(n_partitions, *keys)
        if n_partitions > 1 and row_count // n_partitions in _REPARTITION_ROWS_PER_TASK
        else frame
    )
