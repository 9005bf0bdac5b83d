"""Skew-tolerant window operations for tables where one group holds a large share of the rows.

A window function sends each group to a single task, so :class:`Grouped` checks group sizes first.
Groups that fit in a task use regular windows, at the cost of one shuffle. Larger groups stay
distributed: they use partial aggregation for totals and range partitioning for ordering.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull, spark_partition_id

from tillstats.functions.formulas import derive, to_named_columns, quoted
from tillstats.operators.aggregation import (
    GLOBAL_GROUP_KEY,
    WEIGHT,
    with_global_group_key,
    count_values,
    repartition_by_row_count,
    summarize,
    count_combinations,
    union_all,
)
from tillstats.operators.joins import (
    MAX_HOT_KEYS,
    join_lookup,
    broadcast_join_on_key_hash,
    key_hash,
)
from tillstats.session import (
    run_concurrently,
    materialize_small,
    create_local_dataframe,
)
from tillstats.settings import get_rows_per_task, task_count
from tillstats.storage.scratch import Sized, materialize, materialize_sized

MAX_RANGES = 50_000

_CUMULATIVE_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PEER_ROWS_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Grouped:
    """A grouped table split by group size into a ``small`` side and a ``large`` side.

    A side is None when it is known to be empty. There are at most ``MAX_HOT_KEYS`` large groups,
    so their per-group aggregates can be broadcast.
    """

    by: list[str]
    small: DataFrame | None
    large: DataFrame | None = None
    large_rows: int = 0

    @classmethod
    def of(cls, table: DataFrame | Sized, by: Sequence[str]) -> "Grouped":
        """Split ``table`` by group size. It is scanned more than once, so it should be materialized.

        A table of unknown size with only the global group is assumed to be large.
        """
        by = list(by)
        if by == [GLOBAL_GROUP_KEY] and not isinstance(table, Sized):
            return cls(by, None, table)
        df, row_count = (
            (table.frame, table.rows) if isinstance(table, Sized) else (table, math.inf)
        )
        spark = df.sparkSession
        rows_per_task = get_rows_per_task(spark)
        if by == [GLOBAL_GROUP_KEY]:
            return (
                cls(by, df)
                if row_count <= rows_per_task
                else cls(by, None, df, row_count)
            )
        if row_count <= rows_per_task:
            return cls(by, repartition_by_row_count(df, by, row_count))

        # All small groups are counted together under a null key.
        sizes_df = df.groupBy(key_hash(by).alias("_key")).count()
        sizes_df = sizes_df.groupBy(
            F.expr(f"if(count > {rows_per_task}, _key, NULL) AS _hot")
        ).agg(F.sum("count").alias("_rows"))
        key_counts = dict(
            sizes_df.orderBy(isnotnull("_hot"), desc("_rows"), "_hot").take(
                MAX_HOT_KEYS + 1
            )
        )
        small_row_count = key_counts.pop(None, 0)
        if not key_counts:
            return cls(by, repartition_by_row_count(df, by, small_row_count))
        hot_keys_df = broadcast(
            create_local_dataframe(spark, zip(key_counts), "_hot bigint")
        )
        small_df, large_df = (
            df.join(hot_keys_df, key_hash(by) == col("_hot"), how)
            for how in ("left_anti", "left_semi")
        )
        return cls(
            by,
            repartition_by_row_count(small_df, by, small_row_count),
            large_df,
            sum(key_counts.values()),
        )

    @property
    def frame(self) -> DataFrame:
        """The union of both sides."""
        return self.combine(lambda side: side.drop("range_no"))

    @property
    def ranges(self) -> int:
        """The number of range partitions for the large side; the session's partition count if its size is unknown."""
        spark = self.large.sparkSession
        return min(
            math.ceil(self.large_rows / get_rows_per_task(spark)) or task_count(spark),
            MAX_RANGES,
        )

    def map(self, step: Transform, large_step: Transform | None = None) -> "Grouped":
        """Apply ``step`` to both sides, using ``large_step`` for the large side instead if it is given."""
        return replace(
            self,
            small=None if self.small is None else step(self.small),
            large=None if self.large is None else (large_step or step)(self.large),
        )

    def combine(
        self, step: Transform, large_step: Transform | None = None
    ) -> DataFrame:
        """Apply :meth:`map` and return the union of both sides."""
        transformed = self.map(step, large_step)
        return union_all(
            side for side in (transformed.small, transformed.large) if side is not None
        )

    def where(self, condition: str) -> "Grouped":
        """Filter rows by ``condition``."""
        return self.map(lambda side: side.where(condition))

    def derive(self, **exprs: str) -> "Grouped":
        """Add one column per SQL expression."""
        return self.map(lambda side: derive(side, **exprs))

    def agg(self, *within: str, **aggregates: str) -> DataFrame:
        """Aggregate by the group keys and ``within``. The small side reuses its existing partitioning."""
        return self.combine(
            lambda side: side.groupBy(*self.by, *within).agg(
                *to_named_columns(**aggregates)
            )
        )

    def annotate(self, **aggregates: str) -> "Grouped":
        """Add group-level aggregates to every row. Each must be a single SQL aggregate call."""

        def annotate_by_window(side: DataFrame) -> DataFrame:
            return derive(
                side,
                **{name: f"{expr} {self._over()}" for name, expr in aggregates.items()},
            )

        def annotate_by_broadcast(side: DataFrame) -> DataFrame:
            return broadcast_join_on_key_hash(
                side,
                side.groupBy(self.by).agg(*to_named_columns(**aggregates)),
                self.by,
            )

        return self.map(annotate_by_window, annotate_by_broadcast)

    def accumulate(self, *order: str, **aggregates: str) -> "Grouped":
        """Add ``below``, the cumulative weight of the group's preceding rows, and ``n``, its total weight.

        The ``order`` columns sort ascending and must uniquely identify rows within a group. ``aggregates``
        are extra group-level sum, min or max calls computed in the same pass. Rows of large groups also
        get ``range_no``, the ID of their range partition: consecutive rows that fit in one task.
        """
        aggregates = {"n": "sum(weight)", **aggregates}
        return self.map(
            lambda side: derive(side, **self._running(order, aggregates)),
            lambda side: self._accumulate_in_ranges(side, order, aggregates),
        )

    def rank(self, *columns: str) -> "Grouped":
        """Rank rows within each group, weighted by ``weight``, on each of the non-null double ``columns``.

        Adds ``<column>_rank``, the average rank minus the group's mean rank; ``<column>_mean``, the
        group's mean; and ``n``, its total weight. Centring the ranks avoids catastrophic cancellation in
        the sums used by rank statistics. Duplicate rows may be merged, with their weights summed.
        """
        return self.map(
            lambda side: reduce(self._rank_by_window, columns, side),
            lambda side: self._rank_by_lookup(side, columns),
        )

    def _over(
        self, order: Sequence[str] = (), frame: str = "", within: Sequence[str] = ()
    ) -> str:
        partition_clause = "PARTITION BY " + ", ".join(map(quoted, [*self.by, *within]))
        order_clause = "ORDER BY " + ", ".join(map(quoted, order)) if order else ""
        return f"OVER ({partition_clause} {order_clause} {frame})"

    def _running(
        self, order: Sequence[str], aggregates: Mapping[str, str]
    ) -> dict[str, str]:
        preceding_weight = (
            f"sum(weight) {self._over(order, _CUMULATIVE_ROWS_FRAME)} - weight"
        )
        return {"below": preceding_weight} | {
            name: f"{expr} {self._over(order, _FULL_PARTITION_FRAME)}"
            for name, expr in aggregates.items()
        }

    def _accumulate_in_ranges(
        self, side: DataFrame, order: Sequence[str], aggregates: Mapping[str, str]
    ) -> DataFrame:
        partitioned_df = side.repartitionByRange(
            self.ranges, *self.by, *order
        ).withColumn("range_no", spark_partition_id())
        partition_window = self._over(
            order, _CUMULATIVE_ROWS_FRAME, within=["range_no"]
        )
        # Range boundaries are sampled and can change on recomputation, so materialize the partitions before using them.
        cumulative_df = materialize(
            derive(partitioned_df, _within=f"sum(weight) {partition_window} - weight")
        )

        # Ranges are contiguous, so this aggregate has at most one row per large group plus one per range.
        keys = [*self.by, "range_no"]
        range_totals_df = summarize(
            cumulative_df, keys, weight="sum(weight)", **aggregates
        )
        merge_exprs = {
            name: f"{expr.split('(')[0]}({name})" for name, expr in aggregates.items()
        }
        offsets_df = materialize_small(
            range_totals_df.select(
                *keys, *to_named_columns(**self._running(["range_no"], merge_exprs))
            )
        )
        return (
            broadcast_join_on_key_hash(cumulative_df, offsets_df, keys)
            .withColumn("below", F.expr("below + _within"))
            .drop("_within")
        )

    def _rank_by_window(self, side: DataFrame, column: str) -> DataFrame:
        cumulative_window, peer_window, group_window = (
            self._over([column], frame)
            for frame in (
                _CUMULATIVE_RANGE_FRAME,
                _PEER_ROWS_FRAME,
                _FULL_PARTITION_FRAME,
            )
        )
        exprs = {
            f"{column}_rank": f"sum(weight) {cumulative_window} - (sum(weight) {peer_window} + sum(weight) {group_window}) / 2",
            f"{column}_mean": f"try_divide(sum({column} * weight) {group_window}, sum(weight) {group_window})",
        }
        return derive(side.drop("n"), n=f"sum(weight) {group_window}", **exprs)

    def _rank_lookup(self, values: Sized, column: str) -> Sized:
        cumulative_df = (
            Grouped.of(values, self.by)
            .accumulate(column, total=f"sum({column} * weight)")
            .frame
        )
        exprs = {
            f"{column}_rank": "below + (weight - n) / 2",
            f"{column}_mean": "try_divide(total, n)",
        }
        return values.derived(
            cumulative_df.select(
                *self.by, column, "n", *to_named_columns(_load=WEIGHT, **exprs)
            )
        )

    def _value_tallies(self, side: DataFrame, columns: Sequence[str]) -> list[Sized]:
        """Compute weighted value counts for each column in a single scan."""
        if len(columns) == 1:
            return [count_combinations(side, [*self.by, *columns], WEIGHT)]
        value_counts = materialize_sized(
            count_values(side, {name: name for name in columns}, self.by, WEIGHT)
        )
        row_counts = dict(value_counts.frame.groupBy("_column").count().collect())

        def select_column_counts(name: str) -> DataFrame:
            return (
                value_counts.frame.where(col("_column") == name)
                .drop("_column")
                .withColumnRenamed("_value", name)
            )

        return [
            replace(
                value_counts,
                frame=select_column_counts(name),
                rows=row_counts.get(name, 0),
            )
            for name in columns
        ]

    def _rank_by_lookup(self, side: DataFrame, columns: Sequence[str]) -> DataFrame:
        lookup_args = zip(self._value_tallies(side, columns), columns)
        lookups = run_concurrently(
            side.sparkSession,
            *(partial(self._rank_lookup, *args) for args in lookup_args),
        )
        if not all(lookup.fits_broadcast for lookup in lookups):
            # Duplicate rows get the same salt and would still skew the join, so aggregate them first.
            side = summarize(
                side,
                [name for name in side.columns if name != WEIGHT],
                weight="sum(weight)",
            )
        for column, lookup in zip(columns, lookups):
            side = join_lookup(side.drop("n"), lookup, [*self.by, column], "_load")
        return side


def with_row_number(table: Sized, order: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based global row number column ``name``, sorted by ``order``. Scales to tables of any size."""
    weighted = table.derived(with_global_group_key(derive(table.frame, weight="1L")))
    cumulative_df = Grouped.of(weighted, [GLOBAL_GROUP_KEY]).accumulate(*order).frame
    return cumulative_df.select(
        *table.frame.columns, *to_named_columns(**{name: "below + 1"})
    )
