"""Exact order statistics of a whole column, without sorting or shuffling its rows.

Each pass builds a histogram and keeps only the bins that contain a requested position. The first pass
uses logarithmic bins, which need no prior knowledge of the data and resolve low-cardinality columns
immediately. Each later pass narrows a bin by a factor of about ``_BINS_PER_LOG_UNIT``. Only bin counts
leave the executors, and their number does not depend on the row count.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillstats.functions.formulas import derive, quoted, stack
from tillstats.operators.aggregation import summarize
from tillstats.session import create_local_dataframe

_BINS_PER_LOG_UNIT = 1024
# Lower bound on the natural logarithm of any positive double.
_LOWEST_LOG = -746
_LOG_BIN = f"floor(nvl(sign(value) * (ln(abs(double(value))) - {_LOWEST_LOG}), 0) * {_BINS_PER_LOG_UNIT})"
_IS_FINITE = "abs(double(value)) < double('inf')"


class Bin(NamedTuple):
    """A histogram bin covering sorted positions ``first`` to ``last``, with values from ``low`` to ``high``."""

    first: int
    last: int
    low: float
    high: float

    def value_at(self, position: int) -> float | None:
        """Return the value at ``position`` if the bin's bounds determine it, otherwise None."""
        if position == self.first or self.low == self.high:
            return self.low
        return self.high if position == self.last else None


def _count_by_bin(
    values: DataFrame, key_expr: str, bin_expr: str
) -> dict[int, list[Bin]]:
    """Build a histogram per ``key_expr``, binned by ``bin_expr``. Positions start at 0 for each key."""
    binned_df = derive(values, key=key_expr, part=bin_expr)
    counts_df = summarize(
        binned_df, ["key", "part"], size="count(*)", low="min(value)", high="max(value)"
    )
    bins = defaultdict(list)
    for key, _, size, low, high in sorted(
        zip(*counts_df.toArrow().to_pydict().values())
    ):
        first = bins[key][-1].last + 1 if bins[key] else 0
        bins[key].append(Bin(first, first + size - 1, low, high))
    return bins


class SortedColumn:
    """The finite values of a numeric column, indexed by 0-based position in ascending order.

    ``rows`` is scanned once per pass, so it should be materialized.
    """

    def __init__(
        self, rows: DataFrame, column: str, initial_bins: list[Bin] | None = None
    ):
        dtype = "bigint" if dict(rows.dtypes)[column].endswith("int") else "double"
        self._values = rows.selectExpr(f"{dtype}({quoted(column)}) AS value").where(
            _IS_FINITE
        )
        self._bins = (
            _count_by_bin(self._values, "0", _LOG_BIN)[0]
            if initial_bins is None
            else initial_bins
        )
        self.size = self._bins[-1].last + 1 if self._bins else 0

    @classmethod
    def each(cls, rows: DataFrame) -> list["SortedColumn"]:
        """Create an instance for each column of a DataFrame of doubles, sharing a single first pass."""
        unpivoted_df = rows.select(
            stack(
                {"place": str(i), "value": quoted(name)}
                for i, name in enumerate(rows.columns)
            )
        )
        bins = _count_by_bin(unpivoted_df.where(_IS_FINITE), "place", _LOG_BIN)
        return [cls(rows, name, bins[i]) for i, name in enumerate(rows.columns)]

    def values_at(self, positions: Iterable[int]) -> dict[int, float]:
        """Return the exact value at each position."""
        pending, values, bins = set(positions), {}, self._bins
        if not all(0 <= position < self.size for position in pending):
            raise IndexError(f"Positions must lie between 0 and {self.size - 1}")
        while True:
            bin_starts = [bin_.first for bin_ in bins]
            bin_by_position = {
                position: bins[bisect_right(bin_starts, position) - 1]
                for position in pending
            }
            values |= {
                position: bin_.value_at(position)
                for position, bin_ in bin_by_position.items()
            }
            pending = {position for position in pending if values[position] is None}
            if not pending:
                return values
            bins = self._subdivide({bin_by_position[position] for position in pending})

    def quantiles(self, probabilities: Sequence[float]) -> list[float | None]:
        """Return exact, linearly interpolated quantiles; each is None if the column has no finite values."""
        if not self.size:
            return [None] * len(probabilities)
        positions = [(self.size - 1) * probability for probability in probabilities]
        values = self.values_at(
            round_func(position)
            for position in positions
            for round_func in (math.floor, math.ceil)
        )
        intervals = [
            (values[math.floor(position)], values[math.ceil(position)], position % 1)
            for position in positions
        ]
        return [float(low + (high - low) * weight) for low, high, weight in intervals]

    def classes(self, max_fraction: float) -> list[Bin]:
        """Return consecutive bins that each hold one distinct value or at most ``max_fraction`` of the values.

        Adjacent bins are merged where they fit, so there are at most about 2/``max_fraction`` bins.
        """
        bins, capacity = self._bins, self.size * max_fraction
        while oversized := {
            bin_
            for bin_ in bins
            if bin_.low < bin_.high and bin_.last - bin_.first >= capacity
        }:
            bins = sorted(
                [
                    *(bin_ for bin_ in bins if bin_ not in oversized),
                    *self._subdivide(oversized),
                ]
            )
        merged = bins[:1]
        for bin_ in bins[1:]:
            if bin_.last - merged[-1].first < capacity:
                merged[-1] = merged[-1]._replace(last=bin_.last, high=bin_.high)
            else:
                merged.append(bin_)
        return merged

    def _subdivide(self, bins: Iterable[Bin]) -> list[Bin]:
        dtype = dict(self._values.dtypes)["value"]
        if dtype == "bigint":
            rows = [
                (*bin_, ((bin_.high - bin_.low) // _BINS_PER_LOG_UNIT).bit_length())
                for bin_ in bins
            ]
            sub_bin_expr = "shiftright(value, shift)"
        else:
            rows = [(*bin_, 0) for bin_ in bins]
            sub_bin_expr = f"floor((value - low) / (high - low) * {_BINS_PER_LOG_UNIT})"
        schema = f"first bigint, last bigint, value {dtype}, high {dtype}, shift int"
        # Each bin lies within one logarithmic bin, so joining on log_bin takes one lookup per value for any number of bins.
        bins_df = derive(
            create_local_dataframe(self._values.sparkSession, rows, schema),
            log_bin=_LOG_BIN,
        )
        lookup_df = broadcast(bins_df.withColumnRenamed("value", "low"))
        matched_df = (
            derive(self._values, log_bin=_LOG_BIN)
            .join(lookup_df, "log_bin")
            .where("value BETWEEN low AND high")
        )
        sub_bins_by_start = _count_by_bin(matched_df, "first", sub_bin_expr)
        return [
            sub_bin._replace(first=start + sub_bin.first, last=start + sub_bin.last)
            for start, sub_bins in sub_bins_by_start.items()
            for sub_bin in sub_bins
        ]


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return exact, linearly interpolated quantiles of a whole column."""
    return SortedColumn(rows, column).quantiles(probabilities)


def exact_median(rows: DataFrame, column: str) -> float | None:
    """Return the exact median of a whole column, or None if it has no finite values."""
    return exact_quantiles(rows, column, [0.5])[0]
