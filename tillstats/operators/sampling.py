"""Deterministic samples, splits and slices that do not depend on partitioning or row order.

Rows are selected by hashing the seed and their unique integer key rather than by a stateful random
generator, so a retried task selects the same rows. For a given seed, hashes of distinct keys never
collide. The input is scanned more than once and should be materialized.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstats.functions.formulas import derive, to_named_columns, number, quoted
from tillstats.operators.aggregation import summarize
from tillstats.operators.joins import join_lookup
from tillstats.operators.selection import SortedColumn
from tillstats.settings import DEFAULT_SEED, validate_seed
from tillstats.storage.scratch import materialize_sized

TRAIN_FRACTION = Fraction(7, 10)
# Oversampling margin: standard deviations by which the expected candidate count exceeds the sample size.
CANDIDATE_MARGIN = 8.0


def _ticket(key: str, seed: int) -> str:
    return f"xxhash64({validate_seed(seed)}L, bigint({quoted(key)}))"


def sample_rows(
    rows: DataFrame,
    key: str,
    size: int,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    total: int | None = None,
) -> DataFrame:
    """Sample exactly min(``size``, ``group_rows``) rows per group, uniformly and without replacement.

    The rows with the lowest hashes are selected. A hash threshold filters candidates before the shuffle,
    so only about ``size`` rows per group are shuffled, regardless of group size. The result is then counted,
    and in the unlikely case that a group has too few rows, sampling is retried with a higher threshold.
    For ungrouped input, pass a known row count as ``total`` to skip counting the input.
    """
    hashed_df = derive(rows, _ticket=_ticket(key, seed))
    if by:
        group_counts = materialize_sized(
            summarize(rows, by, group_rows="count(*)", _load="count(*)")
        )
        target_count = group_counts.frame.selectExpr(
            f"nvl(sum(least(group_rows, {size})), 0)"
        ).first()[0]
        hashed_df = join_lookup(hashed_df, group_counts, by, "_load")
    else:
        total = rows.count() if total is None else total
        target_count = min(size, total)
        hashed_df = derive(hashed_df, group_rows=f"{total}L")

    def select_lowest_hashes(candidates_df: DataFrame) -> DataFrame:
        if not by:
            return candidates_df.orderBy("_ticket").limit(size)
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy("_ticket"))
        return (
            candidates_df.withColumn("_place", row_number)
            .where(f"_place <= {size}")
            .drop("_place")
        )

    expected_candidates = max(size + CANDIDATE_MARGIN * (math.sqrt(size) + 4), 1)
    while True:
        is_candidate = f"(_ticket / pow(2, 64) + 0.5D) * group_rows <= {number(expected_candidates)}"
        sample = materialize_sized(
            select_lowest_hashes(hashed_df.where(is_candidate)).drop("_ticket")
        )
        if sample.rows >= target_count:
            return sample.frame
        expected_candidates *= 2


def split_train_test(
    rows: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    share: Fraction = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``subset``: 'train' for exactly floor(``share`` * n) randomly selected rows and 'test' for the rest."""
    hash_expr = _ticket(key, seed)
    sorted_hashes = SortedColumn(
        rows.select(*to_named_columns(ticket=hash_expr)), "ticket"
    )
    last_train_idx = math.floor(share * sorted_hashes.size) - 1
    is_train = (
        f"{hash_expr} <= {sorted_hashes.values_at([last_train_idx])[last_train_idx]}L"
        if last_train_idx >= 0
        else "false"
    )
    return derive(rows, subset=f"if({is_train}, 'train', 'test')")


def split_into_slices(
    rows: DataFrame, key: str, slices: int
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Add a 0-based ``slice_no`` that splits rows into contiguous ``key`` ranges whose row counts differ by at most one.

    Also return the first and last key of each non-empty slice. Larger slices come first. Only the boundary
    keys are looked up; the rows are not sorted.
    """
    sorted_keys = SortedColumn(rows, key)
    base_size, remainder = divmod(sorted_keys.size, slices)
    boundaries = sorted({i * base_size + min(i, remainder) for i in range(slices + 1)})
    boundary_keys = sorted_keys.values_at(
        position for start, end in pairwise(boundaries) for position in (start, end - 1)
    )
    key_ranges = [
        (boundary_keys[start], boundary_keys[end - 1])
        for start, end in pairwise(boundaries)
    ]
    when_clauses = " ".join(
        f"WHEN {quoted(key)} <= {last_key}L THEN {slice_no}"
        for slice_no, (_, last_key) in enumerate(key_ranges)
    )
    return (
        derive(rows, slice_no=f"CASE {when_clauses} END" if key_ranges else "0"),
        key_ranges,
    )
