"""Null-safe, skew-tolerant joins on group keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    isnull,
    least,
    lit,
    nvl,
    pmod,
    struct,
    xxhash64,
)

from tillstats.functions.formulas import quoted
from tillstats.settings import get_rows_per_task, task_count
from tillstats.storage.scratch import Sized

# Only the most frequent keys get skew handling, and only their hashes are broadcast, which bounds the broadcast size.
# Any other key holds at most 1/MAX_HOT_KEYS of the rows and is handled by a regular shuffle.
MAX_HOT_KEYS = 100_000
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 8
# Each task of a shuffle join sorts all its rows. This many full sales records take about 100 MB uncompressed.
_JOINED_ROWS_PER_TASK = 250_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def key_hash(keys: Sequence[str | Column], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``keys`` that, unlike Spark's built-in hash, also encodes which keys are null."""
    return xxhash64(lit(seed), *map(isnull, keys), *keys)


def broadcast_join_on_key_hash(
    rows: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join numeric statistics for a bounded number of keys, broadcasting a 128-bit hash in place of each key."""
    hashes = {f"_key_{seed}": key_hash(keys, seed) for seed in (0, 1)}
    broadcast_df = broadcast(stats_df.withColumns(hashes).drop(*keys))
    return rows.withColumns(hashes).join(broadcast_df, list(hashes)).drop(*hashes)


def _repartitioned_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Left join like :func:`null_safe_join`, using ``num_partitions`` instead of the session's shuffle partitions."""
    right_aliases = {key: f"_right_{key}" for key in keys}

    def cast_keys(names: Sequence[str]) -> list[Column]:
        return [
            col(quoted(name)).cast(right.schema[key].dataType)
            for name, key in zip(names, keys)
        ]

    left_keys = cast_keys(keys)
    right_keys = cast_keys([*right_aliases.values()])
    # Compare the keys with BETWEEN. Spark would treat an equality as an extra join key and shuffle the rows again.
    condition = (key_hash(left_keys) == key_hash(right_keys)) & struct(
        *left_keys
    ).between(struct(*right_keys), struct(*right_keys))
    partitioned_right = right.withColumnsRenamed(right_aliases).repartition(
        num_partitions, key_hash(right_keys)
    )
    return (
        left.repartition(num_partitions, key_hash(left_keys))
        .join(partitioned_right, condition, "left")
        .drop(*right_aliases.values())
    )


def join_lookup(
    rows: DataFrame | Sized,
    lookup: Sized,
    keys: Sequence[str],
    load: str,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must have one row per key.

    The lookup's ``load`` column holds the row count for each key and is dropped from the result. A
    lookup whose measured size is under the session's broadcast threshold is broadcast. A larger one
    uses a shuffle join in which each hot key is salted across as many tasks as its row count requires.
    The salt is a hash of ``salt_columns`` (all columns by default), so partitioning is deterministic across
    task retries; rows must differ in those columns to be distributed evenly. If ``rows`` is also ``Sized``,
    a key is hot as soon as it exceeds the average number of rows per task.

    If the session has too few shuffle partitions for the data, the join uses more, so memory per task
    does not grow with the table. If the size of ``rows`` is unknown, it is taken from the sum of ``load``.
    """
    spark = lookup.frame.sparkSession
    skew_threshold = get_rows_per_task(spark)
    row_count = None
    if isinstance(rows, Sized):
        rows, row_count, skew_threshold = (
            rows.frame,
            rows.rows,
            min(skew_threshold, rows.rows // task_count(spark) + 1),
        )
    if lookup.fits_broadcast:
        return null_safe_join(rows, broadcast(lookup.frame.drop(load)), keys, "left")

    if row_count is None:
        row_count = lookup.frame.agg(F.sum(load)).first()[0] or 0
    num_partitions = max(
        task_count(spark), math.ceil((row_count + lookup.rows) / _JOINED_ROWS_PER_TASK)
    )
    skewed_lookup_df = (
        lookup.frame.where(col(load) > skew_threshold)
        .orderBy(desc(load), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = _SALTS_PER_TASK * least(
        ceil(col(load) / skew_threshold), lit(num_partitions)
    )
    hashed_key = key_hash(
        [col(quoted(key)).cast(lookup.frame.schema[key].dataType) for key in keys]
    )
    hot_keys_df = broadcast(
        skewed_lookup_df.groupBy(hashed_key.alias("_hot")).agg(
            F.max(num_salts).alias("_salts")
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_hot", hashed_key).join(hot_keys_df, "_hot", "left")
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    row_salt = nvl(pmod(xxhash64(*(salt_columns or rows.columns)), "_salts"), lit(0))
    replicated_lookup_df = add_salt(
        lookup.frame.drop(load), expr("explode(sequence(0L, nvl(_salts, 1) - 1))")
    )
    if num_partitions > task_count(spark):
        return _repartitioned_left_join(
            add_salt(rows, row_salt),
            replicated_lookup_df,
            [*keys, "_salt"],
            num_partitions,
        ).drop("_salt")
    return null_safe_join(
        add_salt(rows, row_salt), replicated_lookup_df, [*keys, "_salt"], "left"
    ).drop("_salt")
