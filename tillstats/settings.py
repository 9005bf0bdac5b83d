"""Constants shared by all analyses, and session settings for task sizing and broadcast joins."""

import re

from pyspark.sql import SparkSession

ALPHA = 0.05
DEFAULT_SEED = 42

ROWS_PER_TASK_SETTING = "spark.tillstats.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000


def validate_seed(seed: int) -> int:
    """Return ``seed`` if it is an integer of at most 62 bits (safe for Spark); otherwise raise ``ValueError``."""
    if isinstance(seed, bool) or not isinstance(seed, int) or abs(seed) >= 2**62:
        raise ValueError(
            f"The seed must be an integer of at most 62 bits, not {seed!r}"
        )
    return seed


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task processes from one group; larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative when disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with small input, which AQE would otherwise coalesce."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(initial or spark.conf.get("spark.sql.shuffle.partitions")),
    )
