"""Validation, deduplication and text normalization of sales.

Sales have no natural key. Two rows are duplicates if their raw values match in all fifteen columns,
using null-safe equality and treating NaN and infinite values as null.

A consolidated table is already clean and is passed through unchanged. Deduplicating it again would merge
distinct sales that differed only in formatting before normalization.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from tillstats.functions.formulas import (
    derive,
    evaluate_once,
    finite_or_null,
    to_named_columns,
)
from tillstats.functions.parsing import normalize_label, parse_date, parse_local_time
from tillstats.operators.aggregation import summarize
from tillstats.operators.grouped import Grouped
from tillstats.schema import (
    AMOUNT,
    BIRTH_DATE,
    CHANNEL,
    DISCOUNT,
    RECEIPT,
    ROW_NO,
    SALE_COLUMNS,
    SKU,
    SOURCE_TABLE,
    STORE,
    TIME,
    UNITS,
)
from tillstats.session import create_local_dataframe
from tillstats.storage.results import ResultFolder

log = logging.getLogger(__name__)

IS_VALID = f"({UNITS} > 0 AND {AMOUNT} > 0 AND {AMOUNT} < double('inf'))"
FINGERPRINT_COLUMNS = ("sale_hash_a", "sale_hash_b")
FINGERPRINT_DDL = ", ".join(f"{name} bigint" for name in FINGERPRINT_COLUMNS)

_NORMALIZERS = {
    TIME: parse_local_time,
    CHANNEL: normalize_label,
    BIRTH_DATE: parse_date,
}
# About 50 MB of typical sales rows, uncompressed.
_FULL_ROWS_PER_TASK = 150_000


def is_consolidated(sales: DataFrame) -> bool:
    """Return whether ``sales`` has the consolidated schema: a source column and parsed timestamps."""
    dtypes = dict(sales.dtypes)
    return SOURCE_TABLE in dtypes and dtypes.get(TIME) == "timestamp_ntz"


def filter_valid_sales(raw: DataFrame) -> DataFrame:
    """Keep rows with positive units and a positive, finite amount."""
    return raw.where(IS_VALID)


def with_fingerprint(raw: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, and add a 128-bit row hash as ``FINGERPRINT_COLUMNS``.

    The fingerprint replaces the columns that a job does not use, which keeps names and product
    descriptions out of shuffles and streaming state. The probability of any collision among a
    trillion sales is about 1e-15. xxhash64 skips nulls, so a null bitmask is included in the hash.
    """
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(SALE_COLUMNS)
    )
    hashes = {
        name: f"xxhash64({salt}, {null_mask}, {', '.join(SALE_COLUMNS)})"
        for salt, name in enumerate(FINGERPRINT_COLUMNS)
    }
    return derive(
        raw.withColumns(
            {name: expr(finite_or_null(name)) for name in (DISCOUNT, AMOUNT)}
        ),
        **hashes,
    )


def deduplicate_sales(
    raw: DataFrame, columns: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return one row per distinct sale with ``columns`` and ``aggregates`` computed over its duplicates.

    Non-sale columns, such as a file ID, become part of the deduplication key.
    Partial aggregation merges duplicates before the shuffle, so even a heavily duplicated sale causes little skew.
    """
    fingerprint_keys = () if set(columns) >= set(SALE_COLUMNS) else FINGERPRINT_COLUMNS
    return summarize(
        with_fingerprint(raw),
        list(dict.fromkeys([*fingerprint_keys, *columns])),
        **aggregates,
    )


def _deduplicate_full_rows(
    raw: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Deduplicate on ``columns``, which must cover all sale columns, adding the minimum ``key`` and a ``copies`` count.

    Map-side aggregation of full rows would hold a task's entire uncompressed input in memory. Rows are therefore
    first repartitioned by receipt, which colocates duplicates, with the partition count scaled to the row count. A
    receipt too large for one task is repartitioned by ``key`` and partially aggregated before the final shuffle.
    """
    columns, parallelism = (
        list(dict.fromkeys(columns)),
        raw.sparkSession.sparkContext.defaultParallelism,
    )
    num_partitions = max(parallelism, raw.count() // _FULL_ROWS_PER_TASK)

    def deduplicate(df: DataFrame, partition_key: str) -> DataFrame:
        return summarize(
            df.repartition(num_partitions, partition_key),
            columns,
            **{key: f"min({key})"},
            copies="count(*)",
        )

    receipts = Grouped.of(with_fingerprint(raw).select(key, *columns), [RECEIPT])
    return receipts.combine(
        lambda df: deduplicate(df, RECEIPT), lambda df: deduplicate(df, key)
    )


def normalize_sales(sales: DataFrame) -> DataFrame:
    """Parse ``fecha`` as local time and ``fecha_nacimiento`` as a date, and normalize ``canal``, where present."""
    for name in sorted(_NORMALIZERS.keys() & sales.columns):
        normalized = _NORMALIZERS[name](col(name))
        # Channel filters are cheap and selective, so allow them to be pushed down to the scan.
        sales = sales.withColumn(
            name, normalized if name == CHANNEL else evaluate_once(normalized)
        )
    return sales


def clean_sales(
    raw: DataFrame, columns: Sequence[str] = SALE_COLUMNS, key: str = ROW_NO
) -> DataFrame:
    """Return one normalized row per distinct valid sale, with ``columns`` and the minimum ``key`` of its duplicates."""
    if is_consolidated(raw):
        return raw.select(key, *columns)
    if set(columns) >= set(SALE_COLUMNS):
        deduplicated = _deduplicate_full_rows(filter_valid_sales(raw), columns, key)
    else:
        deduplicated = deduplicate_sales(
            filter_valid_sales(raw), columns, **{key: f"min({key})"}
        )
    return normalize_sales(deduplicated.select(key, *columns))


def find_duplicate_sales(raw: DataFrame) -> DataFrame:
    """Return one row per duplicated sale, valid or not, with its first and last row numbers and duplicate count."""
    report_columns = (RECEIPT, STORE, SKU, AMOUNT)
    aggregates = {
        "first_row_no": f"min({ROW_NO})",
        "last_row_no": f"max({ROW_NO})",
        "extra_copies": "count(*) - 1",
    }
    return (
        deduplicate_sales(raw, report_columns, **aggregates)
        .where("extra_copies > 0")
        .select(*aggregates, *report_columns)
    )


def clean_and_count(
    raw: DataFrame, write_sales: Callable[[DataFrame], DataFrame], results: ResultFolder
) -> DataFrame:
    """Save cleaned sales via ``write_sales``. Log and write ``counts`` of read, duplicate, invalid and kept rows."""
    if is_clean := is_consolidated(raw):
        sales = derive(raw, copies="1L")
    else:
        sales = _deduplicate_full_rows(raw, SALE_COLUMNS, ROW_NO)
    count_exprs = {
        "rows_read": "nvl(sum(copies), 0)",
        "duplicate_rows": "nvl(sum(copies - 1), 0)",
        "invalid_rows": f"count(*) - count_if({IS_VALID})",
        "kept_rows": f"count_if({IS_VALID})",
    }
    observation = Observation()
    valid_df = filter_valid_sales(
        sales.observe(observation, *to_named_columns(**count_exprs))
    ).select(ROW_NO, *SALE_COLUMNS)
    written_df = write_sales(valid_df if is_clean else normalize_sales(valid_df))
    log.info("Cleaning: %s", observation.get)
    schema = ", ".join(f"{name} bigint" for name in count_exprs)
    results.write(
        "counts",
        create_local_dataframe(
            raw.sparkSession, [[observation.get[name] for name in count_exprs]], schema
        ),
    )
    return written_df
