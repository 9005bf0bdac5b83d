"""Consolidate the sales history, exports, current store uploads and till feed into one table.

A sale may be duplicated both within and across sources; only its first occurrence is kept.
First occurrences are identified and numbered using only fingerprints and source positions, so full rows are shuffled
at most once, to join their row numbers. The join key is a block of 64 consecutive positions: one lookup row numbers
a whole block, and adjacent sales, which have similar values, stay colocated and compress well.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstats.functions.formulas import derive, to_named_columns, text
from tillstats.operators.aggregation import (
    GLOBAL_GROUP_KEY,
    with_global_group_key,
    summarize,
    union_all,
)
from tillstats.operators.grouped import Grouped
from tillstats.plans.cleaning import (
    IS_VALID,
    deduplicate_sales,
    with_fingerprint,
    normalize_sales,
    filter_valid_sales,
)
from tillstats.plans.loading import find_incomplete_files, warn_of_missing_columns
from tillstats.plans.store_days import get_current_uploads
from tillstats.schema import MESSAGE_ID, ROW_NO, SALE_COLUMNS, SOURCE_ID, SOURCE_TABLE
from tillstats.session import run_concurrently, create_local_dataframe
from tillstats.sources.delimited import REJECTION_COLUMNS, Exports
from tillstats.sources.tables import EXPORT_LINES, FEED, SALES, UPLOADS
from tillstats.sources.uploads import parse_uploads, get_quarantined_lines
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import (
    Sized,
    materialize,
    materialize_sized,
    scratch_scope,
)

log = logging.getLogger(__name__)

# The analysis reads a path with this extension as a table, and any other path as delimited files.
CONSOLIDATED_SALES = "sales.parquet"
# In order of precedence.
SOURCES = (SALES.name, EXPORT_LINES.name, UPLOADS.name, FEED.name)

_POSITION_COLUMNS = ["source_no", SOURCE_ID, "line_no"]
# A row's position is its line number in file sources, and its ID in the other sources.
_IS_FILE_SOURCE = (
    f"source_no IN ({SOURCES.index(EXPORT_LINES.name)}, {SOURCES.index(UPLOADS.name)})"
)
_POSITION = f"if({_IS_FILE_SOURCE}, line_no, {SOURCE_ID})"
_BLOCK_KEY_EXPRS = {
    "block_source": "source_no",
    "block_file": f"if({_IS_FILE_SOURCE}, {SOURCE_ID}, 0L)",
    "block_no": f"shiftright({_POSITION}, 6)",
}
_BIT_INDEX = f"int({_POSITION} & 63)"
_REPORT_SCHEMA = f"{SOURCE_TABLE} string, rows_read bigint, invalid_rows bigint, duplicate_rows bigint, kept_rows bigint"


def _select_with_source_position(
    source: str, rows: DataFrame, key: str, line_no: str = "0L"
) -> DataFrame:
    """Select the position columns that order ``rows`` across all sources, followed by the sale columns."""
    position_exprs = dict(
        zip(_POSITION_COLUMNS, (str(SOURCES.index(source)), key, line_no))
    )
    return rows.select(*to_named_columns(**position_exprs), *SALE_COLUMNS)


def _build_quarantine(rejections: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        lines.select(
            *to_named_columns(**{SOURCE_TABLE: text(source)}),
            "file_id",
            *REJECTION_COLUMNS,
        )
        for source, lines in rejections.items()
    )


def _report_source_counts(occurrences: DataFrame, blocks: DataFrame) -> DataFrame:
    """Log and return the counts of parsed, invalid, duplicate and kept rows for each source."""
    input_counts_df = summarize(
        occurrences, ["source_no"], counts=f"array(count(*), count_if({IS_VALID}))"
    )
    input_counts = dict(input_counts_df.collect())
    output_counts = dict(summarize(blocks, ["block_source"], n="sum(weight)").collect())
    rows = []
    for source_no, source in enumerate(SOURCES):
        (n_read, n_valid), n_output = input_counts.get(
            source_no, (0, 0)
        ), output_counts.get(source_no, 0)
        rows.append((source, n_read, n_read - n_valid, n_valid - n_output, n_output))
        log.info("%s: %d row(s) read, %d invalid, %d repeated, %d kept", *rows[-1])
    return create_local_dataframe(occurrences.sparkSession, rows, _REPORT_SCHEMA)


def _build_first_occurrence_bitmaps(occurrences: DataFrame) -> DataFrame:
    """Return, per block, a bitmap of the first occurrences of valid sales (``firsts``) and their count (``weight``)."""
    first_occurrences = deduplicate_sales(
        filter_valid_sales(occurrences),
        [],
        first=f"min(struct({', '.join(_POSITION_COLUMNS)}))",
    )
    bit_indices = first_occurrences.select("first.*").select(
        *to_named_columns(**_BLOCK_KEY_EXPRS, slot=_BIT_INDEX)
    )
    return summarize(
        bit_indices,
        list(_BLOCK_KEY_EXPRS),
        firsts="bit_or(shiftleft(1L, slot))",
        weight="count(*)",
    )


def _select_and_number_sales(occurrences: DataFrame, blocks: Sized) -> DataFrame:
    """Return the cleaned sales at the positions set in the ``blocks`` bitmaps, with sequential row numbers."""
    cumulative_counts = (
        Grouped.of(
            blocks.derived(with_global_group_key(blocks.frame)), [GLOBAL_GROUP_KEY]
        )
        .accumulate(*_BLOCK_KEY_EXPRS)
        .frame
    )
    # Compressed file size underestimates a table of ascending numbers, so choose the join strategy by measured size.
    block_offsets = cumulative_counts.select(*_BLOCK_KEY_EXPRS, "firsts", "below").hint(
        "broadcast" if blocks.fits_broadcast else "merge"
    )
    joined = derive(
        with_fingerprint(filter_valid_sales(occurrences)), **_BLOCK_KEY_EXPRS
    ).join(block_offsets, list(_BLOCK_KEY_EXPRS))
    row_no_expr = f"below + bit_count(shiftleft(firsts, 63 - {_BIT_INDEX}))"
    deduplicated = derive(
        joined.where(f"bit_get(firsts, {_BIT_INDEX}) = 1"), **{ROW_NO: row_no_expr}
    )
    with_source = derive(
        deduplicated,
        **{SOURCE_TABLE: f"elt(source_no + 1, {', '.join(map(text, SOURCES))})"},
    )
    return normalize_sales(
        with_source.select(ROW_NO, SOURCE_TABLE, SOURCE_ID, *SALE_COLUMNS)
    )


def run_consolidation(
    history: DataFrame,
    exports: Exports,
    uploads: DataFrame,
    messages: DataFrame,
    results: ResultFolder,
) -> None:
    """Write the cleaned sales from all sources, plus ``quarantine``, ``incomplete_files`` and the ``sources`` counts.

    ``row_no`` numbers the sales from 1 in order of first occurrence. ``source_table`` and ``source_id`` record the
    lineage of that occurrence: the history row, file or message. Empty sources contribute no sales.
    """
    with scratch_scope(results.spark):
        parsed_exports, parsed_uploads, _ = run_concurrently(
            results.spark,
            lambda: materialize(exports.parse(), results.spark),
            lambda: materialize(parse_uploads(get_current_uploads(uploads))),
            lambda: warn_of_missing_columns(
                results.write(
                    "incomplete_files", find_incomplete_files(exports.layouts.frame)
                )
            ),
        )
        rejections = {
            EXPORT_LINES.name: parsed_exports.where("reason IS NOT NULL"),
            UPLOADS.name: get_quarantined_lines(uploads, parsed_uploads),
        }
        batch_dfs = [
            _select_with_source_position(SALES.name, history, ROW_NO),
            _select_with_source_position(
                EXPORT_LINES.name,
                parsed_exports.where("reason IS NULL"),
                "file_id",
                "line_no",
            ),
            _select_with_source_position(
                UPLOADS.name,
                parsed_uploads.where("reason IS NULL"),
                "file_id",
                "line_no",
            ),
        ]
        feed_df = _select_with_source_position(FEED.name, messages, MESSAGE_ID)
        occurrences = union_all([*batch_dfs, feed_df])
        blocks = materialize_sized(_build_first_occurrence_bitmaps(occurrences))
        # Only replayed messages can share a position.
        unique_by_position = union_all(
            [*batch_dfs, feed_df.dropDuplicates([SOURCE_ID])]
        )
        results.write_all(
            **{
                CONSOLIDATED_SALES: _select_and_number_sales(unique_by_position, blocks)
            },
            quarantine=_build_quarantine(rejections),
            sources=lambda: _report_source_counts(occurrences, blocks.frame),
        )
