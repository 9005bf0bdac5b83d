"""Read semicolon-delimited sales files whose headers differ from file to file.

Spark's CSV source applies one column order to all files and cannot distinguish lines with too few fields,
which are kept, from lines with too many, which are rejected. Lines are therefore read as text and parsed
with column expressions against the header of their own file.

A parsed line has the fifteen typed sale columns, ``n_fields``, ``header_fields``, and a ``reason``
('too_many_fields' or 'bad_number') if it is rejected. Only rejected lines keep their ``line_text``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    decode,
    expr,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from tillstats.errors import InsufficientDataError
from tillstats.functions.formulas import derive, evaluate_once, to_named_columns, text
from tillstats.functions.parsing import parse_number, strip_whitespace
from tillstats.operators.aggregation import (
    GLOBAL_GROUP_KEY,
    with_global_group_key,
    full_outer_join_all,
    repartition_by_row_count,
    summarize,
)
from tillstats.operators.grouped import Grouped
from tillstats.operators.joins import join_lookup
from tillstats.schema import SALE_COLUMNS, SALE_FIELDS
from tillstats.session import derive_session
from tillstats.storage.scratch import Sized, materialize_sized

ENCODING = "ISO-8859-1"
REQUIRED_HEADERS = tuple(header for _, _, header in SALE_FIELDS)
REJECTION_COLUMNS = ("line_no", "reason", "n_fields", "header_fields", "line_text")
REJECTION_DDL = (
    "line_no bigint, reason string, n_fields int, header_fields int, line_text string"
)

# Possessive quantifiers keep matching linear and avoid a stack overflow on very long fields.
_FIELD_AND_SEPARATOR = r'("(?:[^"]++|"")*+"|[^;]*+);'
_REQUIRED_HEADERS_SQL = f"array({', '.join(map(text, REQUIRED_HEADERS))})"


def decode_line(raw_line: Column) -> Column:
    """Decode a Latin-1 line that was split on LF, stripping the CR left by a CRLF ending."""
    line = decode(raw_line.cast("binary"), ENCODING)
    return when(
        raw_line.endswith("\r"), left(line, octet_length(raw_line) - 1)
    ).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Semicolons inside double quotes are not delimiters."""

    def unquote(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(";")), lit(_FIELD_AND_SEPARATOR))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ";")
    )


def with_layout(files_df: DataFrame, header: Column) -> DataFrame:
    """Add the layout columns parsed from each file's ``header`` line.

    These are ``header_names``, their count ``header_fields``, the ``positions`` of the sale columns
    in the header, ``missing_columns`` and ``unexpected_columns``.
    """

    def normalize_name(field: Column) -> Column:
        name = strip_whitespace(field)
        return when(name == "GÉNERO", "GENERO").otherwise(name)

    names = when(
        header != "", transform(split_fields(header), normalize_name)
    ).otherwise(array())
    return derive(
        files_df.withColumn("header_names", evaluate_once(names)),
        header_fields="size(header_names)",
        positions=f"transform({_REQUIRED_HEADERS_SQL}, name -> int(array_position(header_names, name)) - 1)",
        missing_columns=f"array_except({_REQUIRED_HEADERS_SQL}, header_names)",
        unexpected_columns=f"filter(header_names, name -> NOT array_contains({_REQUIRED_HEADERS_SQL}, name))",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines using their ``positions`` and ``header_fields`` columns, skipping empty lines.

    Empty fields, missing trailing fields and columns absent from the header become null.
    """
    tokenized = lines.where("line_text != ''").withColumn(
        "fields", evaluate_once(split_fields(col("line_text")))
    )
    text_exprs = {
        f"{name}_text": f"nullif(get(fields, positions[{i}]), '')"
        for i, name in enumerate(SALE_COLUMNS)
    }
    raw_cols = {name: col(f"{name}_text") for name in SALE_COLUMNS}
    numeric_cols = {
        name: parse_number(raw_cols[name], dtype)
        for name, dtype, _ in SALE_FIELDS
        if dtype != "string"
    }
    typed = derive(tokenized, n_fields="size(fields)", **text_exprs).withColumns(
        raw_cols | numeric_cols
    )

    has_bad_number = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)" for name in numeric_cols
    )
    reason = f"CASE WHEN n_fields > header_fields THEN 'too_many_fields' WHEN {has_bad_number} THEN 'bad_number' END"
    validated = typed.withColumn("reason", evaluate_once(expr(reason))).drop(
        "fields", "positions", *text_exprs
    )
    return validated.withColumn("line_text", expr("nvl2(reason, line_text, NULL)"))


@dataclass(frozen=True)
class Exports:
    """Export files as ``lines`` (``file_id``, ``line_no``, ``line_text``), with one row per file in ``layouts``.

    A file's lowest ``line_no`` is its header. ``row_offset`` converts line numbers to global row numbers.
    The input is rejected if no file has any sale column.
    """

    lines: DataFrame
    layouts: Sized

    @classmethod
    def of_table(cls, lines: DataFrame) -> "Exports":
        """Build exports from a table of lines."""
        line_ranges = summarize(
            lines,
            ["file_id"],
            header_no="min(line_no)",
            weight="max(line_no) - min(line_no)",
        )
        # Find the highest header line number first to avoid reading the text of all later lines.
        max_header_no, total_lines = line_ranges.agg(
            F.max("header_no"), F.sum("weight")
        ).first()
        header_texts = summarize(
            lines.where(col("line_no") <= max_header_no),
            ["file_id"],
            header="min_by(line_text, line_no)",
        )
        headers = materialize_sized(
            with_global_group_key(
                full_outer_join_all([line_ranges, header_texts], ["file_id"])
            )
        )
        return cls(
            repartition_by_row_count(lines, ["file_id", "line_no"], total_lines or 0),
            _build_file_layouts(headers),
        )

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> "Exports":
        """Read exports from the Latin-1 text files under ``path``, adding ``file_path`` to lines and layouts.

        Files are numbered from 1 in path order and lines from 1 in file order. The first scan only counts the lines
        per input split and extracts the headers. The second parses the text without materializing it.
        """
        # Both scans must use the same input splits, even if executors are added or removed between them.
        scan_session = derive_session(
            spark,
            {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism},
        )
        position_cols = to_named_columns(
            file_path="_metadata.file_path",
            split="_metadata.file_block_start",
            seen="monotonically_increasing_id()",
        )
        raw = (
            scan_session.read.options(lineSep="\n", recursiveFileLookup=True)
            .text(path)
            .select("value", *position_cols)
        )

        keys = ["file_path", "split"]
        first_line = "min_by(if(split = 0, value, NULL), seen)"
        split_stats = summarize(
            raw, keys, weight="count(*)", first_seen="min(seen)", header=first_line
        )
        splits = materialize_sized(
            split_stats.withColumn("header", decode_line(col("header")))
        )
        file_stats = summarize(
            splits.frame,
            ["file_path"],
            header="max(header)",
            lines="sum(weight)",
            weight="1L",
        )
        numbered_files = (
            Grouped.of(
                splits.derived(with_global_group_key(file_stats)), [GLOBAL_GROUP_KEY]
            )
            .accumulate("file_path")
            .frame
        )
        file_cols = to_named_columns(
            file_id="below + 1", header_no="1L", weight="lines - 1"
        )
        headers = materialize_sized(
            numbered_files.select(GLOBAL_GROUP_KEY, "file_path", "header", *file_cols)
        )

        offsets = (
            Grouped.of(splits, ["file_path"])
            .accumulate("split")
            .derive(shift="below + 1 - first_seen")
            .frame
        )
        lookup = offsets.select(*keys, "weight", "shift").join(
            headers.frame.select("file_path", "file_id"), "file_path"
        )
        numbered_lines = derive(
            join_lookup(raw, splits.derived(lookup), keys, "weight", ["seen"]),
            line_no="seen + shift",
        )
        lines = numbered_lines.select(
            "file_id",
            "line_no",
            decode_line(col("value")).alias("line_text"),
            "file_path",
        )
        return cls(lines, _build_file_layouts(headers))

    def parse(self) -> DataFrame:
        """Parse the lines in parallel, regardless of file size. ``row_no`` follows the file order."""
        layout_cols = (
            "file_id",
            "header_no",
            "row_offset",
            "n_lines",
            "header_fields",
            "positions",
        )
        layouts = self.layouts.derived(self.layouts.frame.select(*layout_cols))
        lines = join_lookup(self.lines, layouts, ["file_id"], "n_lines", ["line_no"])
        data_lines = derive(
            lines.where("line_no > header_no"), row_no="row_offset + line_no"
        )
        return parse_lines(data_lines.drop("header_no", "row_offset"))


def _build_file_layouts(headers: Sized) -> Sized:
    """Build layouts from one row per file with its ``header``, ``header_no`` and data line count (``weight``)."""
    min_missing = (
        with_layout(headers.frame, col("header"))
        .agg(F.min(size("missing_columns")))
        .first()[0]
    )
    if min_missing == len(REQUIRED_HEADERS):
        raise InsufficientDataError(
            "No file of the input has any sale column in its header"
        )
    offsets = (
        Grouped.of(headers, [GLOBAL_GROUP_KEY])
        .accumulate("file_id")
        .derive(row_offset="below - header_no", n_lines="weight")
    )
    return headers.derived(
        with_layout(
            offsets.frame.drop(GLOBAL_GROUP_KEY, "weight", "below", "n"), col("header")
        )
    )
