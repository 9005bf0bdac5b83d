"""Daily report files uploaded by stores, as one row per file with the full content in ``file_bytes``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    expr,
    posexplode,
    regexp_extract,
    split,
    substring_index,
    xxhash64,
)

from tillstats.functions.formulas import evaluate_once, to_named_columns
from tillstats.sources.delimited import (
    ENCODING,
    REJECTION_COLUMNS,
    decode_line,
    parse_lines,
    with_layout,
)
from tillstats.storage import files

IS_EMPTY = "octet_length(file_bytes) = 0"
LINES_PER_BLOCK = 1000

_UPLOAD_PATH_PATTERN = (
    r"^.*/(?:local_id=)?(-?\d+)/(?:report_day=)?(\d{4}-\d\d-\d\d)/(.+)$"
)


def with_header_layout(uploads: DataFrame) -> DataFrame:
    """Add the layout columns from each upload's header, decoding only the first line."""
    first_line = substring_index(col("file_bytes").cast("string"), "\n", 1)
    with_header = uploads.withColumn("header", evaluate_once(decode_line(first_line)))
    return with_layout(with_header, col("header")).drop("header")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse the lines of all uploads, keeping ``file_id``, the uploader as ``report_store``, and ``report_day``.

    Lines are repartitioned in blocks before parsing, so a large file is spread across many tasks.
    """
    lines = with_header_layout(uploads).select(
        *("file_id", "report_day", "header_fields", "positions"),
        *to_named_columns(report_store="local_id"),
        posexplode(split(decode("file_bytes", ENCODING), r"\r?\n")).alias(
            "line_no", "line_text"
        ),
    )
    data_lines = lines.where("line_no > 0").withColumn("line_no", expr("line_no + 1L"))
    return parse_lines(
        data_lines.repartition("file_id", expr(f"line_no div {LINES_PER_BLOCK}"))
    )


def get_quarantined_lines(uploads: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the rejected lines of ``parsed``, plus a line 0 with reason 'empty_file' per zero-byte upload."""
    rejected = parsed.where("reason IS NOT NULL").select("file_id", *REJECTION_COLUMNS)
    empty_files = uploads.where(IS_EMPTY).selectExpr(
        "file_id", "0L AS line_no", "'empty_file' AS reason"
    )
    return rejected.unionByName(empty_files, allowMissingColumns=True)


def _parse_upload_path(path_col: str) -> list[Column]:
    store, day, name = (
        regexp_extract(path_col, _UPLOAD_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return [
        xxhash64(store, day, name).alias("file_id"),
        store.try_cast("bigint").alias("local_id"),
        day.try_cast("date").alias("report_day"),
    ]


def read_upload_folders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read ``<store>/<yyyy-MM-dd>/`` folders recursively and return the uploads table and the unmatched files.

    Folders may also be named ``local_id=<store>`` and ``report_day=<day>``. ``received_at`` is the modification
    time, and ``file_id`` is a hash of store, day and the rest of the path. Files outside a store-day folder are
    returned with ``file_path`` and ``reason``. As usual in Spark, names that start with . or _ are ignored.
    """
    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    scanned = binary_files.select(
        *_parse_upload_path("_metadata.file_path"),
        *to_named_columns(received_at="modificationTime", file_bytes="content"),
    )
    # Spark lists zero-byte files but does not scan them, so recover them from its file listing.
    listed = files.list_input_files(binary_files).select(
        "file_path", *_parse_upload_path("file_path")
    )
    placeholders = listed.select(
        "*", *to_named_columns(received_at="timestamp_seconds(0)", file_bytes="X''")
    ).drop("file_path")
    has_store_day = expr("local_id IS NOT NULL AND report_day IS NOT NULL")
    uploads = scanned.unionByName(
        placeholders.join(scanned, "file_id", "left_anti")
    ).where(has_store_day)
    return uploads, listed.where(~has_store_day).select(
        "file_path", *to_named_columns(reason="'no_store_day_folder'")
    )
