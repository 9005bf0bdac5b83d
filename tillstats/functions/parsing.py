"""Parse timestamps, dates, labels and numbers from string columns. Unparseable values become null."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    from_utc_timestamp,
    length,
    lit,
    translate,
    unix_seconds,
    upper,
    when,
)

LOCAL_ZONE = "America/Santiago"

_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d"
_DATE_ONLY_PATTERN = _DATE_PATTERN + r"\z"
_DATETIME_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:[+-]\d\d:\d\d|Z|)\z"
_LENGTH_WITHOUT_ZONE = len("yyyy-MM-dd HH:mm:ss")
# Code points that Unicode classifies as whitespace.
_WHITESPACE_CODE_POINTS = (
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_JAVA_ONLY_NUMBER_PATTERN = r"[xX]|[\d.][dDfF]"


def to_local_time(timestamp: Column) -> Column:
    """Convert ``timestamp`` to the stores' local wall-clock time, regardless of the session time zone."""
    seconds = unix_seconds(from_utc_timestamp(timestamp, LOCAL_ZONE))
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds.cast("interval second")


def parse_local_time(text: Column) -> Column:
    """Parse an ISO timestamp as local wall-clock time, converting it only if it has a UTC offset or Z suffix."""
    has_zone = length(text) > _LENGTH_WITHOUT_ZONE
    local_time = when(
        has_zone, to_local_time(text.try_cast("timestamp_ltz"))
    ).otherwise(text.try_cast("timestamp_ntz"))
    return when(text.rlike(_DATETIME_PATTERN), local_time)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_ONLY_PATTERN), text.try_cast("date"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a ``bigint`` or ``double``, rejecting Java-specific forms such as ``1f`` that a cast would accept."""
    value = text.try_cast(data_type)
    return (
        when(~text.rlike(_JAVA_ONLY_NUMBER_PATTERN), value)
        if data_type == "double"
        else value
    )


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit("".join(map(chr, _WHITESPACE_CODE_POINTS))))


def normalize_label(text: Column) -> Column:
    """Trim and uppercase a category label.

    Most labels are already normalized. Only non-ASCII labels need the Unicode case tables, which take
    seconds to load on each executor.
    """
    trimmed = strip_whitespace(text)
    return (
        when(text.rlike(r"\A[A-Z]*+\z"), text)
        .when(trimmed.rlike(r"\P{ASCII}"), upper(trimmed))
        .otherwise(translate(trimmed, ascii_lowercase, ascii_uppercase))
    )
