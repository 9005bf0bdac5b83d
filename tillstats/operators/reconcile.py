"""Field-level reconciliation of two result sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillstats.functions.formulas import to_named_columns, number, quoted, stack, text


def find_mismatches(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    labels: tuple[str, str] = ("left", "right"),
    absolute: float = 0.0,
    relative: float = 0.0,
) -> DataFrame:
    """Return one row per join key and numeric field on which two DataFrames differ.

    Join keys must be unique and non-null. Values match if both are null, or if they differ by at most
    ``absolute`` plus ``relative`` times the larger magnitude. ``difference`` is 'changed', or 'only_<label>'
    for every field of a key found on only one side. The compared values are returned as ``<label>_value``.
    The result is empty if the DataFrames match.
    """
    value_cols = [name for name in left_df.columns if name not in join_keys]
    left_struct_df, right_struct_df = (
        df.select(*join_keys, struct(*value_cols).alias(alias))
        for df, alias in ((left_df, "_a"), (right_df, "_b"))
    )
    field_pairs = (
        {
            "field_name": text(name),
            "_x": f"double(_a.{quoted(name)})",
            "_y": f"double(_b.{quoted(name)})",
        }
        for name in value_cols
    )
    left_only, right_only = (text(f"only_{label}") for label in labels)
    difference_expr = f"CASE WHEN _b IS NULL THEN {left_only} WHEN _a IS NULL THEN {right_only} ELSE 'changed' END"
    comparison_df = left_struct_df.join(
        right_struct_df, list(join_keys), "full"
    ).select(
        *join_keys, stack(field_pairs), *to_named_columns(difference=difference_expr)
    )

    within_tolerance = f"nvl(abs(_x - _y) - {number(relative)} * greatest(abs(_x), abs(_y)) <= {number(absolute)}, false)"
    mismatches_df = comparison_df.where(
        f"difference != 'changed' OR NOT (_x <=> _y OR {within_tolerance})"
    )
    return mismatches_df.withColumnsRenamed(
        {"_x": f"{labels[0]}_value", "_y": f"{labels[1]}_value"}
    )
