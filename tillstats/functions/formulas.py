"""Helpers for writing statistics as SQL expressions, which stay close to the mathematical notation."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_named_columns(**exprs: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]


def derive(frame: DataFrame, **exprs: str) -> DataFrame:
    """Add one column per SQL expression. An expression may reference columns added by earlier ones."""
    return frame.selectExpr(
        "*", *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    )


def stack(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator column that expands each input row into ``rows``.

    Each entry in ``rows`` must map the same column names to SQL expressions.
    """
    rows = list(rows)
    exprs = ", ".join(row[name] for row in rows for name in rows[0])
    return F.expr(f"stack({len(rows)}, {exprs}) AS ({', '.join(map(quoted, rows[0]))})")


def number(value: float | None) -> str:
    """Render a Python number as a SQL double without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Render a Python string as a SQL literal. Braces are also escaped because Spark substitutes ``${...}``."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def polynomial(x: str, coefficients: Sequence[float]) -> str:
    """Build the SQL expression for ``c[0] + c[1]*x + c[2]*x^2 + ...`` in Horner form."""
    expr = number(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        expr = f"({number(coefficient)} + ({x}) * {expr})"
    return expr


def finite_or_null(name: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values in a double column with null."""
    return f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive column in a generator so the optimizer does not inline it into each filter or lambda."""
    return explode(array(column))
