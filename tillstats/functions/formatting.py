"""Chilean report formatting: '.' as thousands separator and ',' as decimal separator, regardless of JVM locale.

Arguments and results are SQL expressions. Null and NaN are rendered as ``N/D``.
"""

from tillstats.functions.formulas import text

NOT_AVAILABLE = "N/D"


def _format_chilean_number(value: str, decimals: int, pattern: str) -> str:
    rounded = f"bround(nanvl(double({value}), NULL), {decimals})"
    return f"translate(format_number({rounded}, '{pattern}'), ',.', '.,')"


def or_not_available(value: str) -> str:
    """Return ``value`` unchanged, or ``N/D`` if it is null."""
    return f"nvl({value}, {text(NOT_AVAILABLE)})"


def number_text(value: str, decimals: int = 2) -> str:
    """Format a number using half-even rounding, e.g. ``8150.5`` as ``8.150,50``."""
    return or_not_available(
        _format_chilean_number(value, decimals, f"#,##0.{'0' * decimals}".rstrip("."))
    )


def format_percent(percent: str) -> str:
    """Format a percentage, e.g. ``7.5`` as ``7,5%``."""
    return or_not_available(f"{_format_chilean_number(percent, 1, '#,##0.0')} || '%'")


def format_p_value(p_value: str) -> str:
    """Format a p-value with one to four decimals, or as ``<0,001`` below that threshold."""
    return or_not_available(
        f"if({p_value} < 0.001D, '<0,001', {_format_chilean_number(p_value, 4, '0.0###')})"
    )


def verdict_text(
    condition: str, true_label: str = "Sí", false_label: str = "No"
) -> str:
    """Format a boolean as ``true_label`` or ``false_label``."""
    return or_not_available(
        f"CASE {condition} WHEN true THEN {text(true_label)} WHEN false THEN {text(false_label)} END"
    )
