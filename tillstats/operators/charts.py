"""Aggregated chart data: histograms, density curves, Q-Q points and scatter grids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillstats.functions.distributions import normal_density, normal_quantile
from tillstats.functions.formulas import (
    derive,
    to_named_columns,
    number,
    quoted,
    stack,
    text,
)
from tillstats.operators.frequencies import (
    HAS_VALUE,
    SQUARED_DEVIATIONS,
    FrequencyTable,
    quantile,
)

MAX_BINS = 10_000
# A value within this many bin widths below an edge counts as on it, so floating-point error does not misbin decimals.
_EDGE_MARGIN = 1e-9
# Beyond this many bandwidths the Gaussian kernel is under 1e-17 of its peak.
_KERNEL_RADIUS = 9


def _bin_index_expr(value: str, low: str, width: str, bins: str | int) -> str:
    return f"int(if({width} > 0, least(floor(({value} - {low}) / {width} + {_EDGE_MARGIN}), {bins} - 1), 0))"


def compute_histogram(table: FrequencyTable, bins: int | None = None) -> DataFrame:
    """Compute an equal-width histogram per group, including empty bins, with the group's mean and median.

    ``bins`` defaults to the larger of the Sturges and Freedman-Diaconis bin counts, capped at ``MAX_BINS``.
    The last bin includes the maximum. A constant group gets a single bin of width 1 centred on its value.
    """
    auto_bins_expr = "greatest(log2(n) + 1, try_divide((maximum - minimum) * cbrt(n), 2 * (q3 - q1)))"
    bin_count = bins or f"least(ceil({auto_bins_expr} - {_EDGE_MARGIN}), {MAX_BINS})"
    binned = (
        table.where(HAS_VALUE)
        .annotate(q1=quantile(0.25), median=quantile(0.5), q3=quantile(0.75))
        .derive(
            bins=f"int(if(minimum = maximum, 1, {bin_count}))",
            low="if(minimum = maximum, minimum - 0.5D, minimum)",
            high="if(minimum = maximum, maximum + 0.5D, maximum)",
            width="(high - low) / bins",
            own_bin=_bin_index_expr("value", "low", "width", "bins"),
        )
    )
    # Explode the smallest value into all other bins with zero weight, so that empty bins appear in the output.
    return binned.derive(
        bin_no="explode(if(below = 0, sequence(0, bins - 1), array(own_bin)))"
    ).agg(
        "bin_no",
        bin_low="max(low + bin_no * width)",
        bin_high="max(if(bin_no = bins - 1, high, low + (bin_no + 1) * width))",
        n_rows="sum(if(bin_no = own_bin, weight, 0))",
        mean="max(mean)",
        median="max(median)",
    )


def compute_density_curve(table: FrequencyTable, points: int = 200) -> DataFrame:
    """Compute each group's Gaussian kernel density estimate from its minimum to its maximum, with Scott's bandwidth.

    Each distinct value contributes only to grid points within the kernel radius. Constant groups have no curve.
    """
    last_idx = points - 1
    with_support = (
        table.where(f"{HAS_VALUE} AND minimum < maximum")
        .annotate(squares=SQUARED_DEVIATIONS)
        .derive(
            bandwidth="sqrt(squares / (n - 1)) * pow(n, -0.2D)",
            spacing=f"(maximum - minimum) / {last_idx}",
            first_point=f"int(greatest(0, floor((value - minimum - {_KERNEL_RADIUS} * bandwidth) / spacing)))",
            last_point=f"int(least({last_idx}, ceil((value - minimum + {_KERNEL_RADIUS} * bandwidth) / spacing)))",
        )
    )
    # Explode the smallest value to every grid point, so that points far from all values still appear.
    exploded = with_support.derive(
        point_no=f"explode(sequence(first_point, if(below = 0, {last_idx}, last_point)))"
    )
    with_coordinates = exploded.derive(
        x=f"if(point_no = {last_idx}, maximum, minimum + point_no * spacing)",
        z="(x - value) / bandwidth",
    )
    density_expr = f"sum(weight * {normal_density('z')} / bandwidth / n)"
    return with_coordinates.agg(
        "point_no", x="max(x)", bandwidth="max(bandwidth)", density=density_expr
    )


def compute_qq_points(table: FrequencyTable, points: int = 1000) -> DataFrame:
    """Return up to ``points`` evenly spaced exact order statistics per group, including the minimum and maximum.

    ``sample_quantile`` is the value at ``rank``; ``normal_quantile`` is the standard normal quantile at rank/(n + 1).
    """

    def first_point_expr(position: str) -> str:
        return f"(({position}) * last_point + n - 2) div greatest(n - 1, 1)"

    qq_points = (
        table.where(f"{HAS_VALUE} AND n > 1")
        .derive(
            last_point=f"least(n, {points}) - 1",
            from_point=f"int({first_point_expr('below')})",
            to_point=f"int(least({first_point_expr('below + weight')} - 1, last_point))",
        )
        .where("from_point <= to_point")
        .derive(point_no="explode(sequence(from_point, to_point))")
        .derive(
            rank="1 + point_no * (n - 1) div last_point",
            **normal_quantile("rank / (n + 1)", "normal_quantile"),
        )
    )
    return qq_points.frame.select(
        *table.by,
        "point_no",
        "rank",
        "normal_quantile",
        *to_named_columns(sample_quantile="value"),
    )


def compute_scatter_grids(
    frame: DataFrame,
    charts: Mapping[str, tuple[str, str]],
    bins: int = 50,
    ends: Mapping[str, Sequence[float | None]] | None = None,
) -> DataFrame:
    """Bin each scatter chart (name to x and y columns) into a grid and count the rows in each non-empty cell.

    ``ends`` gives the minimum and maximum of each column. If omitted, ``frame`` is scanned first to compute them.
    """
    value_exprs = {
        column: f"double({quoted(column)})"
        for axes in charts.values()
        for column in axes
    }
    ends = (
        ends
        or frame.agg(
            *to_named_columns(
                **{
                    column: f"array(min({x}), max({x}))"
                    for column, x in value_exprs.items()
                }
            )
        ).first()
    )

    def axis_exprs(axis: str, column: str) -> dict[str, str]:
        low, high = map(number, ends[column])
        return {
            axis: value_exprs[column],
            f"{axis}_from": low,
            f"{axis}_width": f"({high} - {low}) / {bins}",
        }

    points = frame.select(
        stack(
            {"chart": text(chart), **axis_exprs("x", x), **axis_exprs("y", y)}
            for chart, (x, y) in charts.items()
        )
    )
    binned = derive(
        points.dropna(),
        x_bin=_bin_index_expr("x", "x_from", "x_width", bins),
        y_bin=_bin_index_expr("y", "y_from", "y_width", bins),
    )
    return binned.groupBy("chart", "x_bin", "y_bin").agg(
        *to_named_columns(
            x_low="max(x_from + x_bin * x_width)",
            y_low="max(y_from + y_bin * y_width)",
            n_rows="count(*)",
        )
    )
