"""Render the Spanish text report of an analysis from the available stage results."""

import datetime
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillstats.functions.formatting import (
    number_text,
    or_not_available,
    format_p_value,
    format_percent,
    verdict_text,
)
from tillstats.functions.formulas import to_named_columns, text
from tillstats.functions.parsing import LOCAL_ZONE
from tillstats.schema import AMOUNT, CHANNEL, MEASURES
from tillstats.session import run_concurrently
from tillstats.storage.results import ResultFolder

WIDTH = 78
MAX_VIF_ROWS = 5
NO_RESULTS = "  Sin resultados: esta etapa no se completó."

_MEASURE_ORDER = f"find_in_set(measure, '{','.join(MEASURES)}')"
_HYPOTHESIS_LABELS = (
    "El monto por la app supera al de la web",
    "El descuento influye en las unidades",
    "Desde los 60 años se gasta más por venta",
    "El monto difiere entre locales",
    "La frecuencia de compra se asocia al descuento",
)


class ReportLine(NamedTuple):
    """A line of the report and the section that it belongs to."""

    section: str
    text: str


# A single line, or a sorted DataFrame with any number of lines.
ReportPart = str | DataFrame


def _format_rows(
    table: DataFrame, template: str, *value_exprs: str, order: str = "0"
) -> list[str]:
    """Collect one formatted line per row of a fixed-size table, sorted by the ``order`` expression, then by text."""
    lines = table.select(
        *to_named_columns(
            place=order,
            line=f"format_string({text(template)}, {', '.join(value_exprs)})",
        )
    )
    return [row.line for row in sorted(lines.collect())]


def _format_count(formula: str) -> str:
    return number_text(formula, 0)


def _format_decimal(formula: str) -> str:
    return number_text(formula, 4)


def _format_test_result(p_value: str, verdict: str, true_label: str) -> str:
    return f"format_string('p %s → %s', {format_p_value(p_value)}, {verdict_text(verdict, true_label, f'no {true_label}')})"


def _render_preprocessing(results: ResultFolder) -> Iterator[ReportPart]:
    channels, missingness, outliers = map(
        results.read, ("channels", "missingness", "outliers")
    )
    yield from _format_rows(
        channels, "  Ventas preparadas: %s", _format_count("nvl(sum(n_rows), 0)")
    )
    yield "  Canales"
    sorted_channels = channels.dropna().orderBy(desc("n_rows"), CHANNEL)
    yield sorted_channels.selectExpr(
        f"format_string('    %s: %s ventas', {CHANNEL}, {_format_count('n_rows')})"
    )

    yield "  Valores faltantes"
    missing_by_column = missingness.where(f"measure = '{AMOUNT}'")
    treatment = verdict_text(
        "treatment = 'fill_median'", "imputados con la mediana", "filas eliminadas"
    )
    missingness_fields = (
        "missing_column",
        _format_count("n_missing"),
        treatment,
        verdict_text("is_mcar"),
    )
    yield from _format_rows(
        missing_by_column, "    %s: %s, %s | al azar (MCAR): %s", *missingness_fields
    )
    test_result = _format_test_result("p_value", "differs", "difiere")
    yield from _format_rows(
        missingness,
        "      sin %s, según %s: %s",
        "missing_column",
        "measure",
        test_result,
    )

    yield "  Valores atípicos (1,5 rangos intercuartílicos)"
    count_fields = (_format_count("n_outliers"), format_percent("pct_outliers"))
    outlier_fields = (
        "measure",
        *count_fields,
        number_text("lower_limit"),
        number_text("upper_limit"),
    )
    yield from _format_rows(
        outliers.where("measure != 'any_column'"),
        "    %s: %s (%s) fuera de [%s; %s]",
        *outlier_fields,
    )
    yield from _format_rows(
        outliers.where("measure = 'any_column'"),
        "    En alguna de las dos: %s (%s)",
        *count_fields,
    )


def _render_exploration(results: ResultFolder) -> Iterator[str]:
    yield "  Estadística descriptiva"
    template = (
        "    %s: media %s | mediana %s | desviación %s | asimetría %s | curtosis %s"
    )
    stat_fields = (
        *map(number_text, ("mean", "median", "std")),
        _format_decimal("skewness"),
        _format_decimal("kurtosis"),
    )
    yield from _format_rows(
        results.read("describe"),
        template,
        "measure",
        *stat_fields,
        order=_MEASURE_ORDER,
    )

    yield "  Normalidad"
    normality_fields = (
        "measure",
        "test_name",
        _format_test_result("p_value", "is_normal", "normal"),
    )
    yield from _format_rows(
        results.read("normality"),
        "    %s (%s): %s",
        *normality_fields,
        order=_MEASURE_ORDER,
    )

    yield "  Correlaciones (* significativa)"
    pairs = results.read("correlation").where("measure_a < measure_b")
    label = or_not_available("replace(label, '.', ',')")
    yield from _format_rows(
        pairs, "    %s y %s (%s): %s", "measure_a", "measure_b", "method", label
    )

    yield "  Canales y locales"
    association_fields = (
        number_text("chi2"),
        format_p_value("p_value"),
        number_text("cramers_v"),
    )
    yield from _format_rows(
        results.read("independence"),
        "    Independencia: χ² %s | p %s | V de Cramér %s",
        *association_fields,
    )
    amount_test_fields = (
        number_text("f_statistic"),
        format_p_value("anova_p"),
        _format_test_result("kruskal_p", "rejects", "difiere"),
    )
    template = "    Monto por canal: ANOVA F %s, p %s | Kruskal-Wallis %s"
    yield from _format_rows(
        results.read("channel_amount"), template, *amount_test_fields
    )


def _render_hypotheses(results: ResultFolder) -> Iterator[str]:
    hypothesis_no = "int(substr(hypothesis, 2))"
    label = f"elt({hypothesis_no}, {', '.join(map(text, _HYPOTHESIS_LABELS))})"
    test_result = _format_test_result("p_value", "rejects", "se rechaza H0")
    yield from _format_rows(
        results.read("verdicts"),
        "  H%d. %s: efecto %s | %s",
        hypothesis_no,
        label,
        _format_decimal("effect"),
        test_result,
    )

    yield "  Detalle"
    yield from _format_rows(
        results.read("h1"), "    H1 compara %s con %s", "channel_a", "channel_b"
    )
    regression_fields = (
        *map(_format_decimal, ("slope", "r2", "rho")),
        verdict_text("constant_units", " (unidades constantes)", ""),
    )
    yield from _format_rows(
        results.read("h2"),
        "    H2: pendiente %s | R² %s | ρ de Spearman %s%s",
        *regression_fields,
    )
    store_fields = (_format_count("stores_compared"), _format_count("stores_excluded"))
    yield from _format_rows(
        results.read("h4"),
        "    H4 compara %s locales y excluye %s con pocas ventas",
        *store_fields,
    )


def _render_model(results: ResultFolder) -> Iterator[str]:
    summary = results.read("summary")
    yield from _format_rows(
        summary,
        "  Ventas: %s de entrenamiento | %s de prueba",
        _format_count("n_train"),
        _format_count("n_test"),
    )
    fit_fields = (
        _format_decimal("r2"),
        _format_decimal("adj_r2"),
        number_text("aic"),
        number_text("bic"),
    )
    yield from _format_rows(
        summary, "  R² %s | R² ajustado %s | AIC %s | BIC %s", *fit_fields
    )
    error_fields = (number_text("rmse_test"), number_text("mae_test"))
    yield from _format_rows(
        summary, "  Error en prueba: RMSE %s CLP | MAE %s CLP", *error_fields
    )

    yield "  Supuestos"
    for table_name, assumption, verdict in (
        ("breusch_pagan", "Varianza constante (Breusch-Pagan)", "homoscedastic"),
        ("residual_normality", "Residuos normales (Shapiro-Wilk)", "is_normal"),
        ("ramsey_reset", "Linealidad (RESET de Ramsey)", "is_linear"),
    ):
        yield from _format_rows(
            results.read(table_name),
            f"    {assumption}: %s",
            _format_test_result("p_value", verdict, "se cumple"),
        )

    yield "  Variables descartadas por colinealidad"
    dropped_features = results.read("collinearity").where("NOT kept")
    collinearity_fields = ("feature", _format_decimal("abs_r"), "correlated_with")
    yield from _format_rows(
        dropped_features,
        "    %s: |r| %s con %s",
        *collinearity_fields,
        order="feature_no",
    ) or ["    ninguna"]

    yield "  Mayor inflación de varianza"
    rating = "decode(rating, 'acceptable', 'aceptable', 'moderate', 'moderada', 'problemática')"
    top_vifs = results.read("vif").where(f"vif_rank <= {MAX_VIF_ROWS}")
    yield from _format_rows(
        top_vifs,
        "    %s: VIF %s (%s)",
        "feature",
        number_text("vif"),
        rating,
        order="vif_rank",
    )


def _render_series(results: ResultFolder) -> Iterator[str]:
    summary = results.read("summary")
    daily_fields = (
        _format_count("n_days"),
        _format_count("n_filled"),
        number_text("daily_mean"),
    )
    yield from _format_rows(
        summary,
        "  Días: %s, de ellos %s interpolados | media diaria %s CLP",
        *daily_fields,
    )
    strength_fields = (number_text("trend_strength"), number_text("seasonal_strength"))
    yield from _format_rows(
        summary,
        "  Fuerza de la tendencia %s | de la estacionalidad semanal %s",
        *strength_fields,
    )
    acf_fields = (
        _format_decimal("peak_acf"),
        _format_count("peak_lag"),
        _format_decimal("acf_lag7"),
    )
    yield from _format_rows(
        summary,
        "  Autocorrelación máxima %s, con rezago %s | con rezago 7: %s",
        *acf_fields,
    )
    stationarity_fields = (
        _format_test_result(f"{test}_p", f"{test}_stationary", "estacionaria")
        for test in ("adf", "kpss")
    )
    yield from _format_rows(summary, "  ADF: %s | KPSS: %s", *stationarity_fields)


def _render_slices(results: ResultFolder) -> Iterator[str]:
    reports = results.read("reports")
    yield from _format_rows(
        reports,
        "  %s tramos con %s ventas",
        _format_count("count(*)"),
        _format_count("sum(n)"),
    )
    template = "    Tramo %02d: %s ventas | mediana %s | media %s | IC 95%% [%s; %s]"
    amount_fields = map(number_text, ("median", "mean", "ci_low", "ci_high"))
    yield from _format_rows(
        reports,
        template,
        "slice_no",
        _format_count("n"),
        *amount_fields,
        order="slice_no",
    )


SECTIONS: dict[str, tuple[str, Callable[[ResultFolder], Iterator[ReportPart]]]] = {
    "preprocess": ("PREPROCESAMIENTO", _render_preprocessing),
    "explore": ("ANÁLISIS EXPLORATORIO", _render_exploration),
    "hypotheses": ("PRUEBAS DE HIPÓTESIS", _render_hypotheses),
    "model": ("MODELO DE REGRESIÓN DEL MONTO", _render_model),
    "series": ("SERIE DE TIEMPO DE LAS VENTAS DIARIAS", _render_series),
    "slices": ("INFORMES POR TRAMO", _render_slices),
}


def generate_report_lines(
    spark: SparkSession, stage_results: Mapping[str, ResultFolder], seed: int
) -> Iterator[ReportLine]:
    """Yield the report lines for all six sections, with a placeholder for stages missing from ``stage_results``."""

    def make_section_renderer(stage: str) -> Callable[[], list[ReportPart]]:
        return lambda: (
            list(SECTIONS[stage][1](stage_results[stage]))
            if stage in stage_results
            else [NO_RESULTS]
        )

    heading = [
        "ANÁLISIS ESTADÍSTICO DE VENTAS",
        (
            "Informe completo"
            if SECTIONS.keys() <= stage_results.keys()
            else "Informe parcial"
        ),
        f"Generado: {datetime.datetime.now(ZoneInfo(LOCAL_ZONE)):%d/%m/%Y %H:%M:%S}",
        f"Semilla: {seed}",
    ]
    yield from (ReportLine("heading", line) for line in heading)
    section_bodies = run_concurrently(spark, *map(make_section_renderer, SECTIONS))
    for section_no, (stage, parts) in enumerate(zip(SECTIONS, section_bodies), 1):
        for part in ("", f"{section_no}. {SECTIONS[stage][0]}", "=" * WIDTH, *parts):
            lines = (
                [part]
                if isinstance(part, str)
                else (row[0] for row in part.toLocalIterator())
            )
            yield from (ReportLine(stage, line) for line in lines)
