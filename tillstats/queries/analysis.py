"""Queries that run an analysis stage or the full pipeline and return its key stored metrics."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillstats.errors import InsufficientDataError
from tillstats.functions.formulas import to_named_columns, stack, text
from tillstats.operators.aggregation import union_all
from tillstats.plans.analysis import STAGES, Analysis, run_analysis
from tillstats.plans.exploration import run_exploration
from tillstats.plans.preprocessing import amount_counts, measure_values
from tillstats.plans.series import aggregate_daily_amounts
from tillstats.queries import inputs
from tillstats.schema import AMOUNT, CHANNEL, MEASURES, STORE
from tillstats.settings import DEFAULT_SEED
from tillstats.sources.tables import EXPORT_LINES, SALES
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import materialize


class _InjectedFailure(RuntimeError):
    """Raised deliberately to test recovery after a restart."""


def _unpivot_metrics(
    table: DataFrame, labels: Mapping[str, str], *columns: str, **named_exprs: str
) -> DataFrame:
    """Unpivot a result table into rows of the ``labels`` columns followed by ``metric`` and ``metric_value``."""
    metric_exprs = {column: column for column in columns} | named_exprs
    rows = (
        {"metric": text(name), "metric_value": f"double({expr})"}
        for name, expr in metric_exprs.items()
    )
    return table.select(*to_named_columns(**labels), stack(rows))


def explore_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the exploration stage, write its full results and chart data, and return key metrics in long format."""
    results = ResultFolder.for_job(spark, "explore_sales", output_dir)
    sales = materialize(inputs.prepared(spark, data_dir, CHANNEL, STORE, *MEASURES))
    run_exploration(
        sales, measure_values(sales), materialize(amount_counts(sales)), results
    )

    def read_metrics(
        analysis: str, subject: str, *columns: str, where: str = "true"
    ) -> DataFrame:
        return _unpivot_metrics(
            results.read(analysis).where(where),
            {"analysis": text(analysis), "subject": subject},
            *columns,
        )

    is_upper_triangle = " < ".join(
        f"find_in_set({column}, '{','.join(MEASURES)}')"
        for column in ("measure_a", "measure_b")
    )
    return union_all(
        [
            read_metrics(
                "describe",
                "measure",
                "n",
                "mean",
                "median",
                "std",
                "skewness",
                "kurtosis",
            ),
            read_metrics("normality", "measure", "statistic"),
            read_metrics(
                "correlation",
                "measure_a || '|' || measure_b",
                "r",
                where=is_upper_triangle,
            ),
            read_metrics(
                "independence", f"'{CHANNEL}|{STORE}'", "chi2", "cramers_v", "p_value"
            ),
            read_metrics(
                "channel_amount",
                f"'{CHANNEL}'",
                "f_statistic",
                "anova_p",
                "h_statistic",
                "kruskal_p",
            ),
        ]
    )


def _analyse_exports(
    spark: SparkSession, data_dir: str, job: str, output_dir: str | None, seed: int
) -> Analysis:
    source_path = (
        EXPORT_LINES.path(data_dir) if EXPORT_LINES.is_in(spark, data_dir) else data_dir
    )
    return run_analysis(
        spark, source_path, ResultFolder.for_job(spark, job, output_dir).path, seed
    )


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full analysis of the delimited exports, from loading to the text report, and return key metrics.

    If ``data_dir`` contains no tables, it is read as Latin-1 text files.
    """
    analysis = _analyse_exports(spark, data_dir, "full_analysis_run", output_dir, seed)

    def read_metrics(
        section: str,
        table_name: str,
        *columns: str,
        where: str = "true",
        **named_exprs: str,
    ) -> DataFrame:
        return _unpivot_metrics(
            analysis.table(section, table_name).where(where),
            {"section": text(section)},
            *columns,
            **named_exprs,
        )

    def sum_row_counts(section: str, table_name: str, column: str) -> DataFrame:
        total = analysis.table(section, table_name).selectExpr(
            f"nvl(sum({column}), 0) AS n_rows"
        )
        return _unpivot_metrics(total, {"section": text(section)}, "n_rows")

    verdicts = analysis.table("hypotheses", "verdicts")
    return union_all(
        [
            read_metrics(
                "load", "summary", "rows_read", "rows_valid", "duplicate_rows"
            ),
            sum_row_counts("preprocess", "channels", "n_rows"),
            read_metrics(
                "preprocess", "outliers", "n_outliers", where="measure = 'any_column'"
            ),
            read_metrics(
                "explore",
                "describe",
                where=f"measure = '{AMOUNT}'",
                amount_mean="mean",
                amount_median="median",
            ),
            read_metrics("explore", "independence", "chi2"),
            read_metrics("explore", "channel_amount", "f_statistic", "h_statistic"),
            verdicts.selectExpr(
                "'hypotheses' AS section",
                "hypothesis AS metric",
                "statistic AS metric_value",
            ),
            read_metrics("model", "summary", "n_train", "n_test"),
            read_metrics(
                "series",
                "summary",
                "n_days",
                "daily_mean",
                "acf_lag7",
                "seasonal_strength",
            ),
            sum_row_counts("slices", "reports", "n"),
        ]
    )


def analysis_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full analysis of the exports and return each stage's logged counts of rows read, dropped and filled.

    Stages already completed in ``output_dir`` are skipped. The run log there also has their durations in seconds.
    """
    return _analyse_exports(
        spark, data_dir, "analysis_run_log", output_dir, seed
    ).counts()


def analysis_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A recovery drill: the analysis is stopped halfway through its series stage and then restarted.

    Returns what became of each stage in both attempts, which shows that finished work is kept and reused.
    """

    def fail_after_partial_write(analysis: Analysis, results: ResultFolder) -> None:
        results.write("daily", aggregate_daily_amounts(analysis.prepared_sales()))
        raise _InjectedFailure("The recovery drill stops the series stage here")

    output_dir = ResultFolder.for_job(spark, "analysis_restart", output_dir).path
    first_attempt = Analysis(spark, SALES.path(data_dir), output_dir, seed)
    with suppress(_InjectedFailure):
        first_attempt.run(
            STAGES | {"series": fail_after_partial_write}, last=("series", "slices")
        )
    return run_analysis(spark, SALES.path(data_dir), output_dir, seed).history()


def results_text_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the lines of the Spanish report on the sales history.

    Stages already completed in ``output_dir`` are skipped. A stage with insufficient data is reported as missing;
    any other failure is raised.
    """
    output_dir = ResultFolder.for_job(spark, "results_text_report", output_dir).path
    analysis = Analysis(spark, SALES.path(data_dir), output_dir, seed)
    with suppress(InsufficientDataError):
        analysis.run()
    return analysis.report
