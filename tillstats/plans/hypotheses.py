"""Tests of the five business hypotheses on prepared sales.

- h1: app sales have higher amounts than web sales.
- h2: the discount affects the units sold.
- h3: customers aged 60 or over spend more per sale than younger customers.
- h4: the amount differs between stores.
- h5: a customer's purchase frequency is correlated with their mean discount.

With millions of sales nearly any difference is significant, so every verdict includes an effect size.
With insufficient data, an ungrouped test raises an error, while a grouped test (``by``) returns nulls.
The amount tests also accept pre-aggregated sales, where each row counts ``weight`` times.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, to_date, trunc, when

from tillstats.errors import InsufficientDataError
from tillstats.functions.distributions import correlation_p, is_significant
from tillstats.functions.formulas import derive, to_named_columns, text
from tillstats.operators.aggregation import (
    GLOBAL_GROUP_KEY,
    WEIGHT,
    summarize,
    union_all,
)
from tillstats.operators.correlation import (
    MIN_PAIRS,
    compute_correlations,
    compute_line_points,
    fit_simple_regression,
)
from tillstats.operators.outliers import compute_boxplot_statistics
from tillstats.operators.ranks import (
    compare_samples,
    mann_whitney_one_vs_rest,
    mann_whitney,
)
from tillstats.operators.sampling import sample_rows
from tillstats.plans.exploration import compute_amount_frequencies
from tillstats.plans.preprocessing import AGE_GROUP, with_age_group
from tillstats.schema import (
    AGE,
    AMOUNT,
    CHANNEL,
    CUSTOMER,
    DISCOUNT,
    ROW_NO,
    STORE,
    TIME,
    UNITS,
)
from tillstats.session import run_concurrently, materialize_small
from tillstats.settings import DEFAULT_SEED
from tillstats.storage.results import ResultFolder

log = logging.getLogger(__name__)

HYPOTHESIS_INPUTS = (TIME, CHANNEL, UNITS, DISCOUNT, AMOUNT, STORE, CUSTOMER, AGE)
COMPARED_CHANNELS = ("APP", "WEB")
MIN_STORE_ROWS = 5
SCATTER_SAMPLE_ROWS = 2000

# SQL expressions for each hypothesis's sample size, test statistic and effect size in the verdict table.
_SUMMARY_METRICS = {
    "h1": ("n_a + n_b", "u", "effect"),
    "h2": ("n", "slope", "r2"),
    "h3": ("n_senior + n_young", "u", "effect"),
    "h4": ("n", "h_statistic", "try_divide(h_statistic, n - 1)"),
    "h5": ("n_customers", "rho", "rho"),
}


def _with_verdict(
    result: DataFrame,
    by: Sequence[str],
    min_data_condition: str = "true",
    error_message: str = "",
) -> DataFrame:
    """Add the ``rejects`` column. Ungrouped tests run eagerly and raise unless ``min_data_condition`` is met."""
    result = derive(result.drop(GLOBAL_GROUP_KEY), rejects=is_significant())
    if by:
        return result
    result = materialize_small(result)
    if result.where(min_data_condition).first() is None:
        raise InsufficientDataError(error_message)
    return result


def _compare_channels(
    sales: DataFrame, channels: Sequence[str], by: Sequence[str], weight: str | None
) -> DataFrame:
    is_first_channel = when(col(CHANNEL).isin(*channels), col(CHANNEL) == channels[0])
    result = mann_whitney(sales, AMOUNT, is_first_channel, by, "greater", weight)
    labels = [
        lit(channel).alias(name)
        for name, channel in zip(("channel_a", "channel_b"), channels)
    ]
    labelled_result = result.select(
        *by, *labels, "n_a", "n_b", "u", "effect", "p_value"
    )
    return _with_verdict(
        labelled_result, by, "u IS NOT NULL", "h1 needs sales in two channels"
    )


def channel_test(
    sales: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Test h1 with a one-sided Mann-Whitney test.

    If app or web sales are missing, an ungrouped test falls back to the first two channels in code-point order.
    """
    try:
        return _compare_channels(sales, COMPARED_CHANNELS, by, weight)
    except InsufficientDataError:
        fallback_channels = [
            row[0]
            for row in sales.select(CHANNEL)
            .dropna()
            .distinct()
            .orderBy(CHANNEL)
            .take(2)
        ]
        if len(fallback_channels) < 2:
            raise
    log.warning(
        "h1: channels %s stand in for %s, of which one has no sales",
        fallback_channels,
        list(COMPARED_CHANNELS),
    )
    return _compare_channels(sales, fallback_channels, by, weight)


def discount_test(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Test h2 with rank correlation and a regression of units on discount, spanning ``x_low`` to ``x_high``."""
    regression = fit_simple_regression(sales, DISCOUNT, UNITS, by)
    result = _with_verdict(
        regression.withColumnRenamed("constant_y", "constant_units"), by
    )
    if not by and result.first().constant_units:
        log.warning(
            "h2: all sales have the same number of units, so the discount can explain nothing"
        )
    return result


def age_test(
    sales: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Test h3 with a one-sided Mann-Whitney test on sales with an age group. Observations are sales, not customers."""
    result = mann_whitney(
        sales, AMOUNT, col(AGE_GROUP) == "Senior", by, "greater", weight
    )
    renamed = result.withColumnsRenamed({"n_a": "n_senior", "n_b": "n_young"})
    return _with_verdict(
        renamed,
        by,
        "u IS NOT NULL",
        "h3 needs sales to both senior and younger customers",
    )


def store_test(
    sales: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Test h4 with a Kruskal-Wallis test across stores with at least five sales."""
    column_mapping = {
        "n_groups": "stores_compared",
        "n_excluded": "stores_excluded",
        "kruskal_p": "p_value",
    }
    comparison = compare_samples(sales, AMOUNT, STORE, by, MIN_STORE_ROWS, weight)
    result = comparison.drop("f_statistic", "anova_p").withColumnsRenamed(
        column_mapping
    )
    result = _with_verdict(
        result,
        by,
        "stores_compared >= 2",
        f"h4 needs two stores with at least {MIN_STORE_ROWS} sales",
    )
    if not by and (n_excluded := result.first().stores_excluded):
        log.info(
            "h4: left out %d store(s) with under %d sales", n_excluded, MIN_STORE_ROWS
        )
    return result


def frequency_test(
    sales: DataFrame, by: Sequence[str] = (), among: str = "true"
) -> DataFrame:
    """Test h5 with the rank correlation between each customer's count of dated sales and their mean discount.

    The ``among`` filter applies only to the mean discount, not to the frequency. Means are rounded
    to nine decimals so that ties do not depend on summation order.
    """
    customers = summarize(
        sales.where(f"{CUSTOMER} IS NOT NULL"),
        [*by, CUSTOMER],
        frequency=f"count({TIME})",
        mean_discount=f"round(avg(if({among}, {DISCOUNT}, NULL)), 9)",
    )
    correlations = compute_correlations(
        customers, ["frequency", "mean_discount"], by, tally_first=True
    )
    result = correlations.select(
        *by,
        *to_named_columns(
            n_customers="n",
            rho="spearman_rho",
            p_value=correlation_p("spearman_rho", "n"),
        ),
    )
    return _with_verdict(
        result,
        by,
        f"n_customers >= {MIN_PAIRS}",
        f"h5 needs at least {MIN_PAIRS} customers",
    )


def compute_hypothesis_tests(
    sales: DataFrame,
    by: Sequence[str] = (),
    among: str = "true",
    amounts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the full result of each hypothesis test on the materialized ``sales`` matching the ``among`` filter.

    If pre-aggregated amount counts are passed as ``amounts``, h1, h3 and h4 read those instead.
    """
    filtered_sales = sales.where(among)
    if amounts is None:
        amounts = derive(with_age_group(filtered_sales), weight="1L")
    test_results = run_concurrently(
        sales.sparkSession,
        lambda: channel_test(amounts, by, WEIGHT),
        lambda: discount_test(filtered_sales, by),
        lambda: age_test(amounts, by, WEIGHT),
        lambda: store_test(amounts, by, WEIGHT),
        lambda: frequency_test(sales, by, among),
    )
    return dict(zip(_SUMMARY_METRICS, test_results))


def summarize_verdicts(
    test_results: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per hypothesis with ``n``, ``statistic``, ``effect``, ``p_value`` and ``rejects``."""

    def select_summary(name: str) -> DataFrame:
        n, statistic, effect = _SUMMARY_METRICS[name]
        summary_columns = to_named_columns(
            hypothesis=text(name), n=n, statistic=statistic, effect=effect
        )
        return test_results[name].select(*by, *summary_columns, "p_value", "rejects")

    return union_all(map(select_summary, _SUMMARY_METRICS))


def compute_monthly_verdicts(sales: DataFrame) -> DataFrame:
    """Compute the five verdicts independently for each month with sales, using local time."""
    by = ["sale_month"]
    dated_sales = sales.where(f"{TIME} IS NOT NULL").withColumn(
        "sale_month", trunc(to_date(TIME), "month")
    )
    month_hypothesis_pairs = (
        dated_sales.select(by)
        .distinct()
        .withColumn("hypothesis", explode(lit(list(_SUMMARY_METRICS))))
    )
    verdicts = summarize_verdicts(compute_hypothesis_tests(dated_sales, by), by)
    return month_hypothesis_pairs.join(verdicts, [*by, "hypothesis"], "left").fillna(
        {"n": 0, "rejects": False}
    )


def compare_subset_verdicts(sales: DataFrame, among: str) -> DataFrame:
    """Compare the verdicts for sales matching the ``among`` filter with the verdicts for all sales."""
    subset_results, overall_results = run_concurrently(
        sales.sparkSession,
        lambda: compute_hypothesis_tests(sales, among=among),
        lambda: compute_hypothesis_tests(sales),
    )
    baseline = summarize_verdicts(overall_results).select(
        "hypothesis", *to_named_columns(effect_all="effect", rejects_all="rejects")
    )
    comparison = summarize_verdicts(subset_results).join(baseline, "hypothesis")
    return comparison.withColumn(
        "verdict_changed", expr("rejects != rejects_all")
    ).drop("rejects_all")


def compare_stores_one_vs_rest(sales: DataFrame) -> DataFrame:
    """Run post hoc tests for h4, comparing each store's amounts with those of all other eligible stores."""
    test_results = mann_whitney_one_vs_rest(sales, AMOUNT, STORE, MIN_STORE_ROWS)
    return derive(test_results, rejects=is_significant()).withColumnsRenamed(
        {"n_a": "n_store", "n_b": "n_rest"}
    )


def run_hypotheses(
    sales: DataFrame,
    amounts: DataFrame,
    results: ResultFolder,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write the ``verdicts`` table, the full results ``h1`` to ``h5``, and their chart data.

    ``amounts`` holds the materialized amount counts of ``sales``.
    """

    def sample_scatter_points() -> DataFrame:
        total_rows = amounts.selectExpr("nvl(sum(weight), 0)").first()[0]
        return sample_rows(
            sales.select(ROW_NO, DISCOUNT, UNITS),
            ROW_NO,
            SCATTER_SAMPLE_ROWS,
            seed=seed,
            total=total_rows,
        )

    test_results, _ = run_concurrently(
        sales.sparkSession,
        lambda: compute_hypothesis_tests(sales, amounts=amounts),
        lambda: results.write_all(
            h2_scatter=sample_scatter_points,
            h3_boxes=lambda: compute_boxplot_statistics(
                compute_amount_frequencies(amounts, [AGE_GROUP], WEIGHT)
            ),
        ),
    )
    channel_amounts = amounts.where(
        col(CHANNEL).isin(*test_results["h1"].select("channel_a", "channel_b").first())
    )
    results.write_all(
        verdicts=summarize_verdicts(test_results),
        h1_boxes=lambda: compute_boxplot_statistics(
            compute_amount_frequencies(channel_amounts, [CHANNEL], WEIGHT)
        ),
        h2_line=compute_line_points(test_results["h2"]),
        **test_results,
    )
