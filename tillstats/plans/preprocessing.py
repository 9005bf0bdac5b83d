"""Build the analysis table from cleaned sales: missing values, derived measures, outlier flags and scaling."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, when

from tillstats.functions.distributions import is_significant
from tillstats.functions.formulas import derive, to_named_columns, number, stack, text
from tillstats.operators.aggregation import WEIGHT, count_values, summarize, union_all
from tillstats.operators.descriptive import compute_scaling_params
from tillstats.operators.frequencies import (
    FrequencyTable,
    build_frequency_table,
    quantile,
)
from tillstats.operators.joins import join_lookup
from tillstats.operators.outliers import (
    Fences,
    count_outliers,
    is_outlier_expr,
    outlier_counts_expr,
)
from tillstats.operators.ranks import mann_whitney
from tillstats.operators.selection import exact_median, exact_quantiles
from tillstats.plans.cleaning import (
    IS_VALID,
    clean_and_count,
    clean_sales,
    deduplicate_sales,
    normalize_sales,
)
from tillstats.schema import (
    AGE,
    AMOUNT,
    BIRTH_DATE,
    CHANNEL,
    CUSTOMER,
    DISCOUNT,
    FREQUENCY,
    IS_OUTLIER,
    MEASURES,
    ROW_NO,
    SALE_COLUMNS,
    STORE,
    TIME,
    UNITS,
    UNIT_AMOUNT,
)
from tillstats.session import run_concurrently, create_local_dataframe
from tillstats.storage.results import ResultFolder
from tillstats.storage.scratch import Sized, materialize, materialize_sized

DAYS_PER_YEAR = 365.25
MAX_AGE = 120
SENIOR_AGE = 60
AGE_GROUP = "age_group"
MIN_ROWS_FOR_MISSINGNESS = 5

# Maps each derived column to its source columns, in the column order of the prepared table.
DERIVED_COLUMN_INPUTS = {
    UNIT_AMOUNT: (AMOUNT, UNITS),
    AGE: (TIME, BIRTH_DATE),
    FREQUENCY: (CUSTOMER, TIME),
    IS_OUTLIER: (AMOUNT, DISCOUNT),
}
PREPARED_COLUMNS = (*SALE_COLUMNS, *DERIVED_COLUMN_INPUTS)
# Input columns required by :func:`measure_values`.
MEASURE_INPUTS = (AMOUNT, UNITS, DISCOUNT, UNIT_AMOUNT, AGE, CUSTOMER, TIME)

_HAS_BIRTH_DATE = f"{BIRTH_DATE} IS NOT NULL"
_DATED_SALES_COUNT_EXPR = f"nvl2({CUSTOMER}, count({TIME}), NULL)"
# Maps each column that may be missing to its treatment and the measures used to test its missingness.
_MISSING_VALUE_RULES = {
    DISCOUNT: ("fill_median", (AMOUNT, UNITS)),
    BIRTH_DATE: ("drop_rows", (AMOUNT, UNITS, DISCOUNT)),
}


@dataclass(frozen=True)
class PreprocessingResult:
    """Prepared ``sales``, their ``cleaned`` source, and the fitted discount fill value and outlier fences."""

    sales: DataFrame
    cleaned: DataFrame
    discount_fill: float | None = None
    fences: dict[str, Fences] = field(default_factory=dict)


def with_unit_amount(sales: DataFrame) -> DataFrame:
    """Add the amount per unit."""
    return sales.withColumn(UNIT_AMOUNT, when(col(UNITS) > 0, col(AMOUNT) / col(UNITS)))


def with_age(sales: DataFrame) -> DataFrame:
    """Add the customer's age on the local day of the sale, to one decimal; null if implausible."""
    age_expr = (
        f"rint(datediff(date({TIME}), {BIRTH_DATE}) / {DAYS_PER_YEAR}D * 10) / 10"
    )
    return sales.withColumn(
        AGE, expr(f"if({age_expr} BETWEEN 0 AND {MAX_AGE}, abs({age_expr}), NULL)")
    )


def with_age_group(sales: DataFrame) -> DataFrame:
    """Add ``age_group``: 'Senior' for ages 60 and over, 'Joven' for under 60, and null if the age is null."""
    age_group_expr = f"CASE WHEN {AGE} >= {SENIOR_AGE} THEN 'Senior' WHEN {AGE} < {SENIOR_AGE} THEN 'Joven' END"
    return derive(sales, **{AGE_GROUP: age_group_expr})


def amount_counts(sales: DataFrame) -> DataFrame:
    """Count sales as ``weight`` by channel, store, age group and amount, for comparing amounts across groups."""
    return summarize(
        with_age_group(sales), [CHANNEL, STORE, AGE_GROUP, AMOUNT], weight="count(*)"
    )


def _count_sales_by_customer(sales: DataFrame) -> DataFrame:
    return summarize(
        sales, [CUSTOMER], n_rows="count(*)", **{FREQUENCY: _DATED_SALES_COUNT_EXPR}
    )


def _with_frequency(sales: DataFrame, customers: Sized) -> DataFrame:
    return join_lookup(sales, customers, [CUSTOMER], "n_rows", [ROW_NO])


def _compute_fences(sales: DataFrame, column: str) -> Fences:
    return Fences(*exact_quantiles(sales, column, [0.25, 0.75]))


def prepare_sales(
    raw_sales: DataFrame, columns: Sequence[str] = PREPARED_COLUMNS
) -> PreprocessingResult:
    """Clean the sales, impute missing discounts with the median, and drop sales without a birth date.

    The result has ``row_no`` and the requested ``columns``; only the steps required for them are run.
    If a step needs an aggregate over all rows (discount imputation, purchase frequency or the
    outlier flag), the cleaned sales are materialized, so the result is cheap to read again.
    """
    required_columns = {BIRTH_DATE}.union(
        *(DERIVED_COLUMN_INPUTS.get(name, (name,)) for name in columns)
    )
    cleaned = clean_sales(
        raw_sales, [name for name in SALE_COLUMNS if name in required_columns]
    )
    return _prepare_cleaned(
        (
            materialize(cleaned)
            if DISCOUNT in required_columns or FREQUENCY in columns
            else cleaned
        ),
        columns,
    )


def _prepare_cleaned(cleaned: DataFrame, columns: Sequence[str]) -> PreprocessingResult:
    sales, input_columns = cleaned.where(_HAS_BIRTH_DATE), cleaned.columns
    discount_fill, customers, amount_fences = run_concurrently(
        cleaned.sparkSession,
        lambda: exact_median(cleaned, DISCOUNT) if DISCOUNT in input_columns else None,
        lambda: (
            materialize_sized(_count_sales_by_customer(sales))
            if FREQUENCY in columns
            else None
        ),
        lambda: _compute_fences(sales, AMOUNT) if IS_OUTLIER in columns else None,
    )
    fences = {}
    if DISCOUNT in input_columns:
        sales = sales.withColumn(
            DISCOUNT, expr(f"nvl({DISCOUNT}, {number(discount_fill)})")
        )
    if IS_OUTLIER in columns:
        fences = {AMOUNT: amount_fences, DISCOUNT: _compute_fences(sales, DISCOUNT)}
        sales = sales.withColumn(IS_OUTLIER, expr(is_outlier_expr(fences)))
    if UNIT_AMOUNT in columns:
        sales = with_unit_amount(sales)
    if AGE in columns:
        sales = with_age(sales)
    if FREQUENCY in columns:
        sales = _with_frequency(sales, customers)
    return PreprocessingResult(
        sales.select(ROW_NO, *columns), cleaned, discount_fill, fences
    )


def measure_values(sales: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Return ``measure``, ``value`` and ``weight`` for the six measures of prepared sales with ``MEASURE_INPUTS``.

    If ``sales`` has no purchase frequency column, it is computed per customer and weighted by their sales count,
    which avoids a join back to the sales. Pass ``customers`` to reuse precomputed counts.
    """
    available_measures = [name for name in MEASURES if name in sales.columns]
    placeholder_rows = create_local_dataframe(
        sales.sparkSession,
        [(name, None, 0) for name in MEASURES],
        "measure string, value double, weight bigint",
    )
    counts = count_values(sales, {name: name for name in available_measures})
    parts = [
        counts.select(*to_named_columns(measure="_column", value="_value"), WEIGHT),
        placeholder_rows,
    ]
    if FREQUENCY not in available_measures:
        customers = _count_sales_by_customer(sales) if customers is None else customers
        parts.append(
            customers.select(
                *to_named_columns(
                    measure=text(FREQUENCY), value=FREQUENCY, weight="n_rows"
                )
            )
        )
    return union_all(parts)


def build_measure_frequencies(values: DataFrame) -> FrequencyTable:
    """Build a frequency table by ``measure`` from the output of :func:`measure_values` or its stored aggregate."""
    return build_frequency_table(values, "value", ["measure"], WEIGHT)


def standardize_measures(sales: DataFrame, scaling_params: DataFrame) -> DataFrame:
    """Add a ``<measure>_norm`` column per measure, given the six rows of scaling parameters."""
    z_score_exprs = {
        row.measure: f"(nvl({row.measure}, {number(row.fill_median)}) - {number(row.mean)}) / {number(row.scale)}"
        for row in scaling_params.collect()
    }
    return derive(sales, **{f"{name}_norm": z_score_exprs[name] for name in MEASURES})


def missingness(cleaned: DataFrame, discount_fill: float | None) -> DataFrame:
    """Compare sales missing a discount or birth date with the remaining sales using Mann-Whitney tests.

    If no measure differs, the values appear to be missing completely at random (``is_mcar``), so imputing or
    dropping them should not introduce bias. Tests are skipped if either group has fewer than five rows.
    If every discount is null, the test on the discount is skipped and the other measures determine ``is_mcar``.
    """
    keys = ["missing_column", "measure", "treatment"]
    tests = [
        (column, name, treatment)
        for column, (treatment, measures) in _MISSING_VALUE_RULES.items()
        for name in measures
    ]
    value_exprs = {
        AMOUNT: AMOUNT,
        UNITS: UNITS,
        DISCOUNT: f"nvl({DISCOUNT}, {number(discount_fill or 0)})",
    }
    null_flags = {
        f"lacks_{column}": f"{column} IS NULL" for column in _MISSING_VALUE_RULES
    }

    def build_test_fields(test: tuple[str, str, str]) -> dict[str, str]:
        return dict(zip(keys, map(text, test))) | {"is_missing": f"lacks_{test[0]}"}

    counts = count_values(
        derive(cleaned, **null_flags), value_exprs, list(null_flags)
    ).select("*", stack(map(build_test_fields, tests)))
    observations = counts.where("measure = _column").select(
        *keys, "is_missing", *to_named_columns(value="_value"), WEIGHT
    )
    placeholder_rows = create_local_dataframe(
        cleaned.sparkSession,
        [(*test, None, None, 0) for test in tests],
        observations.schema,
    )
    results = mann_whitney(
        observations.unionByName(placeholder_rows),
        "value",
        col("is_missing"),
        keys,
        weight=WEIGHT,
    )

    has_enough_rows = f"least(n_a, n_b) >= {MIN_ROWS_FOR_MISSINGNESS}"
    is_tested = (
        has_enough_rows
        if discount_fill is not None
        else f"{has_enough_rows} AND measure != {text(DISCOUNT)}"
    )
    metric_columns = to_named_columns(
        n_missing="n_a",
        n_present="n_b",
        u=f"if({is_tested}, u, NULL)",
        p_value=f"if({is_tested}, p_value, NULL)",
        differs=f"if({is_tested}, {is_significant()}, NULL)",
        is_mcar=f"if({has_enough_rows}, NOT bool_or({is_tested} AND {is_significant()}) OVER (PARTITION BY missing_column), NULL)",
    )
    return results.select("missing_column", "measure", *metric_columns, "treatment")


def build_outlier_report(preprocessed: PreprocessingResult) -> DataFrame:
    """Return the outlier limits for amount and discount, with outlier counts for each and for 'any_column'."""
    return count_outliers(preprocessed.sales, preprocessed.fences).drop("n")


def build_cleaning_funnel_by_store(raw_sales: DataFrame) -> DataFrame:
    """Count the rows that each cleaning rule drops or corrects per store, in the order the rules apply."""
    sales = deduplicate_sales(
        raw_sales, [STORE, TIME, BIRTH_DATE, UNITS, AMOUNT, DISCOUNT], copies="count(*)"
    )
    flagged_sales = derive(
        with_age(normalize_sales(sales)),
        valid=f"nvl({IS_VALID}, false)",
        kept=f"valid AND {_HAS_BIRTH_DATE}",
    )
    return summarize(
        flagged_sales,
        [STORE],
        rows_read="sum(copies)",
        duplicate_rows="sum(copies - 1)",
        invalid_rows="count_if(NOT valid)",
        no_birth_date="count_if(valid AND NOT kept)",
        kept_rows="count_if(kept)",
        discounts_filled=f"count_if(kept AND {DISCOUNT} IS NULL)",
        undated_rows=f"count_if(kept AND {TIME} IS NULL)",
        implausible_ages=f"count_if(kept AND {TIME} IS NOT NULL AND {AGE} IS NULL)",
    )


def build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Return one row per customer with purchase frequency, mean discount, total spend, and first and last sale."""
    return summarize(
        sales.where(f"{CUSTOMER} IS NOT NULL"),
        [CUSTOMER],
        n_rows="count(*)",
        **{FREQUENCY: _DATED_SALES_COUNT_EXPR},
        mean_discount=f"avg({DISCOUNT})",
        total_amount=f"sum({AMOUNT})",
        first_sale=f"min({TIME})",
        last_sale=f"max({TIME})",
    )


def _write_analysis_table(sales: DataFrame, results: ResultFolder) -> None:
    """Enrich and write the sales, deriving the scaling parameters and outlier fences from one frequency table."""
    customers = materialize_sized(_count_sales_by_customer(sales))
    counts = summarize(
        measure_values(sales, customers.frame),
        ["measure", "value"],
        weight="sum(weight)",
    )
    frequencies = build_measure_frequencies(results.write("measure_counts", counts))
    scaling_params, quartiles = run_concurrently(
        results.spark,
        lambda: results.write("scaling", compute_scaling_params(frequencies)),
        lambda: dict(
            frequencies.agg(
                quartiles=f"array({quantile(0.25)}, {quantile(0.75)})"
            ).collect()
        ),
    )
    fences = {name: Fences(*quartiles[name]) for name in (AMOUNT, DISCOUNT)}
    # Joining the purchase frequency may require a full shuffle, so it is done only for this write.
    enriched_sales = _with_frequency(
        sales.withColumn(IS_OUTLIER, expr(is_outlier_expr(fences))), customers
    )
    outlier_metrics = Observation()
    observed_sales = enriched_sales.select(ROW_NO, *PREPARED_COLUMNS).observe(
        outlier_metrics, *to_named_columns(lines=outlier_counts_expr(fences))
    )
    results.write("sales", standardize_measures(observed_sales, scaling_params))
    report = create_local_dataframe(
        results.spark,
        outlier_metrics.get["lines"],
        count_outliers(sales, fences).schema,
    )
    results.write("outliers", report.drop("n"))


def run_preprocessing(raw_sales: DataFrame, results: ResultFolder) -> None:
    """Write the prepared ``sales``, the preprocessing summary tables, and two pre-aggregated count tables.

    Downstream stages read ``measure_counts`` and ``amount_counts`` instead of the sales wherever possible.
    """
    columns = [name for name in PREPARED_COLUMNS if name not in (FREQUENCY, IS_OUTLIER)]
    preprocessed = _prepare_cleaned(
        clean_and_count(raw_sales, materialize, results), columns
    )

    def write_amounts_and_count_by_channel() -> DataFrame:
        amounts = results.write("amount_counts", amount_counts(preprocessed.sales))
        return summarize(amounts, [CHANNEL], n_rows="sum(weight)")

    run_concurrently(
        results.spark,
        lambda: _write_analysis_table(preprocessed.sales, results),
        lambda: results.write_all(
            missingness=lambda: missingness(
                preprocessed.cleaned, preprocessed.discount_fill
            ),
            channels=write_amounts_and_count_by_channel,
            fills=lambda: create_local_dataframe(
                results.spark, [(preprocessed.discount_fill,)], "discount_fill double"
            ),
        ),
    )
