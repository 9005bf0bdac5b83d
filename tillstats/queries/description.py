"""Exact and approximate descriptive statistics, and data for the exploratory charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tillstats.operators import sketches
from tillstats.operators.charts import compute_density_curve, compute_histogram
from tillstats.operators.contingency import crosstab
from tillstats.operators.descriptive import (
    rank_levels_by_count,
    compute_sample_statistics,
)
from tillstats.operators.outliers import compute_boxplot_statistics, count_outliers
from tillstats.operators.ranks import with_average_rank
from tillstats.plans.exploration import compute_amount_frequencies
from tillstats.plans.preprocessing import AGE_GROUP, with_age_group
from tillstats.queries import inputs
from tillstats.schema import (
    AGE,
    AMOUNT,
    CHANNEL,
    CUSTOMER,
    DAY,
    DISCOUNT,
    GENDER,
    RECEIPT,
    ROW_NO,
    SKU,
    STORE,
    TIME,
)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact percentiles for the six measures of the prepared sales."""
    return compute_sample_statistics(inputs.load_measure_frequencies(spark, data_dir))


def describe_amount_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact percentiles of the amount for every channel, store, gender and day."""
    sales = inputs.prepared(
        spark, data_dir, CHANNEL, STORE, GENDER, TIME, AMOUNT
    ).withColumn(DAY, to_date(TIME))
    return compute_sample_statistics(
        compute_amount_frequencies(sales, [CHANNEL, STORE, GENDER, DAY])
    )


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and rank of every channel, store, gender and product in the prepared sales."""
    dimensions = (CHANNEL, STORE, GENDER, SKU)
    return rank_levels_by_count(
        inputs.prepared(spark, data_dir, *dimensions), dimensions
    )


def channel_store_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate observed and expected sales counts by channel and store to show where they are associated."""
    return crosstab(inputs.prepared(spark, data_dir, CHANNEL, STORE), CHANNEL, STORE)


def amount_average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid sales by amount, both chain-wide and within each store. Ties get their average rank."""
    sales = inputs.valid(spark, data_dir, ROW_NO, STORE, AMOUNT)
    ranked_by_store = with_average_rank(sales, AMOUNT, [STORE]).selectExpr(
        *sales.columns, f"nvl2({STORE}, average_rank, NULL) AS store_rank"
    )
    return with_average_rank(ranked_by_store, AMOUNT, among=sales).select(
        *sales.columns, "average_rank", "tie_size", "store_rank"
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an automatically binned histogram for each measure, along with its mean and median."""
    return compute_histogram(inputs.load_measure_frequencies(spark, data_dir))


def measure_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed 200-point density curve for each non-constant measure."""
    return compute_density_curve(inputs.load_measure_frequencies(spark, data_dir))


def amount_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the amount by channel, by store and by age group."""
    sales = with_age_group(
        inputs.prepared(spark, data_dir, CHANNEL, STORE, AGE, AMOUNT)
    )
    return compute_boxplot_statistics(
        compute_amount_frequencies(sales, [CHANNEL, STORE, AGE_GROUP])
    )


def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles of valid sales, within 0.1% rank error, chain-wide, per store and per product."""
    sales = inputs.valid(spark, data_dir, STORE, SKU, AMOUNT)
    return sketches.estimate_percentiles(
        sales, AMOUNT, [STORE, SKU], [5, 25, 50, 75, 95]
    )


def approx_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier limits of valid sales from approximate quartiles, with exact counts of values outside them."""
    sales = inputs.valid(spark, data_dir, AMOUNT, DISCOUNT)
    outlier_counts = count_outliers(
        sales, sketches.estimate_fences(sales, sales.columns)
    )
    return outlier_counts.where(col("measure").isin(sales.columns)).drop("pct_outliers")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, receipts and products per store. The null store row covers the whole chain."""
    columns_by_alias = {"customers": CUSTOMER, "receipts": RECEIPT, "products": SKU}
    return sketches.estimate_distinct(
        inputs.valid(spark, data_dir, STORE, *columns_by_alias.values()),
        STORE,
        columns_by_alias,
    )
