"""Streaming jobs that run until all available input has been processed.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstats.sources.tables import FEED, SALES, UPLOADS
from tillstats.storage.results import ResultFolder
from tillstats.streaming.feed import ChannelSeries, StoreDailyTotals, StoreMoments
from tillstats.streaming.monitoring import CustomerFrequency, ModelErrors, OutlierAlerts
from tillstats.streaming.uploads import StoreFileTotals


def stream_store_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain totals from the current file for each store and day as files arrive or are resent."""
    path = ResultFolder.for_job(spark, "stream_store_files", output_dir).path
    return StoreFileTotals(spark, path).catch_up(UPLOADS.stream(spark, data_dir))


def stream_store_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed by store and day. Sales past the one-day grace period are counted and written separately."""
    path = ResultFolder.for_job(spark, "stream_store_daily_totals", output_dir).path
    return StoreDailyTotals(spark, path).catch_up(FEED.stream(spark, data_dir))


def stream_channel_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a gap-filled daily series per channel from the feed, updating it for late-arriving sales."""
    path = ResultFolder.for_job(spark, "stream_channel_series", output_dir).path
    return ChannelSeries(spark, path).catch_up(FEED.stream(spark, data_dir))


def stream_store_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running descriptive statistics of sale amounts per store from the feed."""
    path = ResultFolder.for_job(spark, "stream_store_moments", output_dir).path
    return StoreMoments(spark, path).catch_up(FEED.stream(spark, data_dir))


def stream_customer_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's purchase frequency and mean discount from the feed, with the history as initial state."""
    path = ResultFolder.for_job(spark, "stream_customer_frequency", output_dir).path
    return CustomerFrequency(SALES.read(spark, data_dir), path).catch_up(
        FEED.stream(spark, data_dir)
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming sale whose amount or discount is outside the historical outlier bounds."""
    path = ResultFolder.for_job(spark, "stream_outlier_alerts", output_dir).path
    return OutlierAlerts(SALES.read(spark, data_dir), path).catch_up(
        FEED.stream(spark, data_dir)
    )


def stream_model_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily errors on incoming sales to detect drift in the saved amount model trained on the history."""
    path = ResultFolder.for_job(spark, "stream_model_errors", output_dir).path
    return ModelErrors(SALES.read(spark, data_dir), path).catch_up(
        FEED.stream(spark, data_dir)
    )
