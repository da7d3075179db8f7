"""Streaming jobs that process all available data in a table and return the current result.

Given a ``state_folder``, a job resumes from its checkpoint and reads only new files. Without one,
it starts with empty state in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.prepare import cast_and_drop_invalid
from statloom.plans.income import GENDER_COUNT_COLUMNS
from statloom.plans.measurements import BEFORE_COLUMN
from statloom.plans.registry import job
from statloom.plans.reports import SALES_LIMIT, read_reports
from statloom.sources.tables import read_table, stream_table
from statloom.streaming.exports import ExportIngest, OutlierAlerts
from statloom.streaming.inference import AgeGenderIndependence, BootstrapMean
from statloom.streaming.quotes import IndexCorrelation
from statloom.streaming.reports import CustomerFrequencies, DailySales, StoreMoments
from statloom.workspace import new_scratch_path


@job
def stream_export_ingest(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Ingest each export line exactly once into a typed table and quarantine invalid lines."""
    query = ExportIngest(
        spark, state_folder or new_scratch_path(spark, "export-ingest")
    )
    return query.catch_up(stream_table(spark, data_dir, "store_export_lines"))


@job
def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Emit an alert for each export line with sales outside its store's outlier fences."""
    folder = state_folder or new_scratch_path(spark, "outlier-alerts")
    query = OutlierAlerts(spark, folder, history=read_reports(spark, data_dir))
    return query.catch_up(stream_table(spark, data_dir, "store_export_lines"))


@job
def stream_store_moments(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Maintain the running count, mean, variance, quadratic mean and range of sales per store."""
    query = StoreMoments(
        spark, state_folder or new_scratch_path(spark, "running-store-moments")
    )
    return query.catch_up(stream_table(spark, data_dir, "store_days"))


@job
def stream_daily_cdf(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Maintain daily mean sales and the fraction below 8000, including late-arriving reports."""
    query = DailySales(
        spark, state_folder or new_scratch_path(spark, "daily-sales"), SALES_LIMIT
    )
    return query.catch_up(stream_table(spark, data_dir, "store_days"))


@job
def stream_customer_pmf(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Incrementally update the frequencies, PMF and mode of the customer count."""
    query = CustomerFrequencies(
        spark, state_folder or new_scratch_path(spark, "customer-frequencies")
    )
    return query.catch_up(stream_table(spark, data_dir, "store_days"))


@job
def stream_independence_tests(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Incrementally update the chi-squared test of age band against gender per tax year."""
    folder = state_folder or new_scratch_path(spark, "age-by-gender")
    query = AgeGenderIndependence(spark, folder, GENDER_COUNT_COLUMNS)
    return query.catch_up(stream_table(spark, data_dir, "income_counts"))


@job
def stream_index_correlation(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Update each symbol's prices and its correlation with the index as quotes are revised."""
    folder = state_folder or new_scratch_path(spark, "index-correlation")
    query = IndexCorrelation(
        spark, folder, index=read_table(spark, data_dir, "index_quotes")
    )
    return query.catch_up(stream_table(spark, data_dir, "stock_quotes"))


@job
def stream_bootstrap_mean(
    spark: SparkSession, data_dir: str, state_folder: str | None = None, seed: int = 0
) -> DataFrame:
    """Update a 95% bootstrap confidence interval for the mean as measurements arrive."""
    folder = state_folder or new_scratch_path(spark, "bootstrap-mean")
    query = BootstrapMean(spark, folder, BEFORE_COLUMN, row_key="obs_id", seed=seed)
    samples = stream_table(spark, data_dir, "skewed_samples")
    return query.catch_up(cast_and_drop_invalid(samples, {BEFORE_COLUMN: "double"}))
