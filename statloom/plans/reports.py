"""Jobs that clean and summarise the daily store reports. Resent reports are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.mergeable import quadratic_mean, share_below
from statloom.operators import frequency, prepare, summary
from statloom.operators.ordering import top_n_rows
from statloom.plans.registry import job
from statloom.sources.tables import read_table

SALES = "sales_amount"

# Daily sales threshold for the share_below aggregate.
SALES_LIMIT = 8000.0


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all store reports."""
    return read_table(spark, data_dir, "store_days")


def read_store_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports with a non-null ``store_id``."""
    return read_reports(spark, data_dir).filter(F.col("store_id").isNotNull())


@job
def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports containing NULL or NaN. Empty strings and extreme values are kept."""
    return prepare.drop_missing(read_reports(spark, data_dir).drop("received_at"))


@job
def fill_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NULL and NaN with 0 in every numeric column of the reports."""
    return prepare.fill_missing(read_reports(spark, data_dir).drop("received_at"))


@job
def preview_largest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five reports by finite sales, breaking ties by lowest ``row_id``."""
    reports = read_reports(spark, data_dir).select(
        "row_id", "store_id", "sale_date", SALES
    )
    return top_n_rows(
        prepare.filter_finite_rows(reports, SALES), [F.desc(SALES), "row_id"], 5
    )


@job
def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, variance and range of each data column."""
    return summary.describe(read_reports(spark, data_dir).drop("row_id", "received_at"))


@job
def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, non-missing values and distinct values of each report column."""
    return summary.distinct_counts(read_reports(spark, data_dir))


@job
def store_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales counts, range, sum, mean, standard deviation and variance per store."""
    excluded = ("approx_distinct", "quadratic_mean")
    statistics = [name for name in summary.STATISTICS if name not in excluded]
    reports = read_store_reports(spark, data_dir)
    return summary.summary_statistics(reports, SALES, statistics, ["store_id"])


@job
def store_custom_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, quadratic mean and fraction below ``SALES_LIMIT`` of each store's sales."""
    custom_aggs = {
        "quadratic_mean": quadratic_mean,
        "share_below": lambda sales: share_below(sales, F.lit(SALES_LIMIT)),
    }
    reports = read_store_reports(spark, data_dir)
    return summary.summary_statistics(
        reports, SALES, ["n", "mean"], ["store_id"], custom_aggs
    )


@job
def sales_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per sales value, grouping missing values into a single row."""
    return frequency.value_counts(read_reports(spark, data_dir), SALES)


@job
def count_of_sales_values(
    spark: SparkSession,
    data_dir: str,
    texts: tuple[str, ...] = ("934.0", "934", "0", "-0.001", "abc"),
) -> DataFrame:
    """Count occurrences of the requested sales values, given as raw user input strings."""
    return frequency.count_requested_values(read_reports(spark, data_dir), SALES, texts)


@job
def top_sales_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent sales values. The first is the mode."""
    return frequency.top_values(read_reports(spark, data_dir), SALES, 5)


@job
def store_customer_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's most frequent customer count on the days it was open."""
    open_days = read_store_reports(spark, data_dir).filter(F.col("is_open") == 1)
    return frequency.mode(open_days, "customer_count", ["store_id"])


@job
def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values with support above 40% in each measure and flag column."""
    reports = read_reports(spark, data_dir).drop(
        "row_id", "store_id", "sale_date", "received_at"
    )
    return frequency.frequent_values(reports, reports.columns, support=0.4)


@job
def frequent_item_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales and customer values above 40% and 1% support. May include false positives."""
    columns = [SALES, "customer_count"]
    supports = [0.4, 0.01]
    return frequency.frequent_candidates(
        read_reports(spark, data_dir), columns, supports
    ).select(
        "column_name",
        F.round(F.col("support") * 100).cast("int").alias("support_pct"),
        F.col("number_value").alias("candidate"),
    )
