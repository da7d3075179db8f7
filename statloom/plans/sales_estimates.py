"""Jobs that estimate the distribution of reported sales from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.numbers import nan_to_null
from statloom.functions.sketches import approx_distinct
from statloom.operators import approximate
from statloom.operators.prepare import drop_missing, cast_and_drop_invalid
from statloom.plans.registry import job
from statloom.plans.reports import SALES, read_reports
from statloom.workspace import store


def _read_dated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_and_drop_invalid(read_reports(spark, data_dir), {"sale_date": "date"})


@job
def approx_five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the range, quartiles and interquartile range of sales within a rank error of 5%."""
    return approximate.five_number_summary(
        read_reports(spark, data_dir), SALES, rank_error=0.05
    )


@job
def approx_weekday_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quartiles by weekday and promotion within a rank error of 0.01%."""
    group_cols = ["day_of_week", "promo"]
    reports = drop_missing(read_reports(spark, data_dir), group_cols)
    return approximate.sketched_quantiles(
        reports, SALES, by=group_cols, rank_error=0.0001
    )


@job
def sampled_quartiles(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate sales quartiles from a reproducible 10% sample of the reports."""
    reports = read_reports(spark, data_dir)
    return approximate.sampled_quantiles(
        reports, SALES, ["row_id"], fraction=0.1, seed=seed
    )


@job
def approx_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each report's sales percentile rank within 0.01, without a shuffle."""
    ranked = approximate.with_percentile_ranks(
        read_reports(spark, data_dir), SALES, error=0.01
    )
    return ranked.select("row_id", "percentile_rank")


@job
def approx_daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stores and distinct sales values per day."""
    return (
        _read_dated_reports(spark, data_dir)
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("total_rows"),
            approx_distinct("store_id").alias("approx_stores"),
            approx_distinct(nan_to_null(SALES)).alias("approx_amounts"),
        )
    )


@job
def monthly_summary_rollup(
    spark: SparkSession, data_dir: str, summary_folder: str | None = None
) -> DataFrame:
    """Persist mergeable daily sales summaries and roll them up by month without a source rescan."""
    daily_summaries = approximate.mergeable_summaries(
        _read_dated_reports(spark, data_dir), SALES, ["sale_date"]
    )
    persisted = store(daily_summaries, summary_folder)
    with_month = persisted.withColumn(
        "sale_month", F.date_format("sale_date", "yyyy-MM")
    )
    return approximate.merge_summaries(with_month, ["sale_month"])
