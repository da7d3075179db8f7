"""Jobs that compute exact sales distribution statistics: quantiles, ranks and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.distribution import compare_ecdfs, ecdf, percentiles
from statloom.operators.outliers import compute_box_plot_stats, find_outliers
from statloom.operators.ranks import with_average_ranks
from statloom.operators.trimming import trim_by_iqr, trim_by_zscores
from statloom.plans.registry import job
from statloom.plans.reports import SALES, read_reports, read_store_reports


@job
def sales_exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 101 exact sales percentiles, from the minimum to the maximum."""
    return percentiles(read_reports(spark, data_dir), SALES)


@job
def sales_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical PMF and CDF at every observed sales value."""
    return ecdf(read_reports(spark, data_dir), SALES)


@job
def promo_ecdf_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ECDFs of promotion and regular days at every sales value."""
    sample_filters = {
        "ecdf_regular": F.col("promo") == 0,
        "ecdf_promo": F.col("promo") == 1,
    }
    return compare_ecdfs(read_reports(spark, data_dir), SALES, sample_filters)


@job
def sales_average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reports globally by sales, assigning ties their average rank."""
    reports = read_reports(spark, data_dir).select("row_id", SALES)
    return with_average_ranks(reports, {SALES: "average_rank"}).drop(SALES)


@job
def quantile_fence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extreme sales outliers using fences based on the 10% and 90% quantiles."""
    return find_outliers(
        read_reports(spark, data_dir).select("row_id", SALES), SALES, share=0.1
    )


@job
def store_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales box plots per store: quartiles, whiskers, and low and high outlier counts."""
    return compute_box_plot_stats(
        read_store_reports(spark, data_dir), SALES, ["store_id"]
    )


@job
def repeated_iqr_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove IQR outliers from sales until none remain, returning statistics per iteration."""
    return trim_by_iqr(read_reports(spark, data_dir), SALES)


@job
def repeated_zscore_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales mean and standard deviation after iteratively trimming |z| > 3."""
    return trim_by_zscores(read_store_reports(spark, data_dir), SALES, ["store_id"])
