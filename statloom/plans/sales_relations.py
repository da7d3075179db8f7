"""Jobs that measure association in store reports: correlations, hypothesis tests, effect sizes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import contingency
from statloom.operators.bootstrap import bootstrap_difference
from statloom.operators.buckets import with_buckets, with_equal_width_buckets
from statloom.operators.correlation import correlation_statistics
from statloom.operators.correlation_matrix import (
    correlation_matrix,
    rank_correlation_matrix,
)
from statloom.operators.effect_size import effect_sizes, trimmed_effect_size
from statloom.operators.resampling import resample
from statloom.plans.registry import job
from statloom.plans.reports import SALES, read_reports, read_store_reports

MEASURES = (SALES, "customer_count", "day_of_week", "is_open", "promo")
COVARIATES = ("day_of_week", "is_open", "promo", "state_holiday", "school_holiday")

# Bucket boundaries for sales reporting. The lowest bucket holds refunds (negative sales).
SALES_BANDS = (
    -math.inf,
    0.0,
    2000.0,
    4000.0,
    6000.0,
    8000.0,
    12000.0,
    20000.0,
    math.inf,
)


def _promo_and_regular_filters() -> tuple[Column, Column]:
    return F.col("promo") == 1, F.col("promo") == 0


@job
def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlation and sample and population covariance for each measure pair."""
    return correlation_matrix(read_reports(spark, data_dir), MEASURES)


@job
def measure_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rank correlation for each pair of store measures."""
    return rank_correlation_matrix(read_reports(spark, data_dir), MEASURES)


@job
def store_sales_customer_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations and covariance of sales and customers per store."""
    reports = read_store_reports(spark, data_dir)
    stats = correlation_statistics(reports, SALES, "customer_count", ["store_id"])
    return stats.select("store_id", "n", "pearson", "spearman", "covar_samp")


@job
def store_holiday_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of independence between store and school holiday."""
    columns = "store_id", "school_holiday"
    cell_counts = contingency.count_cells(read_reports(spark, data_dir), *columns)
    return contingency.independence_test(cell_counts, *columns).drop("applicable")


@job
def promo_sales_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate fixed sales buckets by promotion, with observed and expected counts."""
    reports = read_reports(spark, data_dir).filter(F.col("promo").isin(0, 1))
    bucketed = with_buckets(reports, SALES, SALES_BANDS, "band")
    cell_counts = contingency.count_cells(bucketed, "band", "promo")
    return contingency.with_margins(
        cell_counts, "band", "promo", max_cells=2 * len(SALES_BANDS)
    )


@job
def covariate_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test calendar and promotion columns for association with sales in six equal-width buckets."""
    bucketed = with_equal_width_buckets(read_reports(spark, data_dir), SALES, buckets=6)
    return contingency.screen_covariates(bucketed, "bucket", COVARIATES)


@job
def promo_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of promotions on sales and customer count with Cohen's d."""
    reports = read_reports(spark, data_dir)
    return effect_sizes(
        reports, [SALES, "customer_count"], *_promo_and_regular_filters()
    )


@job
def store_promo_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each store's promotion effect on open days, after removing the store's outliers."""
    open_days = read_store_reports(spark, data_dir).filter(F.col("is_open") == 1)
    effects = trimmed_effect_size(
        open_days, SALES, *_promo_and_regular_filters(), by=["store_id"]
    )
    return effects.drop("cohens_d_dof")


@job
def bootstrap_promo_lift(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap the lift in mean sales from promotions and test its significance."""
    promo_reports, regular_reports = map(
        read_reports(spark, data_dir).where, _promo_and_regular_filters()
    )
    lift = bootstrap_difference(regular_reports, SALES, promo_reports, SALES, seed=seed)
    renames = {"n1": "n_regular", "n2": "n_promo", "estimate": "difference"}
    return lift.select(
        *renames, "ci_lower", "ci_upper", "reject_h0"
    ).withColumnsRenamed(renames)


@job
def resample_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Reproducibly resample the reports with replacement, with the same expected row count."""
    resampled = resample(read_reports(spark, data_dir), ["row_id"], seed)
    return resampled.select("row_id", "copy_no", "store_id", "customer_count")
