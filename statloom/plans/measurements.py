"""Jobs on skewed measurements, where a normal approximation is unreliable.

Bootstrap results are deterministic for a given seed, regardless of row order or partitioning.
If ``table`` is given, the job reads that catalog table instead of ``skewed_samples``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions import mergeable
from statloom.functions.mergeable import Statistic
from statloom.operators import bootstrap
from statloom.operators.effect_size import effect_size_between
from statloom.operators.prepare import drop_missing, cast_and_drop_invalid
from statloom.operators.resampling import (
    ORIGINAL,
    bootstrap_distribution,
    quantile_distribution,
)
from statloom.plans.registry import job
from statloom.sources.tables import read_catalog_table

BEFORE_COLUMN = "value_a"
AFTER_COLUMN = "value_b"

# Population mean under the null hypothesis.
EXPECTED_MEAN = 30.0

_CI_COLUMNS = ("ci_lower", "ci_upper")


def _read_measurements(
    spark: SparkSession, data_dir: str, *columns: str, table: str | None = None
) -> DataFrame:
    """Read the measurements, cast ``columns`` to double and drop invalid rows."""
    samples = read_catalog_table(spark, data_dir, "skewed_samples", table)
    return cast_and_drop_invalid(samples, dict.fromkeys(columns, "double"))


def _read_series(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return drop_missing(_read_measurements(spark, data_dir, column), ["series_id"])


def _select_one_tailed_columns(results: DataFrame, *keys: str) -> DataFrame:
    renames = {"n1": "n_a", "n2": "n_b", "estimate": "difference"}
    return results.select(
        *keys, *renames, "ci_lower", "second_is_greater"
    ).withColumnsRenamed(renames)


@job
def bootstrap_mean_test(
    spark: SparkSession,
    data_dir: str,
    statistic: Statistic = mergeable.mean,
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
    table: str | None = None,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the pre-change mean, and test whether it is 30."""
    measurements = _read_measurements(spark, data_dir, BEFORE_COLUMN, table=table)
    result = bootstrap.bootstrap_test(
        measurements,
        BEFORE_COLUMN,
        EXPECTED_MEAN,
        statistic,
        replicates=replicates,
        tail=tail,
        seed=seed,
    )
    return result.select(
        "n", F.col("estimate").alias("mean"), *_CI_COLUMNS, "reject_h0"
    )


@job
def bootstrap_series_tests(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run a bootstrap test for each series, with the null hypothesis that its mean is 30."""
    series = _read_series(spark, data_dir, BEFORE_COLUMN)
    results = bootstrap.bootstrap_test(
        series, BEFORE_COLUMN, EXPECTED_MEAN, by=["series_id"], seed=seed
    )
    return results.select(
        "series_id", "n", F.col("estimate").alias("mean"), *_CI_COLUMNS, "reject_h0"
    )


@job
def bootstrap_one_tailed_test(
    spark: SparkSession,
    data_dir: str,
    statistic: Statistic = mergeable.mean,
    replicates: int = 1000,
    tail: float = 0.05,
    seed: int = 0,
    table: str | None = None,
) -> DataFrame:
    """Test at the 5% significance level whether the mean increased after the change."""
    before = _read_measurements(spark, data_dir, BEFORE_COLUMN, table=table)
    after = _read_measurements(spark, data_dir, AFTER_COLUMN, table=table)
    result = bootstrap.bootstrap_difference(
        before,
        BEFORE_COLUMN,
        after,
        AFTER_COLUMN,
        statistic,
        replicates=replicates,
        tail=tail,
        seed=seed,
    )
    return _select_one_tailed_columns(result)


@job
def bootstrap_self_comparison(
    spark: SparkSession,
    data_dir: str,
    statistic: Statistic = mergeable.mean,
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
    table: str | None = None,
) -> DataFrame:
    """Compare a column with itself (an A/A test) to show the difference due to sampling noise."""
    df = _read_measurements(spark, data_dir, BEFORE_COLUMN, table=table)
    result = bootstrap.bootstrap_difference(
        df,
        BEFORE_COLUMN,
        df,
        BEFORE_COLUMN,
        statistic,
        replicates=replicates,
        tail=tail,
        seed=seed,
    )
    return result.select(F.col("n1").alias("n"), *_CI_COLUMNS, "second_is_greater")


@job
def bootstrap_mean_distribution(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the sample size and mean of each of 1000 bootstrap replicates."""
    measurements = _read_measurements(spark, data_dir, BEFORE_COLUMN)
    means = bootstrap_distribution(
        measurements, [BEFORE_COLUMN], {"mean": mergeable.mean}, seed=seed
    )
    return means.filter(F.col("replicate") != ORIGINAL)


@job
def bootstrap_median_interval(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the median, using each replicate's exact median."""
    df = _read_measurements(spark, data_dir, BEFORE_COLUMN)
    interval = bootstrap.percentile_intervals(
        quantile_distribution(df, BEFORE_COLUMN, 0.5, seed=seed)
    )
    return interval.select("n", F.col("estimate").alias("median_value"), *_CI_COLUMNS)


@job
def bootstrap_custom_statistics(
    spark: SparkSession,
    data_dir: str,
    statistics: Mapping[str, Statistic] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for custom statistics.

    A statistic is any function that maps a column to a Spark aggregate expression. The defaults
    are the quadratic mean and the variance.
    """
    default_stats = {
        "quadratic_mean": mergeable.quadratic_mean,
        "variance": mergeable.variance,
    }
    df = _read_measurements(spark, data_dir, BEFORE_COLUMN)
    intervals = bootstrap.bootstrap_intervals(
        df, [BEFORE_COLUMN], statistics or default_stats, seed=seed
    )
    return intervals.drop("replicates")


@job
def bootstrap_correlation_interval(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the correlation of the before and after values."""
    df = _read_measurements(spark, data_dir, BEFORE_COLUMN, AFTER_COLUMN)
    statistics = {"pearson": mergeable.correlation}
    interval = bootstrap.bootstrap_intervals(
        df, [BEFORE_COLUMN, AFTER_COLUMN], statistics, seed=seed
    )
    return interval.select("n", F.col("estimate").alias("pearson"), *_CI_COLUMNS)


@job
def bootstrap_until_stable(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Add replicates in batches of 1000 until the confidence interval for the mean converges."""
    df = _read_measurements(spark, data_dir, BEFORE_COLUMN)
    return bootstrap.bootstrap_until_converged(df, BEFORE_COLUMN, seed=seed)


@job
def bootstrap_skewness_interval(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the skewness, to check whether it is significant."""
    df = _read_measurements(spark, data_dir, BEFORE_COLUMN)
    interval = bootstrap.bootstrap_intervals(
        df, [BEFORE_COLUMN], {"skewness": F.skewness}, seed=seed
    )
    return interval.select("n", F.col("estimate").alias("skewness"), *_CI_COLUMNS)


@job
def bootstrap_paired_change(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run a paired bootstrap test of whether the mean difference (after minus before) is 0.

    When the two columns are correlated, this has more power than resampling them independently.
    """
    pairs = _read_measurements(spark, data_dir, BEFORE_COLUMN, AFTER_COLUMN)
    differences = pairs.select(
        (F.col(AFTER_COLUMN) - F.col(BEFORE_COLUMN)).alias("change")
    )
    result = bootstrap.bootstrap_test(differences, "change", 0.0, seed=seed)
    return result.select(
        "n", F.col("estimate").alias("mean_change"), *_CI_COLUMNS, "reject_h0"
    )


@job
def bootstrap_series_differences(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Test at the 5% significance level whether each series' mean increased after the change."""
    before, after = (
        _read_series(spark, data_dir, column)
        for column in (BEFORE_COLUMN, AFTER_COLUMN)
    )
    results = bootstrap.bootstrap_difference(
        before,
        BEFORE_COLUMN,
        after,
        AFTER_COLUMN,
        by=["series_id"],
        tail=0.05,
        seed=seed,
    )
    return _select_one_tailed_columns(results, "series_id")


@job
def series_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's d (after minus before) for each series."""
    after, before = (
        _read_series(spark, data_dir, column)
        for column in (AFTER_COLUMN, BEFORE_COLUMN)
    )
    return effect_size_between(
        after, AFTER_COLUMN, before, BEFORE_COLUMN, ["series_id"]
    )
