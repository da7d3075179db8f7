"""Outlier detection with Tukey's fences: values strictly outside the fences are outliers.

The fences lie ``reach`` times the interquantile range below the lower quantile and above the upper
quantile. Missing and infinite values are never outliers.
"""

from collections.abc import Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.numbers import to_exact_fraction, finite
from statloom.operators.approximate import sketched_quantiles
from statloom.operators.distribution import (
    CUMULATIVE,
    FREQUENCY,
    QUARTILES,
    TOTAL,
    VALUE,
    quantile_aggregate,
    exact_quantiles,
    finite_counts,
    quantiles_from_counts,
)
from statloom.operators.joins import by_group_size, lookup_join, with_totals
from statloom.operators.ordering import running_totals
from statloom.operators.prepare import create_local_dataframe, check_column_conflicts
from statloom.workspace import checkpoint

IQR_MULTIPLIER = 1.5
FENCES = ("lower_fence", "upper_fence")

_GROUP_VALUES = "__group_values"
_SUMMARY_SCHEMA = (
    "q1 double, q3 double, lower_fence double, upper_fence double, total_rows bigint, "
    "outlier_rows bigint"
)

Number = TypeVar("Number", float, Column)


def compute_fences(
    lower: Number, upper: Number, reach: float = IQR_MULTIPLIER
) -> dict[str, Number]:
    """Compute the lower and upper fences from two quantiles, given as numbers or columns."""
    margin = reach * (upper - lower)
    return dict(zip(FENCES, (lower - margin, upper + margin)))


def is_outlier(column: str) -> Column:
    """Return whether the value lies outside the row's ``lower_fence`` and ``upper_fence``."""
    return ~finite(column).between(*map(F.col, FENCES))


def compute_exact_fences(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    share: float = 0.25,
    reach: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute each group's count ``n`` and fences from the ``share`` and ``1 - share`` quantiles."""
    if not 0 <= share <= 0.5:
        raise ValueError(
            f"The lower quantile must lie between 0 and 0.5, not at {share}."
        )
    probabilities = {"lower": share, "upper": 1 - to_exact_fraction(share)}
    fences = compute_fences(F.col("lower"), F.col("upper"), reach)
    return (
        exact_quantiles(df, column, probabilities, by)
        .withColumns(fences)
        .drop(*probabilities)
    )


def with_fences(df: DataFrame, fences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join each group's fences onto its rows. ``fences`` should be stored or checkpointed."""
    if not by:
        return with_totals(df, fences.drop("n"))
    lookup = fences.withColumnRenamed("n", _GROUP_VALUES)
    return lookup_join(df.drop(*FENCES), lookup, by, _GROUP_VALUES).drop(_GROUP_VALUES)


def find_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    share: float = 0.25,
    reach: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return each group's outlier rows, along with its fences from ``compute_exact_fences``."""
    fences = checkpoint(compute_exact_fences(df, column, by, share, reach))
    return with_fences(df, fences, by).filter(is_outlier(column))


class OutlierReport(NamedTuple):
    """Outlier rows and a single-row summary, which is present even if there are no outliers."""

    outliers: DataFrame
    summary: DataFrame


def build_outlier_report(
    df: DataFrame,
    column: str,
    rank_error: float = 0.0001,
    reach: float = IQR_MULTIPLIER,
) -> OutlierReport:
    """Find outliers without sorting, using fences based on approximate quartiles.

    The summary contains ``q1``, ``q3``, the fences, ``total_rows`` and ``outlier_rows``.
    """
    quartiles = sketched_quantiles(
        df, column, {"q1": 0.25, "q3": 0.75}, rank_error=rank_error
    )
    # Sketch results depend on merge order. Collect once to keep outliers and summary consistent.
    _, q1, q3 = quartiles.first()
    fences = (None, None) if q1 is None else compute_fences(q1, q3, reach).values()
    outliers = checkpoint(df.filter(~finite(column).between(*fences)))
    summary = (q1, q3, *fences, df.count(), outliers.count())
    return OutlierReport(
        outliers, create_local_dataframe(df.sparkSession, [summary], _SUMMARY_SCHEMA)
    )


def compute_box_plot_stats(
    df: DataFrame, column: str, by: Sequence[str] = (), reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each group's exact quartiles, whiskers, and low and high outlier counts.

    The whiskers are the minimum and maximum values within the fences. The input is scanned once to
    build a frequency table, from which all statistics are derived. A group is range-partitioned
    only if its distinct values do not fit in one task, regardless of its row count.
    """
    value, frequency = F.col(VALUE), F.col(FREQUENCY)
    inlier_value = F.when(~is_outlier(VALUE), value)
    aggregates = {
        "n": F.zeroifnull(F.sum(frequency)),
        **{name: F.max(name) for name in QUARTILES},
        "whisker_low": F.min(inlier_value),
        "whisker_high": F.max(inlier_value),
        "low_outliers": F.zeroifnull(
            F.sum(F.when(value < F.col("lower_fence"), frequency))
        ),
        "high_outliers": F.zeroifnull(
            F.sum(F.when(value > F.col("upper_fence"), frequency))
        ),
    }
    check_column_conflicts(by, [*aggregates, *FENCES])
    fences = compute_fences(F.col("q1"), F.col("q3"), reach)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]

    def summarize_small_groups(counts: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(VALUE)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            CUMULATIVE: F.sum(frequency).over(running_window),
            TOTAL: F.sum(frequency).over(full_window),
        }
        quartiles = {
            name: quantile_aggregate(p).over(full_window)
            for name, p in QUARTILES.items()
        }
        counts_with_fences = (
            counts.withColumns(sums).withColumns(quartiles).withColumns(fences)
        )
        return counts_with_fences.groupBy(*by).agg(*agg_exprs)

    def summarize_large_groups(counts: DataFrame) -> DataFrame:
        totals = running_totals(counts, VALUE, [FREQUENCY], by)
        group_fences = checkpoint(
            quantiles_from_counts(totals, QUARTILES, by).withColumns(fences)
        )
        return with_fences(counts, group_fences, by).groupBy(*by).agg(*agg_exprs)

    all_counts = checkpoint(finite_counts(df, column, by))
    return by_group_size(
        all_counts, by, small=summarize_small_groups, large=summarize_large_groups
    )
