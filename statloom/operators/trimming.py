"""Iteratively remove outliers until none remain.

The IQR and z-score rules only trim the tails, so the remaining values always form a contiguous
range. The state between iterations is therefore a pair of bounds rather than a table.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.numbers import clamp
from statloom.operators.distribution import (
    CUMULATIVE,
    FREQUENCY,
    TOTAL,
    VALUE,
    cumulative_counts,
)
from statloom.operators.joins import lookup_join, with_totals
from statloom.operators.outliers import IQR_MULTIPLIER, compute_fences
from statloom.operators.prepare import (
    filter_finite_rows,
    create_local_dataframe,
    union_all,
)
from statloom.workspace import checkpoint, store

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4

# Conservative bound on the relative rounding error of a standard deviation.
_ROUNDING_TOLERANCE = 1e-10

_IQR_LOG_SCHEMA = (
    "round_no int, n bigint, mean double, q1 double, q3 double, removed bigint"
)


class _IqrPassResult(NamedTuple):
    """Quartiles, updated bounds and outlier totals from one IQR pass over ``n`` values."""

    n: int
    q1: float
    q3: float
    low: float
    high: float
    removed: int
    removed_below: int
    removed_total: float


def trim_by_iqr(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Apply the IQR rule until no outliers remain, and return one log row per pass.

    Each row has the count, mean and exact quartiles at the start of the pass, and the number of
    values removed. The sorted frequency table is materialised once. Each pass then reads only the
    parts of that table that contain its two quartiles and its outliers.
    """
    value, frequency = F.col(VALUE), F.col(FREQUENCY)
    counts = store(
        cumulative_counts(df, column)
        .withColumnRenamed(CUMULATIVE, "last")
        .withColumn("first", F.col("last") - frequency + 1)
    )
    first_row = counts.first()
    n = first_row[TOTAL] if first_row else 0
    passes = []
    rank_offset = 0
    low = -math.inf
    high = math.inf
    while n:
        result = _run_iqr_pass(counts, n, rank_offset, low, high, multiplier)
        passes.append(result)
        if not result.removed:
            break
        n = n - result.removed
        rank_offset = rank_offset + result.removed_below
        low, high = result.low, result.high

    # Rebuild each pass's sum by adding outliers back; subtracting a huge one would lose precision.
    [total] = (
        counts.filter(value.between(low, high)).agg(F.sum(frequency * value)).first()
    )
    log_rows = []
    for round_no, result in reversed(list(enumerate(passes, start=1))):
        total += result.removed_total
        log_rows.insert(
            0,
            (
                round_no,
                result.n,
                total / result.n,
                result.q1,
                result.q3,
                result.removed,
            ),
        )
    return create_local_dataframe(df.sparkSession, log_rows, _IQR_LOG_SCHEMA)


def _run_iqr_pass(
    counts: DataFrame,
    n: int,
    rank_offset: int,
    low: float,
    high: float,
    multiplier: float,
) -> _IqrPassResult:
    """Run one IQR pass over the ``n`` values between ``low`` and ``high``.

    ``rank_offset`` is the number of values already removed from the lower tail.
    """
    value, frequency = F.col(VALUE), F.col(FREQUENCY)
    ranks = [F.lit(rank_offset + (quartile * n + 3) // 4) for quartile in (1, 3)]
    is_q1, is_q3 = (rank.between(F.col("first"), F.col("last")) for rank in ranks)
    quartiles = [row[VALUE] for row in counts.filter(is_q1 | is_q3).collect()]
    q1, q3 = min(quartiles), max(quartiles)
    lower, upper = compute_fences(q1, q3, multiplier).values()
    outliers = counts.filter(value.between(low, high) & ~value.between(lower, upper))
    terms = frequency, F.when(value < lower, frequency), frequency * value
    outlier_totals = outliers.agg(
        *[F.zeroifnull(F.sum(term)) for term in terms]
    ).first()
    return _IqrPassResult(n, q1, q3, max(low, lower), min(high, upper), *outlier_totals)


def trim_by_zscores(
    df: DataFrame, column: str, by: Sequence[str] = (), threshold: float = 3.0
) -> DataFrame:
    """Iteratively remove values whose absolute z-score within their group exceeds ``threshold``.

    Returns one row per group: the number of ``rounds`` that removed values, the ``kept`` and
    ``removed`` counts, and the ``mean`` and ``stddev_samp`` of the remaining values. Z-scores use
    the sample standard deviation. Values at the threshold, within rounding tolerance, are kept.

    All groups use the same code path regardless of size. Each pass aggregates the frequency table
    once, then filters out the outliers and the converged groups.
    """
    if threshold < 1:
        raise ValueError(f"A limit of {threshold} deviations could remove every value.")
    mean, is_precise = F.col("mean"), F.col("precise")
    margin = threshold * (1 + _ROUNDING_TOLERANCE) * F.col(
        "stddev_samp"
    ) + sys.float_info.epsilon * F.abs(mean)
    has_variance = F.nanvl(F.zeroifnull("stddev_samp"), F.lit(0.0)) > 0
    has_outliers = has_variance & (
        (F.col("low") < mean - margin) | (F.col("high") > mean + margin)
    )

    counts = (
        filter_finite_rows(df, column).groupBy(*by, F.col(column).alias(VALUE)).count()
    )
    initial_state = {
        "rounds": F.lit(0),
        "n": F.lit(None).cast("long"),
        "centre": F.lit(0.0),
    }
    active_counts = checkpoint(counts).withColumns(initial_state)
    converged = []
    while True:
        group_stats = checkpoint(_weighted_moments(active_counts, by))
        converged.append(group_stats.filter(is_precise & ~has_outliers))
        # Groups with an imprecise stddev keep their bounds and are re-centred on their mean.
        bounds = group_stats.filter(~is_precise | has_outliers).select(
            *by,
            "n",
            (F.col("rounds") + is_precise.cast("int")).alias("rounds"),
            mean.alias("centre"),
            F.greatest("low", F.when(is_precise, mean - margin)).alias("low"),
            F.least("high", F.when(is_precise, mean + margin)).alias("high"),
        )
        if bounds.isEmpty():
            break
        remaining = active_counts.select(*counts.columns)
        remaining = (
            lookup_join(remaining, bounds, by, "n", "inner")
            if by
            else with_totals(remaining, bounds)
        )
        in_bounds = F.col(VALUE).between(F.col("low"), F.col("high"))
        active_counts = store(remaining.filter(in_bounds).drop("low", "high"))
    removed_count = (F.col("n") - F.col("kept")).alias("removed")
    return union_all(converged).select(
        *by, "rounds", "kept", removed_count, "mean", "stddev_samp"
    )


def _weighted_moments(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's weighted mean and stddev from values shifted by its ``centre``.

    ``precise`` is false if the centre is so far from the mean that cancellation loses most digits.
    """
    offset = F.col(VALUE) - F.col("centre")
    weight = F.col("count")
    n = F.sum(weight)
    shifted_sum = F.sum(weight * offset)
    shifted_sum_sq = F.sum(weight * offset * offset)
    low, high = F.min(VALUE), F.max(VALUE)
    m2 = F.when(low < high, shifted_sum_sq - shifted_sum * shifted_sum / n).otherwise(
        0.0
    )
    return counts.groupBy(*by).agg(
        F.max("rounds").alias("rounds"),
        F.coalesce(F.max("n"), n).alias("n"),
        n.alias("kept"),
        clamp(F.max("centre") + shifted_sum / n, low, high).alias("mean"),
        F.sqrt(F.try_divide(m2, n - 1)).alias("stddev_samp"),
        low.alias("low"),
        high.alias("high"),
        ((low == high) | (m2 >= shifted_sum_sq * _CANCELLATION_THRESHOLD)).alias(
            "precise"
        ),
    )
