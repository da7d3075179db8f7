"""Partial aggregates for updating mean, variance and range without rescanning earlier rows.

A partial aggregate is a struct of ``n``, ``mean``, the sum of squared deviations ``m2``, ``low``
and ``high``. Merging uses the pairwise formula of Chan, Golub and LeVeque (1979), which, unlike a
sum of squares, is numerically stable for values far from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.aggregates import var_pop
from statloom.functions.numbers import ColumnOrName, clamp

MOMENTS_TYPE = "struct<n: bigint, mean: double, m2: double, low: double, high: double>"


def _moments_struct(
    n: Column, mean: Column, m2: Column, low: Column, high: Column
) -> Column:
    return F.struct(n, clamp(mean, low, high), m2, low, high).cast(MOMENTS_TYPE)


def partial_moments(x: ColumnOrName) -> Column:
    """Aggregate a column into a struct of partial moments."""
    return _moments_struct(
        F.count(x), F.avg(x), F.count(x) * var_pop(x), F.min(x), F.max(x)
    )


def merge_moments(a: Column, b: Column) -> Column:
    """Merge two partial aggregates, either of which may be NULL."""
    n, delta = a["n"] + b["n"], b["mean"] - a["mean"]
    merged = _moments_struct(
        n,
        a["mean"] + delta * (b["n"] / n),
        a["m2"] + b["m2"] + delta * delta * a["n"] * (b["n"] / n),
        F.least(a["low"], b["low"]),
        F.greatest(a["high"], b["high"]),
    )
    return F.when((a["n"] > 0) & (b["n"] > 0), merged).when(a["n"] > 0, a).otherwise(b)


def finalize_moments(moments: Column) -> list[Column]:
    """Compute the mean, sample variance, quadratic mean, min and max from a partial aggregate."""
    n = moments["n"]
    mean = moments["mean"]
    m2 = moments["m2"]
    return [
        mean.alias("mean"),
        F.try_divide(m2, n - 1).alias("var_samp"),
        F.sqrt(mean * mean + F.try_divide(m2, n)).alias("quadratic_mean"),
        moments["low"].alias("min_value"),
        moments["high"].alias("max_value"),
    ]
