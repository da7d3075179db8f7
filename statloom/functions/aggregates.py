"""Dispersion and correlation aggregates that are exact for constant input.

Merging partial moments gives a constant column a variance near 1e-30 instead of 0, and dividing
by it turns floating-point error into a spurious correlation or z-score. These aggregates
therefore detect constant columns by comparing the minimum and maximum. They ignore NULLs; wrap
inputs in ``numbers.finite`` to also ignore NaN and infinite values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.numbers import ColumnOrName, as_column, clamp


def has_multiple_values(x: ColumnOrName) -> Column:
    """Return whether there are at least two distinct values, or NULL if there are no values."""
    return F.min(x) < F.max(x)


def var_samp(x: ColumnOrName) -> Column:
    """Return the sample variance (divisor n - 1), or NULL for fewer than two values."""
    return F.when(has_multiple_values(x), F.var_samp(x)).when(F.count(x) > 1, 0.0)


def var_pop(x: ColumnOrName) -> Column:
    """Return the population variance (divisor n), or NULL if there are no values."""
    n = F.count(x)
    return F.when(n > 1, var_samp(x) * ((n - 1) / n)).when(n == 1, 0.0)


def stddev_samp(x: ColumnOrName) -> Column:
    """Return the sample standard deviation, the square root of ``var_samp``."""
    return F.sqrt(var_samp(x))


def stddev_pop(x: ColumnOrName) -> Column:
    """Return the population standard deviation, the square root of ``var_pop``."""
    return F.sqrt(var_pop(x))


def mask_incomplete_pair(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Return both columns, set to NULL in rows where either is NULL."""
    x, y = as_column(x), as_column(y)
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def count_complete_pairs(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Count the rows where both columns are non-NULL."""
    return F.count(mask_incomplete_pair(x, y)[0])


def covar_pop(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the population covariance of the complete pairs, or NULL if there are none."""
    x, y = mask_incomplete_pair(x, y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), F.covar_pop(x, y)
    ).when(F.count(x) > 0, 0.0)


def covar_samp(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the sample covariance of the complete pairs, or NULL for fewer than two pairs."""
    n = count_complete_pairs(x, y)
    return F.when(n > 1, covar_pop(x, y) * (n / (n - 1)))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of the complete pairs.

    The result is NULL for fewer than two pairs or a constant column, where Spark's ``corr``
    raises an error in ANSI mode.
    """
    x, y = mask_incomplete_pair(x, y)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        clamp(corr, F.lit(-1.0), F.lit(1.0)),
    )


def cohens_d(sample1: ColumnOrName, sample2: ColumnOrName, ddof: int = 0) -> Column:
    """Return Cohen's d: ``mean(sample1) - mean(sample2)`` over the pooled standard deviation.

    Each column must be NULL in rows outside its sample. The sample variances are pooled with
    weights ``n - ddof``. The result is NULL if either sample has fewer than two values or both
    are constant.
    """
    weight1 = F.count(sample1) - ddof
    weight2 = F.count(sample2) - ddof
    pooled_var = F.try_divide(
        weight1 * var_samp(sample1) + weight2 * var_samp(sample2), weight1 + weight2
    )
    return F.try_divide(F.avg(sample1) - F.avg(sample2), F.sqrt(pooled_var))
