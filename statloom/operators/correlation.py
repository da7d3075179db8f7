"""Covariance, Pearson correlation and Spearman rank correlation between two columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.aggregates import (
    covar_pop,
    covar_samp,
    count_complete_pairs,
    pearson,
)
from statloom.functions.numbers import ColumnOrName, clamp, finite
from statloom.operators.ranks import with_average_ranks

_X = "__x"
_Y = "__y"

_COLUMN_STATS_TYPE = (
    "struct<total: double, variance: double, low: double, high: double>"
)
PARTIAL_CORRELATION_TYPE = f"struct<n: bigint, x: {_COLUMN_STATS_TYPE}, y: {_COLUMN_STATS_TYPE}, covariance: double>"


def correlation_statistics(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all correlation and covariance statistics of two columns, one row per group.

    ``pearson``, ``spearman``, ``covar_samp`` and ``covar_pop`` use the ``n`` rows in which both
    values are finite. ``pearson_zero`` and ``covar_zero`` use all ``total_rows`` and treat
    missing values as 0, matching ``df.stat.corr`` and ``df.stat.cov``.
    """
    pairs = df.select(*by, finite(x).alias(_X), finite(y).alias(_Y))
    is_complete = F.col(_X).isNotNull() & F.col(_Y).isNotNull()
    rank_inputs = {
        "__rank_x": F.when(is_complete, F.col(_X)),
        "__rank_y": F.when(is_complete, F.col(_Y)),
    }
    ranked = with_average_ranks(
        pairs.withColumns(rank_inputs), {name: name for name in rank_inputs}, by
    )
    zero_filled = F.zeroifnull(_X), F.zeroifnull(_Y)
    return ranked.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        *_linear_correlation_aggregates(),
        pearson(*rank_inputs).alias("spearman"),
        pearson(*zero_filled).alias("pearson_zero"),
        covar_samp(*zero_filled).alias("covar_zero"),
    )


def linear_correlation_statistics(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's finite pair count ``n``, Pearson's r and covariances in one scan."""
    pairs = df.select(*by, finite(x).alias(_X), finite(y).alias(_Y))
    return pairs.groupBy(*by).agg(*_linear_correlation_aggregates())


def _linear_correlation_aggregates() -> list[Column]:
    return [
        count_complete_pairs(_X, _Y).alias("n"),
        pearson(_X, _Y).alias("pearson"),
        covar_samp(_X, _Y).alias("covar_samp"),
        covar_pop(_X, _Y).alias("covar_pop"),
    ]


def partial_correlation_aggregate(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate pairs into a mergeable partial result, or NULL if there are no complete pairs.

    The two columns must be NULL in the same rows, unless one of them is entirely NULL.
    """
    column_stats = [
        F.struct(F.sum(col), F.var_pop(col), F.min(col), F.max(col)) for col in (x, y)
    ]
    covariance = F.var_pop(x) if x is y else F.covar_pop(x, y)
    partial = F.struct(F.count(x), *column_stats, covariance).cast(
        PARTIAL_CORRELATION_TYPE
    )
    return F.when(covariance.isNotNull(), partial)


def merge_correlation_partials(
    partials: DataFrame, partial_column: str, by: Sequence[str]
) -> DataFrame:
    """Merge a few partials per group into the output of ``linear_correlation_statistics``."""
    partial = F.col(partial_column)
    window = Window.partitionBy(*by)
    n = F.sum(partial["n"])

    def center_mean(variable: str) -> Column:
        total = partial[variable]["total"]
        return total / partial["n"] - F.sum(total).over(window) / n.over(window)

    def merge_comoments(covariance: Column, delta_a: str, delta_b: str) -> Column:
        return F.sum(partial["n"] * (covariance + F.col(delta_a) * F.col(delta_b)))

    sxx = merge_comoments(partial["x"]["variance"], _X, _X)
    syy = merge_comoments(partial["y"]["variance"], _Y, _Y)
    x_varies, y_varies = (
        F.min(partial[v]["low"]) < F.max(partial[v]["high"]) for v in ("x", "y")
    )
    sxy = F.when(x_varies & y_varies, merge_comoments(partial["covariance"], _X, _Y))
    correlation = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    return (
        partials.withColumns({_X: center_mean("x"), _Y: center_mean("y")})
        .groupBy(*by)
        .agg(
            F.zeroifnull(n).alias("n"),
            clamp(correlation, F.lit(-1.0), F.lit(1.0)).alias("pearson"),
            F.try_divide(F.zeroifnull(sxy), n - 1).alias("covar_samp"),
            (F.zeroifnull(sxy) / n).alias("covar_pop"),
        )
    )
