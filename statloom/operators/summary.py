"""Per-column summary statistics: counts, central tendency and dispersion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions import aggregates, mergeable
from statloom.functions.mergeable import Statistic
from statloom.functions.numbers import finite
from statloom.functions.sketches import approx_distinct
from statloom.operators.joins import join_on_keys, with_totals
from statloom.operators.prepare import (
    mask_non_finite,
    numeric_columns,
    present_value,
    union_all,
)
from statloom.workspace import checkpoint

STATISTICS: Mapping[str, Statistic] = {
    "n": F.count,
    "distinct_count": F.count_distinct,
    "approx_distinct": approx_distinct,
    "min_value": F.min,
    "max_value": F.max,
    "total": F.sum,
    "mean": F.avg,
    "stddev_samp": aggregates.stddev_samp,
    "stddev_pop": aggregates.stddev_pop,
    "var_samp": aggregates.var_samp,
    "var_pop": aggregates.var_pop,
    "quadratic_mean": mergeable.quadratic_mean,
}

_NUMERIC_STATISTICS = ("mean", "stddev_samp", "var_samp", "min_value", "max_value")
_TEXT_STATISTICS = {"min_text": F.min, "max_text": F.max}


def summary_statistics(
    df: DataFrame,
    column: str,
    statistics: Sequence[str] = tuple(STATISTICS),
    by: Sequence[str] = (),
    custom: Mapping[str, Statistic] | None = None,
) -> DataFrame:
    """Compute the selected ``STATISTICS`` of the column's finite values, one row per group.

    ``custom`` adds user-defined aggregates of the column. Only ``distinct_count`` shuffles more
    than one row per task and group, so omit it when an approximate count is enough.
    """
    agg_funcs = {**{name: STATISTICS[name] for name in statistics}, **(custom or {})}
    agg_exprs = {
        name: func(F.col(column)).alias(name) for name, func in agg_funcs.items()
    }
    grouped = mask_non_finite(df, column).groupBy(*by)
    if "distinct_count" not in agg_exprs or len(agg_exprs) == 1:
        return grouped.agg(*agg_exprs.values())
    # Count distinct values separately to avoid shuffling every other aggregation buffer with each.
    distinct_df = grouped.agg(agg_exprs.pop("distinct_count"))
    stats_df = grouped.agg(*agg_exprs.values())
    joined_df = (
        join_on_keys(stats_df, distinct_df, by, "inner")
        if by
        else with_totals(stats_df, distinct_df)
    )
    return joined_df.select(*by, *agg_funcs)


def profile_column(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Return one row: ``total_rows``, all ``STATISTICS``, the mode and the share below ``limit``.

    The mode and distinct count already require a frequency table, so every statistic is derived
    from it and the input is scanned and shuffled only once.
    """
    counts_df = checkpoint(df.groupBy(finite(column).alias("x")).count())
    x = F.col("x")
    weight = F.when(x.isNotNull(), F.col("count"))
    n, total = F.sum(weight), F.sum(weight * x)
    sum_of_squares = F.sum(weight * (x - F.col("mean")) ** 2)
    sum_of_squares = F.when(
        aggregates.has_multiple_values(x), sum_of_squares
    ).otherwise(0.0)
    var_samp = F.try_divide(sum_of_squares, n - 1)
    var_pop = sum_of_squares / n
    return with_totals(counts_df, counts_df.agg((total / n).alias("mean"))).agg(
        F.zeroifnull(F.sum("count")).alias("total_rows"),
        F.zeroifnull(n).alias("n"),
        F.count(x).alias("distinct_count"),
        approx_distinct(x).alias("approx_distinct"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
        total.alias("total"),
        (total / n).alias("mean"),
        F.sqrt(var_samp).alias("stddev_samp"),
        F.sqrt(var_pop).alias("stddev_pop"),
        var_samp.alias("var_samp"),
        var_pop.alias("var_pop"),
        F.sqrt(F.sum(weight * x * x) / n).alias("quadratic_mean"),
        F.min_by(x, F.when(x.isNotNull(), F.struct(-weight, x))).alias("mode_value"),
        (F.sum(F.when(x < limit, weight).otherwise(0)) / n).alias("share_below"),
    )


def describe(df: DataFrame) -> DataFrame:
    """Return one typed row per column with its count, minimum and maximum.

    Numeric columns also get a mean, standard deviation and variance. For non-numeric columns, the
    minimum and maximum are returned as strings in ``min_text`` and ``max_text``.
    """
    numeric_cols = numeric_columns(df)
    other_cols = [name for name in df.columns if name not in numeric_cols]
    # String aggregates do not support codegen, so they get a separate scan to keep the rest fast.
    masked_df = mask_non_finite(df, *numeric_cols)
    return union_all(
        masked_df.agg(F.array(*map(func, names)).alias("figures")).select(
            F.inline("figures")
        )
        for names, func in [
            (numeric_cols, _describe_numeric_column),
            (other_cols, _describe_text_column),
        ]
        if names
    )


def _describe_numeric_column(column: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count(column).alias("n"),
        *[STATISTICS[name](column).alias(name) for name in _NUMERIC_STATISTICS],
        *[F.lit(None).cast("string").alias(name) for name in _TEXT_STATISTICS],
    )


def _describe_text_column(column: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count(column).alias("n"),
        *[F.lit(None).cast("double").alias(name) for name in _NUMERIC_STATISTICS],
        *[
            func(column).cast("string").alias(name)
            for name, func in _TEXT_STATISTICS.items()
        ],
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its total, non-missing and distinct counts.

    Each column is scanned and counted separately. Multiple ``count_distinct`` calls in one
    aggregation would expand every row into one full-width copy per column.
    """

    def count_values(column: str) -> DataFrame:
        counts_df = df.groupBy(present_value(df, column).alias("value")).count()
        non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
        return counts_df.agg(
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum("count")).alias("total_rows"),
            F.zeroifnull(F.sum(non_null_count)).alias("n"),
            F.count("value").alias("distinct_count"),
        )

    return union_all(map(count_values, df.columns))


def grouped_sums(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Sum each column per group, keeping its name. Empty or all-NULL input sums to 0."""
    return df.groupBy(*by).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in columns]
    )
