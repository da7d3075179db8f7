"""Cohen's d: the difference between two means, in pooled standard deviations.

Each operator returns, per group, the counts ``n1`` and ``n2`` and the means ``mean1`` and
``mean2`` of the finite values. ``cohens_d`` pools the sample variances weighted by n, and
``cohens_d_dof`` pools them weighted by n - 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.aggregates import cohens_d
from statloom.functions.numbers import finite
from statloom.operators.outliers import compute_exact_fences, is_outlier, with_fences
from statloom.operators.prepare import filter_finite_rows
from statloom.workspace import checkpoint


def _figures(first_sample: Column, second_sample: Column) -> list[Column]:
    return [
        F.count(first_sample).alias("n1"),
        F.count(second_sample).alias("n2"),
        F.avg(first_sample).alias("mean1"),
        F.avg(second_sample).alias("mean2"),
        cohens_d(first_sample, second_sample).alias("cohens_d"),
        cohens_d(first_sample, second_sample, ddof=1).alias("cohens_d_dof"),
    ]


def effect_sizes(
    df: DataFrame,
    columns: Sequence[str],
    first_filter: Column,
    second_filter: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute effect sizes between two filtered samples, one row per group and ``column_name``."""
    effects = [
        F.struct(
            F.lit(name).alias("column_name"),
            *_figures(
                F.when(first_filter, finite(name)), F.when(second_filter, finite(name))
            ),
        )
        for name in columns
    ]
    groups = (
        df.filter(first_filter | second_filter)
        .groupBy(*by)
        .agg(F.array(*effects).alias("effects"))
    )
    return groups.select(*by, F.inline("effects"))


def effect_size_between(
    first_df: DataFrame,
    first_column: str,
    second_df: DataFrame,
    second_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the effect size between two DataFrames for each group with a value in either one."""
    first_values = filter_finite_rows(first_df, first_column).select(
        *by, F.col(first_column).alias("__first")
    )
    second_values = filter_finite_rows(second_df, second_column).select(
        *by, F.col(second_column).alias("__second")
    )
    combined_df = first_values.unionByName(second_values, allowMissingColumns=True)
    return combined_df.groupBy(*by).agg(*_figures(F.col("__first"), F.col("__second")))


def trimmed_effect_size(
    df: DataFrame,
    column: str,
    first_filter: Column,
    second_filter: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the effect size after one round of outlier removal on the pooled samples.

    ``removed`` counts the values outside their group's Tukey fences.
    """
    pooled_df = filter_finite_rows(df.filter(first_filter | second_filter), column)
    df_with_fences = with_fences(
        pooled_df, checkpoint(compute_exact_fences(pooled_df, column, by)), by
    )
    inlier_value = F.when(~is_outlier(column), F.col(column))
    return df_with_fences.groupBy(*by).agg(
        F.count_if(is_outlier(column)).alias("removed"),
        *_figures(
            F.when(first_filter, inlier_value), F.when(second_filter, inlier_value)
        ),
    )
