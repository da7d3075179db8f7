"""Approximate order statistics from sketches and samples, for when a full sort is too expensive."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.draws import uniform_draw
from statloom.functions.sketches import (
    approx_quantiles,
    merge_sketches,
    quantile_sketch,
)
from statloom.operators.buckets import with_buckets
from statloom.operators.distribution import QUARTILES, exact_quantiles
from statloom.operators.joins import with_totals
from statloom.operators.prepare import filter_finite_rows, check_column_conflicts
from statloom.session import task_count

_VALUE, _BRANCH = "__value", "__branch"
_N = "__n"
_LOW = "__low"
_HIGH = "__high"
_SKETCH = "__sketch"

# Maximum number of sketches per group that one task merges above the first tree level.
_FAN_IN = 64


def sketched_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Compute each group's exact ``n`` and quantiles within ``rank_error * n`` ranks in one scan.

    Probabilities 0 and 1 return the exact minimum and maximum. A high-precision sketch exceeds a
    megabyte, so partial sketches are merged by tree aggregation rather than in one task per group.
    """
    check_column_conflicts(by, ["n", *probabilities])
    values = filter_finite_rows(df, column).select(*by, F.col(column).alias(_VALUE))
    partial_aggs = (
        F.count("*"),
        F.min(_VALUE),
        F.max(_VALUE),
        quantile_sketch(_VALUE, rank_error),
    )
    merge_sketch = partial(merge_sketches, rank_error=rank_error)
    merge_funcs = {_N: F.sum, _LOW: F.min, _HIGH: F.max, _SKETCH: merge_sketch}
    merge_aggs = [merge(name).alias(name) for name, merge in merge_funcs.items()]

    n_branches = task_count(df.sparkSession)
    partials = values.withColumn(_BRANCH, F.spark_partition_id() % n_branches).groupBy(
        *by, _BRANCH
    )
    partials = partials.agg(
        *[agg.alias(name) for agg, name in zip(partial_aggs, merge_funcs)]
    )
    while n_branches > _FAN_IN:
        n_branches = math.ceil(n_branches / _FAN_IN)
        partials = partials.groupBy(
            *by, (F.col(_BRANCH) % n_branches).alias(_BRANCH)
        ).agg(*merge_aggs)

    def get_quantile(probability: float) -> Column:
        estimate = F.when(
            F.col(_N) > 0, F.kll_sketch_get_quantile_double(_SKETCH, F.lit(probability))
        )
        extrema = {0: F.col(_LOW), 1: F.col(_HIGH)}
        return extrema.get(probability, estimate.cast(values.schema[_VALUE].dataType))

    quantiles = [
        get_quantile(float(p)).alias(name) for name, p in probabilities.items()
    ]
    return (
        partials.groupBy(*by)
        .agg(*merge_aggs)
        .select(*by, F.zeroifnull(_N).alias("n"), *quantiles)
    )


def five_number_summary(
    df: DataFrame, column: str, by: Sequence[str] = (), rank_error: float = 0.05
) -> DataFrame:
    """Compute each group's count, min, approximate quartiles, max and interquartile range."""
    probabilities = {"min_value": 0, **QUARTILES, "max_value": 1}
    summary = sketched_quantiles(df, column, probabilities, by, rank_error)
    return summary.withColumn("iqr", F.col("q3") - F.col("q1"))


def sampled_quantiles(
    df: DataFrame,
    column: str,
    row_key: Sequence[str],
    fraction: float,
    probabilities: Mapping[str, float] = QUARTILES,
    seed: int = 0,
) -> DataFrame:
    """Return one row with the value count ``n``, ``sample_rows`` and exact sample quantiles.

    Rows are sampled by hashing ``row_key``, which must uniquely identify a row.
    """
    values = filter_finite_rows(df, column)
    sample = values.filter(uniform_draw(row_key, seed) < fraction)
    quantiles = exact_quantiles(sample, column, probabilities).withColumnRenamed(
        "n", "sample_rows"
    )
    summary = with_totals(quantiles, values.agg(F.count("*").alias("n")))
    return summary.select("n", "sample_rows", *probabilities)


def with_percentile_ranks(
    df: DataFrame, column: str, output: str = "percentile_rank", error: float = 0.01
) -> DataFrame:
    """Estimate, within ``error``, the fraction of finite values at or below each row's value.

    The first scan sketches evenly spaced quantiles and the second buckets each value by them, so
    no rows are shuffled. The error budget is split equally between the spacing and the sketch.
    """
    n_quantiles = math.ceil(2 / error)
    quantiles_agg = approx_quantiles(
        column, [(i + 1) / n_quantiles for i in range(n_quantiles)], error / 2
    )
    quantiles = filter_finite_rows(df, column).agg(quantiles_agg).first()[0] or []
    ranked = with_buckets(df, column, [-math.inf, *quantiles, math.inf], output)
    return ranked.withColumn(output, F.col(output) / n_quantiles)


def mergeable_summaries(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Build a summary of a few kilobytes per group, which ``merge_summaries`` can roll up."""
    return (
        filter_finite_rows(df, column)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.sum(column).alias("total"),
            F.hll_sketch_agg(F.xxhash64(column)).alias("distinct_sketch"),
            F.kll_sketch_agg_double(column).alias("quantile_sketch"),
        )
    )


def merge_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge summaries into an exact count and mean and an approximate distinct count and median."""
    merged_sketch = F.kll_merge_agg_double("quantile_sketch")
    return summaries.groupBy(*by).agg(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias(
            "approx_distinct"
        ),
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.5)).alias(
            "approx_median"
        ),
    )
