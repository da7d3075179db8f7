"""Optimized bootstrap implementations match standard aggregates on identical resamples."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from statloom.functions import aggregates, mergeable
from statloom.functions.mergeable import MergeableAggregate
from statloom.operators import resampling
from statloom.operators.approximate import sampled_quantiles
from statloom.operators.bootstrap import (
    bootstrap_difference,
    bootstrap_intervals,
    bootstrap_test,
    bootstrap_until_converged,
    percentile_intervals,
)
from statloom.operators.poisson_weights import PoissonWeights
from statloom.operators.resampling import (
    ORIGINAL,
    bootstrap_distribution,
    quantile_distribution,
    resample,
)
from tests.support import assert_same_rows, make_df, numbers, collect_tuples


@pytest.fixture(scope="module")
def sample(spark):
    rng = random.Random(1)
    groups = ["a"] * 60 + ["b"] * 9 + [None] * 3 + ["c"]
    rows = [
        (row_id, group, float(rng.randrange(-3, 25)), rng.choice([None, 1.0, 2.5, 7.0]))
        for row_id, group in enumerate(groups)
    ]
    return make_df(spark, rows, "id bigint, g string, x double, y double")


@pytest.mark.parametrize("mean", [1, 2, 7, 128, 129, 257, 10**4])
def test_weights_follow_poisson_distribution(mean):
    weights = PoissonWeights(1000).draw(np.arange(10_000), mean).ravel()
    empirical_cdf = np.bincount(weights).cumsum() / len(weights)
    log_pmf = [
        k * math.log(mean) - mean - math.lgamma(k + 1)
        for k in range(len(empirical_cdf))
    ]
    assert (
        np.abs(empirical_cdf - np.exp(log_pmf).cumsum()).max() < 2 / len(weights) ** 0.5
    )
    assert weights.var() == approx(mean, rel=2e-3)


def test_single_row_weights_are_not_capped():
    weights = PoissonWeights(1000).draw(np.arange(50_000), count=1)
    assert np.count_nonzero(weights > 8) == approx(1.125e-6 * weights.size, abs=30)


def test_units_with_different_large_counts_are_drawn_in_one_block():
    keys = np.arange(60)
    counts = 10**11 + np.arange(60) * 10**9
    sampler = PoissonWeights(1000)
    [(indices, weights)] = sampler.blocks(keys, counts)
    z_scores = (weights - counts[indices, None]) / np.sqrt(counts[indices, None])
    assert (z_scores.mean(), z_scores.var()) == approx((0, 1), abs=0.02)
    assert np.array_equal(weights[7:8], sampler.draw(keys[7:8], int(counts[7])))


def test_weights_are_independent_across_rows_and_replicates():
    weights = PoissonWeights(1001).draw(np.arange(2000), count=1).astype(float)
    assert weights.shape == (2000, 1001)
    assert (weights.mean(), weights.var()) == approx((1, 1), abs=0.005)
    assert weights.sum(axis=0).var() == approx(2000, rel=0.15)
    assert weights.sum(axis=1).var() == approx(1001, rel=0.15)
    assert np.abs(np.corrcoef(weights.T) - np.eye(1001)).max() < 6 / 2000**0.5


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("by", [[], ["g"]])
def test_weighted_sums_match_repeated_rows(sample, by):
    geometric_mean = MergeableAggregate(
        lambda x, y: [F.log(x)], lambda n, mean_log: F.exp(mean_log)
    )
    total = MergeableAggregate(lambda x, y: [y], lambda n, mean: n * mean)
    mergeable_aggs = {
        "geometric": geometric_mean,
        "total": total,
        "r": mergeable.correlation,
    }
    reference_aggs = {
        "geometric": lambda x, y: F.exp(F.avg(F.log(x))),
        "total": lambda x, y: F.sum(y),
        "r": aggregates.pearson,
    }
    assert_same_rows(
        bootstrap_distribution(sample, ["x", "y"], mergeable_aggs, by, replicates=50),
        bootstrap_distribution(sample, ["x", "y"], reference_aggs, by, replicates=50),
    )


@pytest.mark.parametrize(
    ("share", "rows"), [(0, 73), (0.3, 73), (0.5, 73), (1, 73), (0.5, 2)]
)
def test_quantile_distribution_matches_sorted_resamples(sample, share, rows):
    def exact_quantile(x):
        position = F.greatest(F.ceil(F.count(x) * round(share * 10) / 10), F.lit(1))
        return F.element_at(F.sort_array(F.collect_list(x)), position.cast("int"))

    df = sample.filter(F.col("id") < rows)
    assert_same_rows(
        quantile_distribution(df, "x", share, replicates=60, seed=4),
        bootstrap_distribution(
            df, ["x"], {"quantile": exact_quantile}, replicates=60, seed=4
        ),
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("by", [[], ["g"]])
def test_common_builtin_aggregates_avoid_repeating_rows(sample, by, monkeypatch):
    names = "avg sum variance var_pop stddev stddev_pop skewness kurtosis median min max".split()
    builtin_aggs = {name: getattr(F, name) for name in names}
    wrapped_aggs = {
        name: lambda x, agg=agg: agg(x) for name, agg in builtin_aggs.items()
    }
    expected = collect_tuples(
        bootstrap_distribution(sample, ["x"], wrapped_aggs, by, replicates=40)
    )
    monkeypatch.setattr(resampling, "_from_repeated_rows", None)
    actual_df = bootstrap_distribution(sample, ["x"], builtin_aggs, by, replicates=40)
    assert_same_rows(actual_df, expected, tolerance=1e-6)


def test_all_statistic_types_use_the_same_resamples(spark):
    df = spark.range(25_000).select((F.col("id") < 12_500).cast("double").alias("x"))
    statistics = {
        "opaque": lambda x: F.avg(x),
        "mean": mergeable.mean,
        "median": F.median,
    }
    rows = bootstrap_distribution(df, ["x"], statistics, replicates=30).collect()
    assert len(rows) == 31
    for row in rows:
        assert row.mean == approx(row.opaque)
        assert np.sign(row.median - 0.5) == np.sign(row.mean - 0.5)


def test_high_frequency_value_is_repeated_in_chunks(spark):
    df = spark.range(55_000).select((F.col("id") < 45_000).cast("double").alias("x"))
    wrapped_aggs = {"total": lambda x: F.sum(x)}
    rows = bootstrap_distribution(df, ["x"], wrapped_aggs, replicates=400).collect()
    assert min(rows) == (ORIGINAL, 55_000, 45_000)
    totals = np.array([row.total for row in rows])
    assert (totals.mean(), totals.var()) == (
        approx(45_000, abs=45),
        approx(45_000, rel=0.3),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seed: bootstrap_test(df, "x", 10, by=["g"], seed=seed),
        lambda df, seed: bootstrap_difference(df, "x", df, "y", seed=seed),
        lambda df, seed: resample(df, ["id"], seed),
        lambda df, seed: sampled_quantiles(df, "x", ["id"], 0.5, seed=seed),
    ],
)
def test_result_depends_on_seed_but_not_partitioning_or_row_order(sample, operator):
    result = collect_tuples(operator(sample, 3))
    assert_same_rows(
        operator(sample.repartition(5).sortWithinPartitions(F.desc("id")), 3), result
    )
    with pytest.raises(AssertionError):
        assert_same_rows(operator(sample, 4), result)


@pytest.mark.parametrize(
    ("replicates", "tail", "ends"),
    [
        (1000, 0.025, (25, 975)),
        (1000, 0.05, (50, 950)),
        (100, 0.29, (29, 71)),
        (1, 0.025, (0, 0)),
    ],
)
def test_interval_bounds_are_exact_order_statistics(spark, replicates, tail, ends):
    rows = [
        (replicate, 9, float(replicate)) for replicate in range(ORIGINAL, replicates)
    ]
    schema = "replicate int, sample_size bigint, s double"
    distribution_df = make_df(spark, [*rows, (replicates, 1, None)], schema)
    intervals_df = percentile_intervals(distribution_df, tail=tail)
    assert collect_tuples(intervals_df) == [("s", 9, -1, replicates, *ends)]


def test_empty_resamples_are_dropped(spark):
    means_df = bootstrap_distribution(
        numbers(spark, [0.1]), ["x"], {"mean": mergeable.mean}
    )
    rows = means_df.collect()
    assert len(rows) == approx(632, abs=60)
    assert all(row.sample_size > 0 and row.mean == 0.1 for row in rows)


def test_constant_values_produce_zero_width_interval(spark):
    constant_df = numbers(spark, [0.1] * 49)
    statistics = {"rms": mergeable.quadratic_mean, "variance": mergeable.variance}
    intervals_df = bootstrap_intervals(constant_df, ["x"], statistics)
    assert collect_tuples(intervals_df.select("estimate", "ci_lower", "ci_upper")) == [
        (0.1, 0.1, 0.1),
        (0, 0, 0),
    ]
    assert bootstrap_test(constant_df, "x", 0.1).first().reject_h0
    assert bootstrap_until_converged(constant_df, "x").count() == 2


@pytest.mark.parametrize("by", [[], ["g"]])
def test_variance_is_numerically_stable_with_large_offset(spark, by):
    offsets = {"far": 1e9, "near": 0.0} if by else {"far": 1e9}
    rows = [
        (group, offset + step) for group, offset in offsets.items() for step in range(5)
    ]
    df = make_df(spark, rows, "g string, x double")
    intervals_df = bootstrap_intervals(df, ["x"], {"variance": mergeable.variance}, by)
    assert [row.estimate for row in intervals_df.collect()] == approx(
        [2] * len(offsets)
    )


def test_difference_with_empty_sample_returns_only_counts(spark):
    row = bootstrap_difference(
        numbers(spark, [1, 2]), "x", numbers(spark, [None]), "x"
    ).first()
    assert tuple(row) == (2, 0, None, 0, None, None, None, None)


def test_bootstrap_until_converged_stops_at_max_batches(sample):
    log_df = bootstrap_until_converged(
        sample, "x", replicates=40, tolerance=-1, max_batches=3
    )
    assert log_df.count() == 3


@pytest.mark.parametrize("options", [{"tail": 0}, {"tail": 0.5}, {"replicates": 0}])
def test_invalid_options_raise_value_error(sample, options):
    with pytest.raises(ValueError):
        bootstrap_test(sample, "x", 0, **options)
