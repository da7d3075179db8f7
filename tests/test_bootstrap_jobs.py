"""Tests that bootstrap jobs match large-sample theory within a fraction of the standard error."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from statloom.plans import measurements, sales_relations, streams
from statloom.plans.shared_sql import FINITE_SALES, decimal
from tests.support import rank_distance, run_sql, sorted_values_by_group, collect_tuples

TYPED_SAMPLES = f"(SELECT *, {decimal('value_a')} AS a, {decimal('value_b')} AS b FROM skewed_samples)"


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def values(data_dir, *columns):
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    table = run_sql(
        data_dir,
        f"SELECT {', '.join(columns)} FROM {TYPED_SAMPLES} WHERE {not_null_filter}",
    )
    return np.squeeze(np.array(collect_tuples(table)).T)


def standard_error_of_mean(sample):
    return np.std(sample) / math.sqrt(len(sample))


def assert_interval(row, estimate, std_error, within=0.5):
    assert row.ci_lower == approx(estimate - 1.96 * std_error, abs=within * std_error)
    assert row.ci_upper == approx(estimate + 1.96 * std_error, abs=within * std_error)


def test_mean_hypothesis_test(spark, folder):
    a = values(folder, "a")
    [row] = measurements.bootstrap_mean_test(spark, folder).collect()
    assert (row.n, row.mean) == (len(a), approx(a.mean()))
    assert row.reject_h0 is not (row.ci_lower < 30 < row.ci_upper)
    assert_interval(row, a.mean(), standard_error_of_mean(a))


def test_streaming_mean(spark, folder):
    a = values(folder, "a")
    [row] = streams.stream_bootstrap_mean(spark, folder).collect()
    assert (row.n, row.mean) == (len(a), approx(a.mean()))
    assert_interval(row, a.mean(), standard_error_of_mean(a))


def test_one_tailed_test(spark, folder):
    a, b = values(folder, "a"), values(folder, "b")
    std_error = math.hypot(standard_error_of_mean(a), standard_error_of_mean(b))
    [row] = measurements.bootstrap_one_tailed_test(spark, folder).collect()
    assert (row.n_a, row.n_b, row.difference) == (
        len(a),
        len(b),
        approx(b.mean() - a.mean()),
    )
    assert row.ci_lower == approx(
        row.difference - 1.645 * std_error, abs=0.5 * std_error
    )
    assert row.second_is_greater is (row.ci_lower > 0)


def test_self_comparison_finds_no_difference(spark, folder):
    a = values(folder, "a")
    [row] = measurements.bootstrap_self_comparison(spark, folder).collect()
    assert (row.n, row.second_is_greater) == (len(a), False)
    assert_interval(row, 0, math.sqrt(2) * standard_error_of_mean(a))


def test_paired_change(spark, folder):
    a, b = values(folder, "a", "b")
    [row] = measurements.bootstrap_paired_change(spark, folder).collect()
    assert (row.n, row.mean_change) == (len(a), approx((b - a).mean()))
    assert_interval(row, row.mean_change, standard_error_of_mean(b - a))


def test_mean_distribution(spark, folder):
    a = values(folder, "a")
    rows = sorted(
        collect_tuples(measurements.bootstrap_mean_distribution(spark, folder))
    )
    replicates, sizes, means = np.array(rows).T
    assert list(replicates) == list(range(1000))
    assert means.mean() == approx(a.mean(), abs=0.2 * standard_error_of_mean(a))
    assert means.std() == approx(standard_error_of_mean(a), rel=0.15)
    assert sizes.std() == approx(math.sqrt(len(a)), rel=0.15)
    assert np.abs(sizes - len(a)).max() <= 6 * math.sqrt(len(a))
    assert abs(np.corrcoef(means[1:], means[:-1])[0, 1]) < 0.15


def test_median_interval(spark, folder):
    a = sorted(values(folder, "a"))
    [row] = measurements.bootstrap_median_interval(spark, folder).collect()
    assert (row.n, row.median_value) == (len(a), a[(len(a) - 1) // 2])
    sqrt_n = math.sqrt(len(a))
    assert (
        rank_distance(a, row.ci_lower, len(a) / 2 - 0.98 * sqrt_n) <= 0.25 * sqrt_n + 2
    )
    assert (
        rank_distance(a, row.ci_upper, len(a) / 2 + 0.98 * sqrt_n) <= 0.25 * sqrt_n + 2
    )


def test_custom_statistics(spark, folder):
    a = values(folder, "a")
    quadratic_mean, variance = sorted(
        measurements.bootstrap_custom_statistics(spark, folder).collect()
    )
    assert quadratic_mean[:3] == (
        "quadratic_mean",
        len(a),
        approx(math.sqrt((a * a).mean())),
    )
    assert variance[:3] == ("variance", len(a), approx(a.var()))
    std_error = standard_error_of_mean(a * a) / (2 * quadratic_mean.estimate)
    assert_interval(quadratic_mean, quadratic_mean.estimate, std_error, within=0.8)
    assert_interval(
        variance, a.var(), standard_error_of_mean((a - a.mean()) ** 2), within=0.8
    )


def test_skewness_interval(spark, folder):
    a = values(folder, "a")
    z = (a - a.mean()) / a.std()
    skewness = (z**3).mean()
    [row] = measurements.bootstrap_skewness_interval(spark, folder).collect()
    assert (row.n, row.skewness) == (len(a), approx(skewness))
    assert_interval(
        row,
        skewness,
        standard_error_of_mean(z**3 - 3 * z - 1.5 * skewness * z**2),
        within=1,
    )


def test_correlation_interval(spark, folder):
    u, v = (
        (sample - sample.mean()) / sample.std() for sample in values(folder, "a", "b")
    )
    r = (u * v).mean()
    [row] = measurements.bootstrap_correlation_interval(spark, folder).collect()
    assert (row.n, row.pearson) == (len(u), approx(r))
    assert_interval(
        row, r, standard_error_of_mean(u * v - r * (u * u + v * v) / 2), within=1
    )


def series_values(data_dir, column):
    not_null_filter = f"series_id IS NOT NULL AND {column} IS NOT NULL"
    return sorted_values_by_group(
        data_dir,
        f"SELECT series_id, {column} FROM {TYPED_SAMPLES} WHERE {not_null_filter}",
    )


def test_per_series_hypothesis_tests(spark, folder):
    a_by_series = series_values(folder, "a")
    rows = measurements.bootstrap_series_tests(spark, folder).collect()
    assert sorted(row[:1] for row in rows) == sorted(a_by_series)
    for row in rows:
        a = a_by_series[row[:1]]
        assert (row.n, row.mean) == (len(a), approx(np.mean(a)))
        assert a[0] <= row.ci_lower <= row.ci_upper <= a[-1]
        assert row.reject_h0 is not (row.ci_lower < 30 < row.ci_upper)
        if len(a) >= 30 and a[0] < a[-1]:
            assert_interval(row, row.mean, standard_error_of_mean(a), within=0.9)


def test_per_series_differences(spark, folder):
    a_by_series = series_values(folder, "a")
    b_by_series = series_values(folder, "b")
    rows = measurements.bootstrap_series_differences(spark, folder).collect()
    assert sorted(row[:1] for row in rows) == sorted(a_by_series | b_by_series)
    for row in rows:
        a = a_by_series.get(row[:1], [])
        b = b_by_series.get(row[:1], [])
        assert (row.n_a, row.n_b) == (len(a), len(b))
        assert row.difference == (approx(np.mean(b) - np.mean(a)) if a and b else None)
        if min(len(a), len(b)) >= 30:
            std_error = math.hypot(standard_error_of_mean(a), standard_error_of_mean(b))
            assert row.ci_lower == approx(
                row.difference - 1.645 * std_error, abs=0.9 * std_error + 1e-12
            )


def test_adds_resamples_until_interval_converges(spark, folder):
    a = values(folder, "a")
    rows = sorted(measurements.bootstrap_until_stable(spark, folder).collect())
    assert [row[:3] for row in rows] == [
        (k, len(a), 1000 * k) for k in range(1, len(rows) + 1)
    ]
    converged = [
        max(abs(curr.ci_lower - prev.ci_lower), abs(curr.ci_upper - prev.ci_upper))
        <= 0.01 * (prev.ci_upper - prev.ci_lower)
        for prev, curr in pairwise(rows)
    ]
    assert converged == [False] * (len(rows) - 2) + [True]
    for row in rows:
        assert_interval(row, a.mean(), standard_error_of_mean(a))


def test_promo_lift(spark, data_dir):
    sales_by_promo = sorted_values_by_group(
        data_dir, f"SELECT promo, sales_amount FROM {FINITE_SALES}"
    )
    regular_sales = sales_by_promo[0,]
    promo_sales = sales_by_promo[1,]
    [row] = sales_relations.bootstrap_promo_lift(spark, data_dir).collect()
    assert row[:3] == (
        len(regular_sales),
        len(promo_sales),
        approx(np.mean(promo_sales) - np.mean(regular_sales)),
    )
    assert row.reject_h0 is not (row.ci_lower < 0 < row.ci_upper)
    std_error = math.hypot(
        standard_error_of_mean(regular_sales), standard_error_of_mean(promo_sales)
    )
    assert_interval(row, row.difference, std_error)


def test_single_resample(spark, data_dir):
    source_table = run_sql(
        data_dir, "SELECT row_id, store_id, customer_count FROM store_days"
    )
    sampled_rows = collect_tuples(sales_relations.resample_rows(spark, data_dir))
    n = len(source_table)
    copies = Counter(row_id for row_id, *_ in sampled_rows)
    assert {(row_id, *rest) for row_id, _, *rest in sampled_rows} <= set(
        collect_tuples(source_table)
    )
    expected_keys = {
        (row_id, i + 1) for row_id in copies for i in range(copies[row_id])
    }
    assert {row[:2] for row in sampled_rows} == expected_keys
    assert len(sampled_rows) == approx(n, abs=5 * math.sqrt(n))
    assert len(copies) / n == approx(0.632, abs=3 / math.sqrt(n))
    assert sum(count > 1 for count in copies.values()) / n == approx(
        0.264, abs=3 / math.sqrt(n)
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (measurements.bootstrap_mean_test, [(0, None, None, None, None)]),
        (measurements.bootstrap_one_tailed_test, [(0, 0, None, None, None)]),
        (measurements.bootstrap_self_comparison, [(0, None, None, None)]),
        (measurements.bootstrap_mean_distribution, []),
        (measurements.bootstrap_median_interval, [(0, None, None, None)]),
        (measurements.bootstrap_skewness_interval, [(0, None, None, None)]),
        (
            measurements.bootstrap_custom_statistics,
            [
                ("quadratic_mean", 0, None, None, None),
                ("variance", 0, None, None, None),
            ],
        ),
        (measurements.bootstrap_correlation_interval, [(0, None, None, None)]),
        (measurements.bootstrap_series_tests, []),
        (measurements.bootstrap_until_stable, []),
        (sales_relations.bootstrap_promo_lift, [(0, 0, None, None, None, None)]),
        (sales_relations.resample_rows, []),
        (streams.stream_bootstrap_mean, [(0, None, None, None)]),
    ],
)
def test_handles_empty_tables(spark, empty_dir, job, expected):
    assert collect_tuples(job(spark, empty_dir)) == expected
