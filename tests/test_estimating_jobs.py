"""Tests that sketch- and sample-based jobs match brute force within their stated error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from statloom.plans import exports, reports, sales_estimates
from statloom.plans.exports_sql import DATA_LINES
from statloom.plans.shared_sql import FINITE_SALES, iso_date
from tests.support import (
    assert_same_rows,
    rank_distance,
    run_sql,
    sorted_values_by_group,
    collect_tuples,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_finite_sales(data_dir):
    return sorted_values_by_group(data_dir, f"SELECT sales_amount FROM {FINITE_SALES}")[
        ()
    ]


def read_exported_sales(data_dir):
    return collect_tuples(
        run_sql(data_dir, f"SELECT file_name, line_no, sales_amount FROM {DATA_LINES}")
    )


def test_sales_profile(spark, folder):
    lines = read_exported_sales(folder)
    sales = sorted(amount for *_, amount in lines if amount is not None)
    [profile] = exports.store_sales_profile(spark, folder).collect()
    assert profile.asDict() == {
        "total_rows": len(lines),
        "n": len(sales),
        "distinct_count": len(set(sales)),
        "approx_distinct": pytest.approx(len(set(sales)), rel=0.15),
        "min_value": sales[0],
        "max_value": sales[-1],
        "total": pytest.approx(sum(sales)),
        "mean": pytest.approx(statistics.fmean(sales)),
        "stddev_samp": pytest.approx(statistics.stdev(sales)),
        "stddev_pop": pytest.approx(statistics.pstdev(sales)),
        "var_samp": pytest.approx(statistics.variance(sales)),
        "var_pop": pytest.approx(statistics.pvariance(sales)),
        "quadratic_mean": pytest.approx(math.hypot(*sales) / math.sqrt(len(sales))),
        "mode_value": min(statistics.multimode(sales)),
        "share_below": pytest.approx(bisect_left(sales, 8000) / len(sales)),
    }


def test_outlier_report_matches_lines_outside_iqr_fences(spark, folder):
    lines = read_exported_sales(folder)
    sales = sorted(amount for *_, amount in lines if amount is not None)
    rows = collect_tuples(exports.store_sales_outlier_report(spark, folder))
    [summary] = {row[3:] for row in rows}
    q1, q3, lower, upper, total_rows, outlier_rows = summary
    for quartile, probability in (q1, 0.25), (q3, 0.75):
        assert (
            rank_distance(sales, quartile, probability * len(sales))
            <= 0.0001 * len(sales) + 2
        )
    assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert (total_rows, outlier_rows) == (len(lines), len(rows))
    outliers = [
        line for line in lines if line[2] is not None and not lower <= line[2] <= upper
    ]
    assert_same_rows([row[:3] for row in rows], outliers)
    assert collect_tuples(exports.store_sales_outlier_summary(spark, folder)) == [
        summary
    ]


def test_five_number_summary(spark, folder):
    sales = read_finite_sales(folder)
    [row] = sales_estimates.approx_five_number_summary(spark, folder).collect()
    assert (row.n, row.min_value, row.max_value) == (len(sales), sales[0], sales[-1])
    assert row.iqr == row.q3 - row.q1
    for quartile, probability in (row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75):
        assert rank_distance(sales, quartile, probability * row.n) <= 0.05 * row.n


def test_weekday_quartiles(spark, folder):
    groups = sorted_values_by_group(
        folder, f"SELECT day_of_week, promo, sales_amount FROM {FINITE_SALES}"
    )
    rows = sales_estimates.approx_weekday_quartiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in groups if None not in key
    )
    for row in rows:
        assert row.n == len(groups[row[:2]])
        for quartile, probability in (row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75):
            assert (
                rank_distance(groups[row[:2]], quartile, probability * row.n)
                <= 0.0001 * row.n + 2
            )


def test_sampled_quartiles(spark, folder):
    sales = read_finite_sales(folder)
    [row] = sales_estimates.sampled_quartiles(spark, folder).collect()
    assert row.n == len(sales)
    assert abs(row.sample_rows - 0.1 * row.n) <= 1.5 * math.sqrt(row.n)
    for quartile, probability in (row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75):
        assert rank_distance(sales, quartile, probability * row.n) <= 8 * math.sqrt(
            row.n
        )


def test_percentile_ranks(spark, folder):
    sales = read_finite_sales(folder)
    amounts = dict(
        collect_tuples(
            run_sql(folder, f"SELECT row_id, sales_amount FROM {FINITE_SALES}")
        )
    )
    ranks = dict(collect_tuples(sales_estimates.approx_percentile_ranks(spark, folder)))
    assert len(ranks) == reports.read_reports(spark, folder).count()
    assert {row_id for row_id, rank in ranks.items() if rank is not None} == set(
        amounts
    )
    pairs = sorted({(amount, ranks[row_id]) for row_id, amount in amounts.items()})
    assert len(pairs) == len(set(sales))
    assert [rank for _, rank in pairs] == sorted(rank for _, rank in pairs)
    assert all(
        abs(rank - bisect_right(sales, x) / len(sales)) <= 0.01 for x, rank in pairs
    )


def test_daily_distinct_counts(spark, folder):
    query = f"""
        SELECT {iso_date("sale_date")} AS day, count(*), count(DISTINCT store_id),
            count(DISTINCT sales_amount) FILTER (NOT isnan(sales_amount))
        FROM store_days WHERE day IS NOT NULL GROUP BY ALL ORDER BY day
    """
    assert sorted(
        collect_tuples(sales_estimates.approx_daily_distinct_counts(spark, folder))
    ) == [
        (
            day,
            row_count,
            *[pytest.approx(count, rel=0.15, abs=2) for count in distinct_counts],
        )
        for day, row_count, *distinct_counts in collect_tuples(run_sql(folder, query))
    ]


def test_monthly_rollup(spark, folder, tmp_path):
    subquery = f"(SELECT {iso_date('sale_date')} AS day, * FROM {FINITE_SALES} WHERE day IS NOT NULL)"
    sales_by_month = sorted_values_by_group(
        folder, f"SELECT strftime(day, '%Y-%m'), sales_amount FROM {subquery}"
    )
    summaries_path = str(tmp_path / "days")
    rows = sales_estimates.monthly_summary_rollup(
        spark, folder, summaries_path
    ).collect()
    assert sorted(row[:1] for row in rows) == sorted(sales_by_month)
    for row in rows:
        sales = sales_by_month[row[:1]]
        assert (row.n, row.mean) == (len(sales), pytest.approx(statistics.fmean(sales)))
        assert row.approx_distinct == pytest.approx(len(set(sales)), rel=0.15, abs=2)
        assert rank_distance(sales, row.approx_median, row.n / 2) <= 0.05 * row.n + 2
    summaries_df = spark.read.parquet(summaries_path).select("sale_date")
    assert_same_rows(
        summaries_df, run_sql(folder, f"SELECT DISTINCT day FROM {subquery}")
    )


def test_frequent_item_candidates_have_no_false_negatives(spark, folder):
    rows = collect_tuples(reports.frequent_item_candidates(spark, folder))
    for column in "sales_amount", "customer_count":
        query = f"SELECT {column} FROM store_days WHERE NOT isnan({column})"
        values = sorted_values_by_group(folder, query)[()]
        counts = Counter(values)
        for percent in 40, 1:
            candidates = [value for *key, value in rows if key == [column, percent]]
            frequent = {
                value for value, n in counts.items() if 100 * n > percent * len(values)
            }
            assert frequent <= set(candidates) <= set(counts)
            assert len(set(candidates)) == len(candidates) <= 100 // percent


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (exports.store_sales_profile, [(0,) * 4 + (None,) * 11]),
        (exports.store_sales_outlier_report, []),
        (exports.store_sales_outlier_summary, [(None,) * 4 + (0, 0)]),
        (reports.frequent_item_candidates, []),
        (sales_estimates.approx_five_number_summary, [(0,) + (None,) * 6]),
        (sales_estimates.approx_weekday_quartiles, []),
        (sales_estimates.sampled_quartiles, [(0, 0, None, None, None)]),
        (sales_estimates.approx_percentile_ranks, []),
        (sales_estimates.approx_daily_distinct_counts, []),
        (sales_estimates.monthly_summary_rollup, []),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, expected):
    assert collect_tuples(job(spark, empty_dir)) == expected
