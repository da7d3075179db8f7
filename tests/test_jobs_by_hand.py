"""Tests for jobs on small synthetic datasets against hand-computed or pure Python results."""

import math
import random
import statistics
from datetime import UTC, date, datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pytest import approx

from statloom.operators.series_pairs import find_most_correlated
from statloom.plans import (
    exports,
    features,
    income,
    measurements,
    quotes,
    reports,
    sales_distribution,
    sales_relations,
)
from statloom.sources.tables import read_table
from tests.odd_tables import HEADER
from tests.support import assert_same_rows, make_df, collect_tuples, write_tables

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def make_sales_row(row_id, store_id, sales, promo, customers=1):
    return (
        row_id,
        store_id,
        1,
        "2024-01-01",
        sales,
        customers,
        1,
        promo,
        "0",
        "",
        BASE_TIMESTAMP,
    )


def make_quote_row(symbol, day_offset, price, hours_later=0):
    return (
        symbol,
        day(day_offset),
        *[None] * 5,
        price,
        BASE_TIMESTAMP + timedelta(hours=hours_later),
    )


def make_income_row(area, year, amount, male_count, female_count):
    return area, year, "20-24", amount, male_count, female_count, None


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    sales = [(0.0, 0), (2.0, 0), (4.0, 0), (4.0, 1), (6.0, 1), (8.0, 1), (934.0, 1)]
    lines = [
        HEADER,
        "1,2,2024-04-01,5,7,1,0,a,1",
        "S-1,,2024-02-30,n/a,7.5",
        "",
        HEADER,
    ]
    tables = {
        "store_days": [
            *(
                make_sales_row(row_id, 1, *values)
                for row_id, values in enumerate(sales)
            ),
            make_sales_row(7, 2, math.nan, 0),
            make_sales_row(8, None, None, 1, customers=None),
        ],
        "store_export_lines": [("f", *line) for line in enumerate(lines, start=1)],
        "stock_quotes": [
            *(
                make_quote_row("A", offset, price)
                for offset, price in enumerate([1.0, 2.0, 3.0, 99.0])
            ),
            *(
                make_quote_row("B", offset, price)
                for offset, price in enumerate([1.0, 9.0, 2.0, 5.0])
            ),
            make_quote_row("A", 3, None, hours_later=1),
            make_quote_row("C", 9, 7.0),
        ],
        "index_quotes": [(day(0), *[None] * 5, 100.0), (day(3), *[None] * 5, math.nan)],
        "quote_files": [("D", "Date,Adj Close\n2024-01-01,5\n2024-01-02,6")],
        "watchlists": [
            (1, "A"),
            (1, "B"),
            (1, "B"),
            (1, "b"),
            (2, "A"),
            (2, "C"),
            (3, None),
        ],
        "income_counts": [
            *[make_income_row(1, 2020, "0", 3, None)] * 2,
            make_income_row(1, None, "..", None, 5),
            make_income_row(2, 2020, "60", 1, 2),
            make_income_row(2, 2020, "25", 10, 20),
        ],
        "embeddings": [(1, [1.0, 5.0], 0), (2, [3.0, 5.0], 0)],
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), tables)


def test_count_of_sales_values(spark, folder):
    counts = dict(collect_tuples(reports.count_of_sales_values(spark, folder)))
    assert counts == {"934.0": 1, "934": 1, "0": 1, "-0.001": 0, "abc": 0}


def test_column_distinct_counts(spark, folder):
    constant_cols = (
        "day_of_week sale_date is_open state_holiday school_holiday received_at".split()
    )
    expected = [("row_id", 9, 9, 9), ("store_id", 9, 8, 2), ("sales_amount", 9, 7, 6)]
    expected += [("customer_count", 9, 8, 1), ("promo", 9, 9, 2)]
    expected += [(name, 9, 9, 1) for name in constant_cols]
    assert_same_rows(reports.column_distinct_counts(spark, folder), expected)


def test_drop_incomplete_rows(spark, folder):
    rows = sorted(collect_tuples(reports.drop_incomplete_rows(spark, folder)))
    assert [row[0] for row in rows] == list(range(7)) and rows[0] == make_sales_row(
        0, 1, 0.0, 0
    )[:-1]


def test_income_count_totals(spark, folder):
    expected = [(1, 2020, 6, 0), (1, None, 0, 5), (2, 2020, 11, 22)]
    assert_same_rows(income.income_count_totals(spark, folder), expected)


def test_align_price_series(spark, folder):
    expected = [
        ("A", day(0), 100.0, 1.0),
        ("A", day(3), None, None),
        ("B", day(0), 100.0, 1.0),
    ]
    expected += [
        ("B", day(3), None, 5.0),
        ("C", day(0), 100.0, None),
        ("C", day(3), None, None),
    ]
    assert_same_rows(quotes.align_price_series(spark, folder), expected)


def test_promo_ecdf_comparison(spark, folder):
    expected = [(0.0, 1 / 3, 0.0), (2.0, 2 / 3, 0.0), (4.0, 1.0, 0.25), (6.0, 1.0, 0.5)]
    expected += [(8.0, 1.0, 0.75), (934.0, 1.0, 1.0)]
    assert_same_rows(sales_distribution.promo_ecdf_comparison(spark, folder), expected)


def test_covariate_screening(spark, folder):
    # Contingency table for promo = (0, 1): (3, 3) in the lowest bucket and (0, 1) in the highest.
    statistic = 7 * (3 * 1 - 3 * 0) ** 2 / (6 * 1 * 3 * 4)
    expected = [
        ("promo", 7, statistic, 1, math.erfc(math.sqrt(statistic / 2)), False, False)
    ]
    constant_cols = "day_of_week", "is_open", "state_holiday", "school_holiday"
    expected += [(name, 7, 0.0, 0, 1.0, False, False) for name in constant_cols]
    assert_same_rows(sales_relations.covariate_screening(spark, folder), expected)


def test_store_promo_effects(spark, folder):
    # Q1 = 2 and Q3 = 8 exclude 934 as an outlier, leaving 4, 6, 8 vs. 0, 2, 4 (variance 4 each).
    expected = [(1, 1, 3, 3, 6.0, 2.0, 2.0)]
    assert_same_rows(sales_relations.store_promo_effects(spark, folder), expected)


def test_export_field_audit(spark, folder):
    counts = {
        row[0]: row[2:]
        for row in collect_tuples(exports.export_field_audit(spark, folder))
    }
    malformed = "store_id", "sale_date", "sales_amount", "customer_count"
    missing = "day_of_week", "is_open", "promo", "state_holiday", "school_holiday"
    assert counts == dict.fromkeys(malformed, (1, 1, 0)) | dict.fromkeys(
        missing, (1, 0, 1)
    )


def test_watchlist_correlations(spark, folder):
    expected = [
        (1, "A", "B", 3, 1 / math.sqrt(2 * 38), 0.5),
        (2, "A", "C", 0, None, None),
    ]
    assert_same_rows(quotes.watchlist_correlations(spark, folder), expected)


def test_most_correlated_symbols_with_ties_and_gaps(spark, tmp_path):
    rng = random.Random(0)
    series = {
        f"S{i:02}": {
            n: float(rng.randrange(9)) for n in range(45) if rng.random() < 0.85
        }
        for i in range(16)
    }
    series |= {f"twin{i}": series["S00"] for i in range(7)}
    series["flat"] = dict.fromkeys(range(45), 3.0)
    candidates_by_symbol = {symbol: [] for symbol in series}
    for symbol, other in permutations(series.keys() - {"flat"}, 2):
        if (
            len(common_days := sorted(series[symbol].keys() & series[other].keys()))
            >= 30
        ):
            prices = [
                [series[name][n] for n in common_days] for name in (symbol, other)
            ]
            pearson = statistics.correlation(*prices)
            candidates_by_symbol[symbol].append(
                (-round(pearson, 9), other, len(common_days), pearson)
            )
    expected = [
        (symbol, rank, *candidate[1:])
        for symbol, candidates in candidates_by_symbol.items()
        for rank, candidate in enumerate(sorted(candidates)[:5], start=1)
    ]

    rows = [
        make_quote_row(symbol, *point)
        for symbol, points in series.items()
        for point in points.items()
    ]
    data_dir = write_tables(tmp_path, {"stock_quotes": rows})
    assert_same_rows(quotes.most_correlated_symbols(spark, data_dir), expected)
    prices = read_table(spark, data_dir, "stock_quotes")
    for options in {"step": 2}, {"step": 3, "block_bytes": 1000}:
        result_df = find_most_correlated(
            prices, "symbol", "quote_date", "adj_close", **options
        )
        assert_same_rows(result_df, expected)


def test_scaling_models_are_registered_in_catalog(spark, folder):
    features.standard_scale_features(spark, folder)
    sales = [0, 2, 4, 4, 6, 8, 934]
    promo = [0, 0, 0, 1, 1, 1, 1]
    moments = [
        (statistics.fmean(values), statistics.stdev(values))
        for values in (sales, [1] * 7, promo)
    ]
    expected = [(position, *stats) for position, stats in enumerate(moments)]
    assert_same_rows(spark.table("report_scaling_model"), expected)
    features.standard_scale_wide_vectors(spark, folder)
    assert_same_rows(
        spark.table("embedding_scaling_model"), [(0, 2.0, 2**0.5), (1, 5.0, 0.0)]
    )


def test_bucketed_income_and_aligned_quotes_are_registered_in_catalog(spark, folder):
    income.income_gender_independence(spark, folder)
    buckets_df = spark.sql("SELECT income, bucket FROM bucketed_income")
    assert sorted(collect_tuples(buckets_df)) == [(0, 0), (0, 0), (25, 2), (60, 5)]
    quotes.stock_dependence_report(spark, folder)
    expected = [("D", day(0), 100.0, 5.0), ("D", day(3), None, None)]
    assert_same_rows(spark.table("aligned_quote_files"), expected)


def test_jobs_read_specified_catalog_table_without_shadowing_it(spark, folder):
    counts = [("1", 10, 0), ("9", 0, 10)]
    counts_df = make_df(
        spark, counts, "income string, male_count long, female_count long"
    )
    counts_df.createOrReplaceTempView("income_counts")
    assert income.income_gender_independence(spark, folder).first().dof == 2
    result = income.income_gender_independence(
        spark, "unused", table="income_counts"
    ).first()
    assert (result.statistic, result.dof) == (approx(20), 1)


def test_two_column_bootstraps_accept_custom_table_statistic_and_options(spark):
    rows = [(str(i), "40" if i else "4000") for i in range(41)]
    make_df(spark, rows, "value_a string, value_b string").createOrReplaceTempView(
        "trial"
    )
    options = {"table": "trial", "statistic": F.median, "replicates": 200}
    strict, lenient = (
        measurements.bootstrap_one_tailed_test(
            spark, "unused", tail=tail, **options
        ).first()
        for tail in (0.01, 0.4)
    )
    assert (
        strict.difference == 20
        and strict.second_is_greater
        and strict.ci_lower < lenient.ci_lower
    )
    single_replicate_df = measurements.bootstrap_self_comparison(
        spark, "unused", replicates=1, table="trial"
    )
    assert single_replicate_df.first().ci_lower == single_replicate_df.first().ci_upper
