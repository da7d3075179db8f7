"""Test bivariate and multivariate operators against worked examples, SQL and Spark built-ins."""

import random
from itertools import combinations_with_replacement

import pytest
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.stat import Statistics
from pyspark.sql import functions as F
from pytest import approx

from statloom.operators.contingency import independence_test
from statloom.operators.correlation import (
    correlation_statistics,
    linear_correlation_statistics,
)
from statloom.operators.correlation_matrix import correlation_matrix
from statloom.operators.effect_size import effect_size_between
from statloom.operators.series import get_latest_records
from statloom.operators.series_pairs import (
    correlate_within_groups,
    find_most_correlated,
)
from statloom.plans import quotes_sql
from statloom.sources.tables import read_table
from tests.support import assert_same_rows, make_df, numbers, run_sql, collect_tuples


def test_nulls_are_skipped_or_zero_filled_depending_on_statistic(spark):
    df = make_df(spark, [(1, 2), (2, None), (3, 7), (4, 8)], "x int, y int")
    assert correlation_statistics(df, "x", "y").first().asDict() == approx(
        {
            "total_rows": 4,
            "n": 3,
            "pearson": 0.984324,
            "spearman": 1,
            "covar_samp": 4.833333,
            "covar_pop": 3.222222,
            "pearson_zero": df.stat.corr("x", "y"),
            "covar_zero": df.stat.cov("x", "y"),
        }
    )


def test_spearman_with_ties_matches_mllib(spark):
    rng = random.Random(3)
    x = [float(rng.randrange(8)) for _ in range(60)]
    y = [float(rng.randrange(5) - value // 2) for value in x]
    expected = Statistics.corr(
        *(spark.sparkContext.parallelize(v, 2) for v in (x, y)), "spearman"
    )
    df = make_df(spark, zip(x, y), "x double, y double").withColumn("g", F.lit(1))
    assert correlation_statistics(df, "x", "y").first().spearman == approx(expected)
    transformed_df = df.withColumn("x", F.exp("x"))
    assert correlation_statistics(
        transformed_df, "x", "y", ["g"]
    ).first().spearman == approx(expected)


def test_wide_correlation_matrix_matches_pairwise_correlations(spark):
    rng, columns = random.Random(4), "abcdefgh"
    rows = [
        {
            name: rng.choice([None, 1e6 + rng.random(), 1e6 - rng.random()])
            for name in columns
        }
        | {"g": 0.1, "h": None}
        for _ in range(40)
    ]
    wide_df = make_df(
        spark,
        [tuple(row.values()) for row in rows],
        " double, ".join(columns) + " double",
    )
    pairs = combinations_with_replacement(columns, 2)
    long_rows = [(a, b, row[a], row[b]) for a, b in pairs for row in rows]
    long_df = make_df(spark, long_rows, "a string, b string, x double, y double")
    assert_same_rows(
        correlation_matrix(wide_df, columns),
        linear_correlation_statistics(long_df, "x", "y", ["a", "b"]),
    )


def make_contingency_df(spark, table):
    cells = [
        (r, c, count) for r, row in enumerate(table) for c, count in enumerate(row)
    ]
    return make_df(spark, cells, "r int, c int, observed bigint")


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    "table",
    [
        [[10, 20], [30, 40]],
        [[10, 20], [20, 20], [30, 20]],
        [[1, 0, 0], [9, 14, 2], [30, 0, 0], [0, 25, 0]],
        [[3 * 10**11, 10**11], [6 * 10**11, 2 * 10**11]],
    ],
)
def test_chi_square_matches_mllib_when_zero_cells_are_omitted(spark, table):
    columns = list(zip(*table))
    expected = Statistics.chiSqTest(
        Matrices.dense(len(table), len(columns), sum(columns, ()))
    )
    result = independence_test(
        make_contingency_df(spark, table).filter("observed > 0"), "r", "c"
    ).first()
    assert (result.statistic, result.p_value) == approx(
        (expected.statistic, expected.pValue)
    )
    assert result.dof == expected.degreesOfFreedom
    assert result.min_observed == min(map(min, table))
    assert result.min_expected == approx(
        min(map(sum, table)) * min(map(sum, columns)) / result.total
    )


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ([[0, 0], [0, 0]], (0, 0, 0, 1, False, None, None, False)),
        ([[6, 0], [0, 0], [9, 0]], (15, 0, 0, 1, False, 6, 6, True)),
        ([[5, 0, 5], [0, 0, 0], [5, 0, 5]], (20, 0, 1, 1, False, 5, 5, True)),
    ],
)
def test_chi_square_ignores_all_zero_rows_and_columns(spark, table, expected):
    assert collect_tuples(
        independence_test(make_contingency_df(spark, table), "r", "c")
    ) == [expected]


def test_cohens_d_between_two_tables(spark):
    first_df = numbers(spark, [2, 4, 4, 4, 5, 5, 7, 9])
    second_df = make_df(spark, [(1,), (2,), (3,), (None,)], "y int")
    result = effect_size_between(first_df, "x", second_df, "y").first()
    assert tuple(result) == approx((8, 3, 5, 2, 1.581710, 1.543487))
    assert effect_size_between(
        second_df, "y", first_df, "x"
    ).first().cohens_d == approx(-result.cohens_d)


@pytest.mark.parametrize("block_size", [1, 5])
def test_series_correlations_are_independent_of_block_size(spark, odd_dir, block_size):
    columns = "symbol", "quote_date", "adj_close"
    quotes_df = read_table(spark, odd_dir, "stock_quotes")
    prices_df = get_latest_records(quotes_df, columns[:2], "fetched_at", columns[2:])
    watchlists_df = read_table(spark, odd_dir, "watchlists")
    assert_same_rows(
        correlate_within_groups(
            prices_df, *columns, watchlists_df, "watchlist_id", block_size
        ),
        run_sql(odd_dir, quotes_sql.WATCHLIST_CORRELATIONS),
    )
    assert_same_rows(
        find_most_correlated(
            prices_df, *columns, block_bytes=300 * block_size, step=block_size
        ),
        run_sql(odd_dir, quotes_sql.MOST_CORRELATED_SYMBOLS),
    )
