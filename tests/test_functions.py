"""Tests for column expressions against hand-computed values and pure Python results."""

import math
import random
import statistics
from datetime import date
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F
from pytest import approx

from statloom.functions import aggregates, mergeable, text
from statloom.functions.chi_squared import chi_squared_upper_tail
from statloom.functions.mergeable import MergeableAggregate
from statloom.functions.moments import finalize_moments, merge_moments, partial_moments
from statloom.functions.numbers import (
    finite,
    floor_fraction,
    number_array,
    quantile_position,
)
from tests.support import make_df, numbers, collect_tuples

VALUES = [2, 4, 4, 4, 5, 5, 7, 9]
LONG_INVALID_NUMBER = "9" * 9999 + "x"


def apply_column_function(spark, function, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [result for (result,) in collect_tuples(df.select(function(F.col("x"))))]


# The malformed strings below are synthetic test data.
@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            text.parse_double,
            {"1": 1, " -2.5 ": -2.5, "+1.5E+3": 1500, "007": 7, ".5": 0.5, "5.": 5},
            [
                "NaN",
                "Infinity",
                "1e400",
                "1,200.00",
                "1d",
                "0x1p3",
                "\t1",
                "1\n",
                "١",
                LONG_INVALID_NUMBER,
            ],
        ),
        (
            text.parse_integer,
            {" +7 ": 7, "-0012": -12, "2147483647": 2**31 - 1},
            ["7.5", "7.0", "1e3", "2147483648", "-", "1 2"],
        ),
        (
            text.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-2-9",
                "29.02.2024",
                " 2024-02-29",
                "2024-02-29T00",
                "0000-01-01",
            ],
        ),
    ],
)
def test_strict_parsers_parse_valid_input_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    unreadable = [*unreadable, "", " ", None]
    expected = [*readable.values(), *[None] * len(unreadable)]
    assert apply_column_function(spark, function, [*readable, *unreadable]) == expected


def test_csv_parsing_handles_quoted_fields(spark):
    lines = ['a,"b,c","d""e"', "a", 'a,"",c,d,', ' a ,"\\",c']
    fields = apply_column_function(
        spark, lambda line: text.parse_csv_fields(line, ["p", "q", "r s"]), lines
    )
    assert [list(row.values()) for row in fields] == [
        ["a", "b,c", 'd"e'],
        ["a", None, None],
        ["a", None, "c"],
        [" a ", "\\", "c"],
    ]
    for name in "p", "q", "r s":
        extract_field = partial(text.csv_field, names=["p", "q", "r s"], name=name)
        assert apply_column_function(spark, extract_field, lines) == [
            row[name] for row in fields
        ]
    assert apply_column_function(spark, text.csv_field_count, lines) == [3, 1, 5, 3]


def test_random_well_formed_csv_records_round_trip(spark):
    rng = random.Random(0)

    def generate_field():
        return "".join(rng.choices("\", \\a1#\t'é\0", k=rng.randrange(4)))

    def serialize_field(value):
        should_quote = '"' in value or "," in value or rng.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    records = [
        [generate_field() for _ in range(rng.randrange(1, 6))] for _ in range(2000)
    ]
    lines = [",".join(map(serialize_field, record)) for record in records]
    expected = [
        [value or None for value in [*record, "", ""][:3]] for record in records
    ]
    parsed = apply_column_function(
        spark, lambda line: text.parse_csv_fields(line, list("abc")), lines
    )
    assert [list(row.values()) for row in parsed] == expected
    assert apply_column_function(spark, text.csv_field_count, lines) == list(
        map(len, records)
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, -1e308, None, math.nan, math.inf, -math.inf]
    assert apply_column_function(spark, finite, values, "double") == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("share", ["0", "0.07", "0.29", "0.975", "1"])
def test_floor_fraction_and_quantile_position_are_exact_up_to_max_bigint(spark, share):
    counts = [1, 99, 100, 1000, 2**63 - 1]
    fraction = Fraction(share)
    floors = apply_column_function(
        spark, lambda n: floor_fraction(n, float(share)), counts, "bigint"
    )
    positions = apply_column_function(
        spark, lambda n: quantile_position(n, float(share)), counts, "bigint"
    )
    assert floors == [math.floor(fraction * n) for n in counts]
    assert positions == [max(math.ceil(fraction * n), 1) for n in counts]


@pytest.mark.parametrize("values", [[], [0.1, 1 / 3, 5e-324, -math.inf, None, 1e300]])
def test_array_literal_preserves_precision(spark, values):
    assert spark.range(1).select(number_array(values, "double")).first()[0] == values


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select("id", F.lit(0.1).alias("x"))
    stats_df = df.agg(
        aggregates.var_samp("x"),
        aggregates.stddev_pop("x"),
        aggregates.covar_samp("x", "id"),
        aggregates.pearson("x", "id"),
        aggregates.cohens_d("x", F.col("x") * 3),
    )
    assert tuple(stats_df.first()) == (0, 0, 0, None, None)


def test_built_in_mergeable_aggregates(spark):
    stats_df = numbers(spark, [*VALUES, None]).agg(
        mergeable.mean("x"),
        mergeable.variance("x"),
        mergeable.quadratic_mean("x"),
        mergeable.share_below("x", F.lit(5)),
        mergeable.share_at_or_below("x", F.lit(5)),
    )
    assert tuple(stats_df.first()) == approx((5, 4, math.sqrt(5**2 + 4), 0.5, 0.75))


def test_custom_aggregate_supports_multiple_columns(spark):
    weighted_mean = MergeableAggregate(lambda x, w: [x * w, w], lambda n, xw, w: xw / w)
    rows = [("a", 1.0, 1), ("a", 5.0, 3), ("a", None, 100), ("b", None, 1)]
    grouped = make_df(spark, rows, "g string, x double, w int").groupBy("g")
    assert sorted(collect_tuples(grouped.agg(weighted_mean("x", "w"), F.avg("x")))) == [
        ("a", 4, 3),
        ("b", None, None),
    ]


@pytest.mark.parametrize("split", [0, 1, 5, 8])
def test_merged_partial_moments_match_full_dataset(spark, split):
    values = [1e9 + value for value in VALUES]
    df = make_df(spark, enumerate(values), "id int, x double")
    before_split = F.col("id") < split
    a, b = (
        partial_moments(F.when(mask, F.col("x")))
        for mask in (before_split, ~before_split)
    )
    merged_df = df.agg(a.alias("a"), b.alias("b")).select(
        merge_moments(F.col("a"), F.col("b"))
    )
    stats = merged_df.toDF("m").select(*finalize_moments(F.col("m"))).first()
    expected = 1e9 + 5, statistics.variance(values), 1e9 + 5, values[0], values[-1]
    assert tuple(stats) == approx(expected, rel=1e-7)


def tail_by_finite_sum(statistic, dof):
    half_stat = statistic / 2
    exponents = (dof / 2 - i for i in range(1, dof // 2 + 1))
    terms = [
        math.exp(a * math.log(half_stat) - half_stat - math.lgamma(a + 1))
        for a in exponents
    ]
    return math.fsum(terms) + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0)


def test_chi_squared_upper_tail_is_accurate_for_small_and_large_dof(spark):
    cases = [
        (max(dof + zscore * math.sqrt(2 * dof), 1e-9), dof)
        for dof in (1, 2, 3, 4, 5, 10, 51, 198, 1999, 200_001)
        for zscore in (-6, -2, -0.5, 0, 0.1, 1, 1.5, 3, 7, 30)
    ]
    cases += [(dof + 2.0, dof) for dof in (1, 2, 7, 200_001)]
    df = make_df(
        spark, [*cases, (0.0, 3), (5.0, 0), (1e12, 5)], "statistic double, dof bigint"
    )
    p_values = [
        p
        for (p,) in collect_tuples(
            df.select(chi_squared_upper_tail("statistic", "dof"))
        )
    ]
    assert p_values == approx(
        [*(tail_by_finite_sum(*case) for case in cases), 1, 1, 0], 1e-8, 0
    )
