"""Tests for single-column operators against worked examples, brute force and Spark built-ins."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pytest import approx

from statloom.operators import buckets, frequency, prepare, summary
from statloom.operators.approximate import sketched_quantiles
from statloom.operators.distribution import ecdf, exact_quantiles, percentiles
from statloom.operators.outliers import (
    compute_box_plot_stats,
    find_outliers,
    build_outlier_report,
)
from statloom.operators.ranks import with_average_ranks
from statloom.operators.scaling import ScalingModel, with_zscores
from statloom.operators.trimming import trim_by_iqr, trim_by_zscores
from statloom.session import temporary_settings
from tests.support import (
    assert_same_rows,
    make_df,
    numbers,
    physical_plan,
    collect_tuples,
)

VALUES = [2, 4, 4, 4, 5, 5, 7, 9]
MISSING = [None, math.nan]


@pytest.fixture(scope="module")
def example(spark):
    return numbers(spark, VALUES + MISSING)


def test_describe_and_summary_statistics_match_spark_describe(spark):
    df = numbers(spark, VALUES)
    stat_names = ["n", "mean", "stddev_samp", "min_value", "max_value"]
    spark_stats = [tuple(float(row.x) for row in df.describe().collect())]
    assert_same_rows(spark_stats, summary.describe(df).select(*stat_names))
    assert_same_rows(spark_stats, summary.summary_statistics(df, "x", stat_names))


def test_fill_missing_preserves_large_integers_and_strings(spark):
    rows = [(2**62 + 1, math.nan, None), (None, math.inf, "")]
    df = make_df(spark, rows, "a long, b float, c string")
    assert collect_tuples(prepare.fill_missing(df)) == [
        (2**62 + 1, 0, None),
        (0, math.inf, ""),
    ]
    assert prepare.fill_missing(df).dtypes == df.dtypes
    assert prepare.to_numeric_matrix(df).dtypes == [("a", "double"), ("b", "double")]


@pytest.mark.usefixtures("either_size")
def test_with_frequencies_preserves_missing_values_and_existing_columns(example):
    df = example.withColumns({"key": F.lit(1), "frequency": F.lit(2)})
    result_df = frequency.with_frequencies(df, "x", "count", "pmf")
    assert result_df.columns == [*df.columns, "count", "pmf"]
    expected = [(VALUES.count(x), VALUES.count(x) / 8) for x in VALUES] + [
        (2, None)
    ] * 2
    assert_same_rows(result_df.select("count", "pmf"), expected)
    assert_same_rows(
        frequency.with_frequencies(result_df, "x", "count", "pmf"), result_df
    )


def test_mode_and_top_values_break_ties_by_smallest_value(spark):
    tied_df = numbers(spark, [3, 3, 1, 1, 2, *MISSING * 3])
    assert collect_tuples(frequency.mode(tied_df, "x")) == [(1, 2, 2)]
    assert collect_tuples(frequency.top_values(tied_df, "x", 2)) == [
        (1, 1, 2),
        (2, 3, 2),
    ]


def test_frequent_values_uses_exclusive_support_threshold_and_ignores_missing(spark):
    df = numbers(spark, [0.0, -0.0, 0.0, 0.0, -0.0, 7, 7, 7, 7, 1, *MISSING * 20])
    assert collect_tuples(frequency.frequent_values(df, ["x"], 0.4)) == [
        ("x", 1, 0, None, 5, 0.5)
    ]


def test_frequent_values_has_no_false_positives_at_high_cardinality(spark):
    df = spark.range(50_000).select(F.greatest("id", F.lit(9)).alias("x"))
    frequent_df = frequency.frequent_values(df, ["x"], 0.0001)
    assert collect_tuples(frequent_df) == [("x", 1, 9, None, 10, 0.0002)]


def test_box_plot_stats_and_outliers_follow_iqr_rule(example):
    assert collect_tuples(compute_box_plot_stats(example, "x")) == [
        (8, 4, 4, 5, 4, 5, 1, 2)
    ]
    assert sorted(collect_tuples(find_outliers(example, "x"))) == [
        (x, 2.5, 6.5) for x in (2, 7, 9)
    ]
    assert collect_tuples(build_outlier_report(example, "x").summary) == [
        (4, 5, 2.5, 6.5, 10, 3)
    ]


def test_value_on_iqr_fence_is_not_an_outlier(example):
    assert collect_tuples(find_outliers(example, "x", reach=2)) == [(9, 2, 7)]
    assert collect_tuples(build_outlier_report(example, "x", reach=4).summary) == [
        (4, 5, 0, 9, 10, 0)
    ]


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5) | st.floats(-1e6, 1e6), min_size=1, max_size=40))
def test_order_statistics_match_sorted_list(spark, values):
    sorted_values = sorted(map(float, values))
    n = len(values)
    df = numbers(spark, values + MISSING)
    expected = [
        (pct, sorted_values[max(-(-pct * n // 100), 1) - 1]) for pct in range(101)
    ]
    assert_same_rows(percentiles(df, "x"), expected, tolerance=0)
    expected_ecdf = [
        (x, bisect_right(sorted_values, x) / n) for x in set(sorted_values)
    ]
    assert_same_rows(ecdf(df, "x").select("x", "ecdf"), expected_ecdf)
    ranks = [
        (x, (bisect_left(sorted_values, x) + bisect_right(sorted_values, x) + 1) / 2)
        for x in sorted_values
    ]
    assert_same_rows(
        with_average_ranks(df, {"x": "rank"}), ranks + [(x, None) for x in MISSING]
    )


@pytest.mark.usefixtures("either_size")
def test_weighted_quantiles_match_repeated_rows(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), float(rng.randrange(9)), rng.randrange(-1, 5))
        for _ in range(30)
    ]
    repeated_rows = [(group, x, 1) for group, x, weight in rows for _ in range(weight)]
    schema = "g string, x double, w int"
    assert_same_rows(
        exact_quantiles(make_df(spark, rows, schema), "x", by=["g"], weight="w"),
        exact_quantiles(make_df(spark, repeated_rows, schema), "x", by=["g"]),
    )


def test_histograms_match_rdd_histogram(spark, example):
    edges, counts = spark.sparkContext.parallelize(VALUES, 2).histogram(7)
    expected = [
        ("x", bucket, *edges[bucket : bucket + 2], counts[bucket])
        for bucket in range(7)
    ]
    assert sorted(collect_tuples(buckets.histograms(example, ["x"], 7))) == expected
    assert collect_tuples(buckets.histograms(numbers(spark, [3, 3]), ["x"])) == [
        ("x", 0, 3, 3, 2)
    ]


def test_last_bucket_includes_maximum_despite_rounding_error(spark):
    assert 6 * (0.9 / 6) < 0.9
    df = numbers(spark, [0, 0.9, None])
    assert max(collect_tuples(buckets.equal_width_edges(df, "x", 6))) == (6, 0.9)
    bucketed_df = buckets.with_equal_width_buckets(df, "x", 6)
    assert collect_tuples(bucketed_df) == [(0, 0), (0.9, 5), (None, None)]
    assert (
        collect_tuples(buckets.equal_width_edges(numbers(spark, MISSING), "x", 6)) == []
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 8, 9, 100])
def test_with_buckets_matches_spark_ml_bucketizer(spark, count):
    edges = [float(i**2) for i in range(count + 1)]
    df = numbers(spark, edges + [edge + 0.5 for edge in edges[:-1]])
    expected_df = Bucketizer(splits=edges, inputCol="x", outputCol="bucket").transform(
        df
    )
    assert collect_tuples(buckets.with_buckets(df, "x", edges)) == collect_tuples(
        expected_df
    )
    invalid_df = buckets.with_buckets(
        numbers(spark, [-1, edges[-1] + 1, *MISSING]), "x", edges
    )
    assert collect_tuples(invalid_df.select("bucket")) == [(None,)] * 4


def test_zscores_and_scaling_model_match_spark_ml_standard_scaler(spark):
    df = make_df(spark, [(x, 0.1, x * x) for x in VALUES], "x double, c double, y int")
    vectors_df = VectorAssembler(inputCols=df.columns, outputCol="v").transform(df)
    scaler = StandardScaler(
        withMean=True, withStd=True, inputCol="v", outputCol="s"
    ).fit(vectors_df)
    expected_df = scaler.transform(vectors_df).select(
        "y", vector_to_array("s").alias("s")
    )
    features_df = prepare.assemble_features(df, df.columns, "v")
    scaled_df = ScalingModel.fit(features_df, "v").transform(features_df, "v", "s")
    assert_same_rows(scaled_df.select("y", "s"), expected_df)
    assert_same_rows(
        with_zscores(df, "x").select("y", "z"), expected_df.select("y", F.col("s")[0])
    )
    assert with_zscores(df, "x", population=True).agg(F.max("z")).first()[0] == approx(
        2
    )
    assert with_zscores(df, "c").agg(F.count("z")).first()[0] == 0


def test_scaling_model_round_trips_and_refuses_to_overwrite(spark, tmp_path):
    model = ScalingModel((1 / 3, None, 2.0), (0.5, 0.0, 0.0))
    model_path = str(tmp_path / "model")
    model.save(spark, model_path)
    with pytest.raises(Exception, match="already exists"):
        ScalingModel((), ()).save(spark, model_path)
    assert ScalingModel.load(spark, model_path) == model
    long_vector_df = make_df(spark, [([4 / 3, 1.0, 9.0, 1.0],)], "v array<double>")
    assert model.transform(long_vector_df, "v", "v").first().v == [
        approx(2),
        None,
        0,
        None,
    ]


def test_iqr_trimming_reports_each_iteration(example):
    assert collect_tuples(trim_by_iqr(example, "x")) == [
        (1, 8, 5, 4, 5, 3),
        (2, 5, 4.4, 4, 5, 0),
    ]


def trim_by_brute_force(values):
    remaining, iterations = values, 0
    while True:
        mean, stddev = statistics.fmean(remaining), statistics.stdev(remaining)
        inliers = [x for x in remaining if abs(x - mean) <= 3 * stddev or not stddev]
        if inliers == remaining:
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                mean,
                stddev,
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0] * 20 + [-40.0, 1e3, 1e13],
        [1e9 + i % 3 for i in range(50)] + [1e9 + 30],
        [0.1] * 30 + [5.0],
    ],
)
def test_zscore_trimming_matches_brute_force_with_and_without_groups(spark, values):
    df = numbers(spark, values).withColumn("g", F.lit(0))
    expected = [trim_by_brute_force(values)]
    assert_same_rows(trim_by_zscores(df, "x"), expected)
    assert_same_rows(trim_by_zscores(df, "x", ["g"]).drop("g"), expected)


@pytest.mark.parametrize("values", [[0.0, 5e-324, 1e-320], [1.7e308, -1.7e308, 1.0]])
def test_zscore_trimming_keeps_values_when_variance_underflows_or_overflows(
    spark, values
):
    df = numbers(spark, values).withColumn("g", F.lit(0))
    assert [trim_by_zscores(df, "x", by).first().kept for by in ([], ["g"])] == [3, 3]


@pytest.mark.parametrize("width", [2, 20])
def test_narrow_and_wide_models_scale_vectors_of_any_length(spark, width):
    model = ScalingModel((1.0,) * width, (2.0,) * width)
    vectors = [None, [], [math.nan], [5.0] * width, [None, *[5.0] * width]]
    df = make_df(spark, [(vector,) for vector in vectors], "v array<float>")
    expected = [None, [], [None], [2] * width, [None, *[2] * (width - 1), None]]
    assert [row.v for row in model.transform(df, "v", "v").collect()] == expected


def test_summary_statistics_match_column_profile(example):
    stats_df = summary.summary_statistics(example, "x")
    assert stats_df.columns == list(summary.STATISTICS)
    profile_df = summary.profile_column(example, "x", limit=5)
    assert_same_rows(stats_df, profile_df.select(*summary.STATISTICS))
    assert collect_tuples(
        profile_df.select("total_rows", "mode_value", "share_below")
    ) == [(10, 4, 0.5)]


@pytest.mark.usefixtures("either_size")
def test_zscore_trimming_drops_only_values_strictly_beyond_three_stddevs(spark):
    rng, rows = random.Random(0), []
    cases = [
        (203198, 1524),
        *((rng.randrange(10**7), rng.randint(1, 9999)) for _ in range(99)),
    ]
    for store_id, (mean, offset) in enumerate(cases):
        rows += [
            (store_id, cents / 100)
            for cents in [mean] * 17 + [mean - offset, mean + offset]
        ]
    rows += [(-1, value) for value in [2031.98] * 17 + [2016.74, 2047.23]]
    trimmed_df = trim_by_zscores(make_df(spark, rows, "g int, x double"), "x", ["g"])
    expected = [(-1, 2, 17), *((store_id, 0, 19) for store_id in range(100))]
    assert sorted(collect_tuples(trimmed_df.select("g", "rounds", "kept"))) == expected


@pytest.mark.parametrize("name", ["n", "frequency"])
@pytest.mark.parametrize(
    "operator",
    [
        lambda df, column: frequency.mode(df, column, ["g"]),
        lambda df, column: frequency.top_values(df, column, output="rows"),
        lambda df, column: frequency.frequent_values(df, [column], 0.3).drop(
            "column_name"
        ),
        lambda df, column: ecdf(df, column, output="rows"),
        lambda df, column: exact_quantiles(df, column, by=["g"]),
        lambda df, column: compute_box_plot_stats(df, column, ["g"]),
        percentiles,
    ],
)
def test_result_is_independent_of_input_column_name(example, operator, name):
    df = example.withColumn("g", F.lit(0))
    assert_same_rows(operator(df.withColumnRenamed("x", name), name), operator(df, "x"))


@pytest.mark.parametrize(
    "operator", [frequency.value_counts, frequency.top_values, ecdf]
)
def test_output_column_name_collision_raises(example, operator):
    with pytest.raises(ValueError, match="Rename frequency"):
        operator(example.withColumnRenamed("x", "frequency"), "frequency")


def test_box_plot_stats_for_low_and_high_cardinality_groups(spark, either_size):
    low_cardinality = [-40.0, *[1.0] * 20, *[2.0] * 20, *[3.0] * 20, 6.0, 7.0, 7.0]
    high_cardinality = [-90.0, *map(float, range(1, 19)), 90.0]
    rows = (
        [("few", x) for x in low_cardinality]
        + [(None, x) for x in high_cardinality]
        + [("none", None)]
    )
    stats = (
        compute_box_plot_stats(make_df(spark, rows, "g string, x double"), "x", ["g"])
        .orderBy("g")
        .collect()
    )
    assert stats == [
        (None, 20, 4, 9, 14, 1, 18, 1, 1),
        ("few", 64, 1, 2, 3, 1, 6, 1, 2),
    ]


def test_box_plot_stats_scan_input_once(spark, either_size):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(1000)
        .mapInArrow(count_rows, "id long")
        .withColumn("g", F.col("id") < 900)
    )
    assert (
        len(compute_box_plot_stats(df, "id", ["g"]).collect()) == 2
        and rows_read.value == 1000
    )


def test_high_accuracy_sketches_use_tree_merge_and_stay_within_error_bound(spark):
    num_rows = 3_000_000
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "130"}):
        quartiles_df = sketched_quantiles(spark.range(0, num_rows, 1, 140), "id")
        assert physical_plan(quartiles_df).count("Exchange ") == 3
        n, *actual = quartiles_df.first()
    assert n == num_rows and actual == approx(
        [num_rows / 4, num_rows / 2, num_rows * 3 / 4], abs=num_rows / 10_000
    )
