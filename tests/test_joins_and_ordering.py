"""Skew-handling operators match standard Spark results and spread hot keys across partitions."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from statloom.operators.joins import by_group_size, lookup_join, with_group_statistics
from statloom.operators.ordering import top_n_rows, running_totals, with_row_numbers
from statloom.operators.ranks import with_average_ranks
from statloom.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    MAX_TASK_ROWS,
    temporary_settings,
)
from tests.support import assert_same_rows, make_df, physical_plan, collect_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows have a NULL key and the rest span 100 keys."""
    key = F.when(F.col("id") % 2 == 1, F.col("id") % 200)
    return spark.range(0, 4000, numPartitions=16).withColumn("k", key)


def get_max_partition_size(df):
    return max(row[-1] for row in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("by", [[], ["k"]])
def test_group_statistics_match_window_and_overwrite_existing_columns(skewed, by):
    total = F.sum("id")
    stale_df = skewed.withColumn("total", F.lit(0))
    expected_df = skewed.withColumn("total", total.over(Window.partitionBy(*by)))
    assert_same_rows(
        with_group_statistics(stale_df, by, total.alias("total")), expected_df
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("how", "rows"), [("left", 4000), ("inner", 3980), ("anti", 20)]
)
def test_shuffle_lookup_join_spreads_hot_key_across_partitions(skewed, how, rows):
    lookup_df = skewed.groupBy("k").count().filter(~F.col("k").eqNullSafe(1))
    joined_df = lookup_join(skewed, lookup_df, ["k"], "count", how)
    assert joined_df.count() == rows
    assert get_max_partition_size(joined_df) < 1500


@pytest.mark.parametrize(
    "payload", ["repeat('x', 9000)", "sequence(1, 900)", "array(repeat('x', 9000))"]
)
def test_lookup_with_few_wide_rows_is_not_broadcast(spark, skewed, payload):
    narrow_df = skewed.groupBy("k").count()
    limits = {
        MAX_BROADCAST_BYTES: "100000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, limits):
        for lookup_df, expect_shuffle in (narrow_df, False), (
            narrow_df.withColumn("p", F.expr(payload)),
            True,
        ):
            plan = physical_plan(lookup_join(skewed, lookup_df, ["k"], "count"))
            assert ("SortMergeJoin" in plan) is expect_shuffle


@pytest.mark.parametrize(
    ("limit", "expected"),
    [
        (2000, {"small": 4000}),
        (20, {"small": 2000, "large": 2000}),
        (19, {"large": 4000}),
    ],
)
def test_each_group_is_routed_to_exactly_one_branch_by_size(
    spark, skewed, limit, expected
):
    def tag_branch(branch):
        return lambda df: df.withColumn("way", F.lit(branch))

    with temporary_settings(spark, {MAX_GROUP_ROWS: str(limit)}):
        tagged_df = by_group_size(
            skewed, ["k"], tag_branch("small"), tag_branch("large")
        )
    assert dict(collect_tuples(tagged_df.groupBy("way").count())) == expected


@pytest.mark.parametrize("count", [2000, 8000])
@pytest.mark.parametrize("in_large_group", [0, 100])
def test_ranking_keeps_task_size_bounded_as_group_count_grows(
    spark, count, in_large_group
):
    key = F.when(F.col("id") >= in_large_group, F.floor(F.col("id") / 4))
    df = spark.range(count).withColumn("k", key)
    with temporary_settings(spark, {MAX_GROUP_ROWS: "4", MAX_TASK_ROWS: "250"}):
        ranked_df = with_average_ranks(df, {"id": "rank"}, ["k"])
    actual = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(n, (n if n < in_large_group else n % 4) + 1) for n in range(count)]
    assert sorted((row.id, row.rank) for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) <= 400


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("by", [[], ["k"]])
def test_running_totals_match_window_without_partition_skew(skewed, by):
    df = skewed.withColumn("w", F.col("id") % 5)
    window = Window.partitionBy(*by)
    totals_df = running_totals(df, "id", ["w"], by)
    expected_df = df.select(
        "*", F.sum("w").over(window.orderBy("id")), F.sum("w").over(window)
    )
    assert_same_rows(totals_df, expected_df)
    assert get_max_partition_size(totals_df) < 1000


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_and_split_ties_across_partitions(skewed):
    numbered_df = with_row_numbers(skewed.select("k").coalesce(1), ["k"], "number")
    assert collect_tuples(numbered_df) == list(
        zip([None] * 2000 + sorted(list(range(1, 200, 2)) * 20), accumulate([1] * 4000))
    )
    assert get_max_partition_size(numbered_df) < 1000


@pytest.mark.usefixtures("as_if_large")
def test_unranked_null_rows_do_not_cause_partition_skew(skewed):
    ranked_df = with_average_ranks(skewed, {"k": "rank"})
    assert tuple(ranked_df.agg(F.count("rank"), F.sum("rank")).first()) == (
        2000,
        2000 * 2001 / 2,
    )
    assert get_max_partition_size(ranked_df) < 1500


def test_top_n_rows_are_numbered_in_sort_order(spark, skewed):
    assert collect_tuples(top_n_rows(skewed, [F.desc("id")], 2)) == [
        (1, 3999, 199),
        (2, 3998, None),
    ]
    assert collect_tuples(top_n_rows(make_df(spark, [(7,)], "x int"), ["x"], 5)) == [
        (1, 7)
    ]
