"""Percentile confidence intervals and hypothesis tests from bootstrap distributions.

Given B sorted replicates of a statistic, the interval bounds are at the 0-based indices
``floor(tail * B)`` and ``floor((1 - tail) * B)``. A tail of 0.025 gives a 95% interval.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions import mergeable
from statloom.functions.mergeable import Statistic
from statloom.functions.numbers import to_exact_fraction, floor_fraction
from statloom.operators.frequency import value_counts
from statloom.operators.prepare import create_local_dataframe, union_all
from statloom.operators.resampling import ORIGINAL, bootstrap_distribution
from statloom.workspace import checkpoint

_PROGRESS_SCHEMA = (
    "round_no int, n bigint, replicates bigint, ci_lower double, ci_upper double"
)


def _original_sample_value(column: str) -> Column:
    return F.max(F.when(F.col("replicate") == ORIGINAL, F.col(column)))


def _interval(statistic: str, tail: float) -> list[Column]:
    if not 0 < tail < 0.5:
        raise ValueError(f"A tail must lie strictly between 0 and 0.5, not at {tail}.")
    # The collected list has one entry per replicate, regardless of the input size.
    estimates = F.sort_array(
        F.collect_list(F.when(F.col("replicate") != ORIGINAL, F.col(statistic)))
    )
    count = F.size(estimates).cast("long")
    return [
        _original_sample_value(statistic).alias("estimate"),
        count.alias("replicates"),
        F.get(estimates, floor_fraction(count, tail).cast("int")).alias("ci_lower"),
        F.get(
            estimates, floor_fraction(count, 1 - to_exact_fraction(tail)).cast("int")
        ).alias("ci_upper"),
    ]


def percentile_intervals(
    distribution: DataFrame, by: Sequence[str] = (), tail: float = 0.025
) -> DataFrame:
    """Aggregate a bootstrap distribution to one row per group and ``statistic_name``.

    ``n`` and ``estimate`` describe the original sample. ``ci_lower`` and ``ci_upper`` come from
    the ``replicates`` in which the statistic is defined.
    """
    statistic_names = [
        c for c in distribution.columns if c not in (*by, "replicate", "sample_size")
    ]
    n = F.zeroifnull(_original_sample_value("sample_size")).alias("n")
    intervals = [
        F.struct(F.lit(name).alias("statistic_name"), n, *_interval(name, tail))
        for name in statistic_names
    ]
    return (
        distribution.groupBy(*by)
        .agg(F.array(*intervals).alias("rows"))
        .select(*by, F.inline("rows"))
    )


def bootstrap_intervals(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, Statistic],
    by: Sequence[str] = (),
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
) -> DataFrame:
    """Compute ``percentile_intervals`` for all the given statistics from the same resamples."""
    distribution = bootstrap_distribution(df, columns, statistics, by, replicates, seed)
    return percentile_intervals(distribution, by, tail)


def _rejects_null_hypothesis(null_value: float) -> Column:
    return ~((F.col("ci_lower") < null_value) & (F.col("ci_upper") > null_value))


def bootstrap_test(
    df: DataFrame,
    column: str,
    null_value: float,
    statistic: Statistic = mergeable.mean,
    by: Sequence[str] = (),
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
) -> DataFrame:
    """Run a two-sided test per group, rejecting unless ``null_value`` is strictly inside the CI."""
    intervals = bootstrap_intervals(
        df, [column], {"result": statistic}, by, replicates, tail, seed
    )
    return intervals.drop("statistic_name").withColumn(
        "reject_h0", _rejects_null_hypothesis(null_value)
    )


def bootstrap_difference(
    first_df: DataFrame,
    first_column: str,
    second_df: DataFrame,
    second_column: str,
    statistic: Statistic = mergeable.mean,
    by: Sequence[str] = (),
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
) -> DataFrame:
    """Compute a per-group confidence interval for the difference in a statistic (second - first).

    The samples are resampled independently, even if they are the same column. Each row has the
    sample sizes ``n1`` and ``n2``, the ``estimate`` and its interval, ``reject_h0`` for a two-sided
    test of no difference, and ``second_is_greater`` for a one-sided test at level ``tail``.
    """

    def bootstrap_sample(sample_id: int, df: DataFrame, column: str) -> DataFrame:
        statistics = {f"result{sample_id}": statistic}
        sample_seed = 2 * seed + sample_id
        distribution = bootstrap_distribution(
            df, [column], statistics, by, replicates, sample_seed
        )
        return distribution.withColumnRenamed("sample_size", f"n{sample_id}")

    differences = (
        bootstrap_sample(1, first_df, first_column)
        .unionByName(
            bootstrap_sample(2, second_df, second_column), allowMissingColumns=True
        )
        .groupBy(*by, "replicate")
        .agg(
            F.max("n1").alias("n1"),
            F.max("n2").alias("n2"),
            (F.max("result2") - F.max("result1")).alias("difference"),
        )
    )
    sample_sizes = [
        F.zeroifnull(_original_sample_value(name)).alias(name) for name in ("n1", "n2")
    ]
    intervals = differences.groupBy(*by).agg(
        *sample_sizes, *_interval("difference", tail)
    )
    decisions = {
        "reject_h0": _rejects_null_hypothesis(0),
        "second_is_greater": F.col("ci_lower") > 0,
    }
    return intervals.withColumns(decisions)


def bootstrap_until_converged(
    df: DataFrame,
    column: str,
    statistic: Statistic = mergeable.mean,
    replicates: int = 1000,
    tail: float = 0.025,
    tolerance: float = 0.01,
    max_batches: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Add batches of ``replicates`` resamples until the confidence interval converges.

    Returns one row per batch, with the interval over all resamples so far. Stops once neither
    bound changes by more than ``tolerance`` times the previous width, or after ``max_batches``
    batches. Each batch is checkpointed so that it is never recomputed.
    """
    counts = checkpoint(value_counts(df, column, output="__rows"))
    batches, history = [], []
    for batch_index in range(max_batches):
        options = {
            "replicates": replicates,
            "seed": seed * max_batches + batch_index,
            "weight": "__rows",
        }
        batch = bootstrap_distribution(
            counts, [column], {"result": statistic}, **options
        )
        batches.append(checkpoint(batch))
        interval = percentile_intervals(union_all(batches), tail=tail).first()
        if not interval.n:
            break
        history.append(
            (
                batch_index + 1,
                interval.n,
                interval.replicates,
                interval.ci_lower,
                interval.ci_upper,
            )
        )
        if batch_index and _has_converged(
            history[-2][-2:], history[-1][-2:], tolerance
        ):
            break
    return create_local_dataframe(df.sparkSession, history, _PROGRESS_SCHEMA)


def _has_converged(
    previous: Sequence[float | None], current: Sequence[float], tolerance: float
) -> bool:
    if None in previous:
        return False
    max_change = tolerance * (previous[1] - previous[0])
    return all(abs(new - old) <= max_change for old, new in zip(previous, current))
