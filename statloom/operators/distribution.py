"""Exact empirical cumulative distributions and quantiles.

The p-quantile is the smallest value with at least a fraction p of the values at or below it, so it
is always an observed value. Non-finite values are ignored. Rows are aggregated into a frequency
table, which is range-partitioned and sorted to tolerate heavy skew in groups or values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.numbers import integer_divide, quantile_position
from statloom.operators.joins import by_group_size
from statloom.operators.ordering import running_totals
from statloom.operators.prepare import filter_finite_rows, check_column_conflicts

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Output columns of ``cumulative_counts``, named to avoid collisions with the caller's columns.
VALUE = "__value"
FREQUENCY = "__frequency"
CUMULATIVE = f"cumulative_{FREQUENCY}"
TOTAL = f"total_{FREQUENCY}"


def finite_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per group and finite ``VALUE``, with its ``FREQUENCY``.

    ``weight`` names a column of pre-aggregated counts, so that each row represents that many
    observations. Rows with a NULL or non-positive weight are dropped.
    """
    valid_df = filter_finite_rows(
        df.filter(F.col(weight) > 0) if weight else df, column
    )
    frequency = F.sum(weight) if weight else F.count("*")
    return valid_df.groupBy(*by, F.col(column).alias(VALUE)).agg(
        frequency.alias(FREQUENCY)
    )


def cumulative_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return ``finite_counts`` with per-group ``CUMULATIVE`` and ``TOTAL`` counts."""
    return running_totals(finite_counts(df, column, by, weight), VALUE, [FREQUENCY], by)


def quantile_aggregate(share: float) -> Column:
    """Return an aggregate that selects a quantile from one group of ``cumulative_counts``."""
    return F.min(
        F.when(
            F.col(CUMULATIVE) >= quantile_position(F.col(TOTAL), share), F.col(VALUE)
        )
    )


def quantiles_from_counts(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``exact_quantiles`` from the output of ``cumulative_counts``."""
    quantiles = [quantile_aggregate(p).alias(name) for name, p in probabilities.items()]
    return counts.groupBy(*by).agg(
        F.zeroifnull(F.sum(FREQUENCY)).alias("n"), *quantiles
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with its count ``n`` and a quantile column per named probability.

    An unweighted group that fits in one task is sorted within that task, which saves a shuffle.
    """
    check_column_conflicts(by, ["n", *probabilities])

    def compute_from_sorted_values(input_df: DataFrame) -> DataFrame:
        groups = input_df.groupBy(*by).agg(
            F.count("*").alias("n"), F.sort_array(F.collect_list(column)).alias(VALUE)
        )
        quantiles = [
            F.element_at(VALUE, quantile_position(F.col("n"), p).cast("int")).alias(
                name
            )
            for name, p in probabilities.items()
        ]
        return groups.select(*by, "n", *quantiles)

    def compute_from_counts(input_df: DataFrame) -> DataFrame:
        return quantiles_from_counts(
            cumulative_counts(input_df, column, by, weight), probabilities, by
        )

    if weight:
        return compute_from_counts(df)
    return by_group_size(
        filter_finite_rows(df, column),
        by,
        small=compute_from_sorted_values,
        large=compute_from_counts,
    )


def percentiles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and percentile ``pct``, from 0 (minimum) to 100 (maximum)."""
    check_column_conflicts([*by, column], ["pct"])
    cumulative_count = F.col(CUMULATIVE)
    count_below = cumulative_count - F.col(FREQUENCY)
    first_pct = F.when(count_below == 0, 0).otherwise(
        integer_divide(count_below * 100, F.col(TOTAL)) + 1
    )
    last_pct = integer_divide(cumulative_count * 100, F.col(TOTAL))
    pct_range = F.sequence(first_pct.cast("int"), last_pct.cast("int"))
    counts = cumulative_counts(df, column, by).filter(first_pct <= last_pct)
    return counts.select(
        *by, F.explode(pct_range).alias("pct"), F.col(VALUE).alias(column)
    )


def ecdf(
    df: DataFrame, column: str, by: Sequence[str] = (), output: str = "frequency"
) -> DataFrame:
    """Compute the empirical PMF and CDF at each observed value.

    Returns the counts ``output`` and ``cumulative_count`` and the proportions ``pmf`` and ``ecdf``.
    """
    counts = {output: F.col(FREQUENCY), "cumulative_count": F.col(CUMULATIVE)}
    proportions = {
        name: count / F.col(TOTAL)
        for name, count in zip(("pmf", "ecdf"), counts.values())
    }
    check_column_conflicts([*by, column], counts | proportions)
    output_columns = [expr.alias(name) for name, expr in (counts | proportions).items()]
    return cumulative_counts(df, column, by).select(
        *by, F.col(VALUE).alias(column), *output_columns
    )


def compare_ecdfs(
    df: DataFrame, column: str, samples: Mapping[str, Column]
) -> DataFrame:
    """Evaluate the ECDFs of several samples at every value observed in any of them.

    ``samples`` maps each output column name to the filter condition for that sample. The column
    of an empty sample is all NULL.
    """
    in_any_sample = F.array_contains(F.array(*samples.values()), True)
    counts = (
        filter_finite_rows(df.filter(in_any_sample), column)
        .groupBy(column)
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in samples.items()]
        )
    )
    ecdfs = [
        F.try_divide(f"cumulative_{name}", f"total_{name}").alias(name)
        for name in samples
    ]
    return running_totals(counts, column, list(samples)).select(column, *ecdfs)
