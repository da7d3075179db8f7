"""Bootstrap resampling that computes all replicates without a separate scan for each.

Implements the Poisson bootstrap (Hanley and MacGibbon, 2006): each row gets an independent
Poisson(1) weight in every resample, so resamples match the input size on average and can be drawn
in parallel. Duplicate rows are aggregated first and share one draw. Draws are deterministic given
the seed and the values, so row order, partitioning and task retries affect only floating-point
rounding.

A *bootstrap distribution* has one row per group and ``replicate``, with its ``sample_size`` and
one column per statistic. Resamples are numbered from 0, and empty ones are omitted. The replicate
``ORIGINAL`` is the original sample.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.draws import poisson_draw, seeded_hash, uniform_draw
from statloom.functions.mergeable import MERGEABLE_FORMS, MergeableAggregate, Statistic
from statloom.functions.numbers import clamp, integer_divide, quantile_position
from statloom.operators.joins import join_on_keys, with_group_statistics
from statloom.operators.ordering import with_row_numbers
from statloom.operators.prepare import filter_finite_rows
from statloom.operators.resampling_units import (
    COUNT,
    HIGHS,
    KEY,
    LOWS,
    ORIGINAL,
    SUMS,
    WEIGHT,
    split_large_units,
    aggregate_duplicate_rows,
    compute_partial_sums,
    with_weights,
)
from statloom.session import task_count
from statloom.workspace import checkpoint

_CENTRES = "__centres"
_SLICE = "__slice"
_PLACE = "__place"
_PART = "__part"

# Before rows are exploded into copies, frequent values are split into units of at most this count.
_MAX_REPEATED_COUNT = 10_000


@dataclass(frozen=True)
class Quantile:
    """Bootstrap statistic for an exact quantile of the first column.

    The result is an observed value by default. Set ``interpolated`` to interpolate linearly
    between adjacent values, like Spark's ``percentile``.
    """

    share: float
    interpolated: bool = False

    def positions(self, sample_size: Column) -> Column:
        """Return the quantile's 1-based sorted positions and their interpolation weights."""
        if self.interpolated:
            index = (sample_size - 1) * float(self.share)
            fraction = index - F.floor(index)
            positions = [
                (F.floor(index) + 1, 1 - fraction),
                (F.ceil(index) + 1, fraction),
            ]
        else:
            positions = [(quantile_position(sample_size, self.share), F.lit(1.0))]
        return F.array(
            *[F.struct(pos.alias(_PLACE), w.alias(_PART)) for pos, w in positions]
        )


# Equivalents of Spark's built-in aggregates that can be computed without exploding rows.
_DIRECT_FORMS = {
    **MERGEABLE_FORMS,
    F.median: Quantile(0.5, interpolated=True),
    F.min: Quantile(0),
    F.max: Quantile(1),
}


def resample(df: DataFrame, row_key: Sequence[str], seed: int = 0) -> DataFrame:
    """Draw one resample with replacement, numbering each row's copies from 1 in ``copy_no``.

    ``row_key`` must be unique; rows with the same key would be drawn the same number of times.
    """
    num_copies = F.col(WEIGHT)
    return (
        df.withColumn(KEY, uniform_draw(row_key, seed))
        .withColumn(WEIGHT, poisson_draw(F.col(KEY)))
        .withColumn(
            "copy_no",
            F.explode(F.when(num_copies > 0, F.sequence(F.lit(1), num_copies))),
        )
        .drop(KEY, WEIGHT)
    )


def bootstrap_distribution(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, Statistic | Quantile],
    by: Sequence[str] = (),
    replicates: int = 1000,
    seed: int = 0,
    row_key: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the bootstrap distribution of ``statistics`` over rows with all ``columns`` finite.

    A statistic is a ``Quantile`` or any function mapping the columns to a Spark aggregate. All
    statistics share the same resamples, but each uses the cheapest strategy available. A
    ``MergeableAggregate`` needs only weighted sums, and a quantile only the weights of nearby
    values. Spark's moments, median, minimum and maximum use these strategies automatically. Rows
    are exploded into copies only for the remaining aggregates.

    With a unique ``row_key``, each row is drawn independently. Streaming input requires this so
    that resamples do not depend on micro-batch boundaries. ``weight`` names a column of frequency
    weights, giving the number of identical rows that each row represents.
    """
    if replicates < 1:
        raise ValueError(f"There must be at least one replicate, not {replicates}.")
    counted_df = _with_row_counts(df, columns, weight)
    if row_key:
        units = counted_df.select(
            *by, *columns, COUNT, seeded_hash([*by, *row_key], seed).alias(KEY)
        )
    else:
        units = aggregate_duplicate_rows(counted_df, [*by, *columns], seed)
    strategies = defaultdict(dict)
    for name, statistic in statistics.items():
        resolved = _DIRECT_FORMS.get(statistic, statistic)
        dispatch = {
            MergeableAggregate: _bootstrap_from_weighted_sums,
            Quantile: _bootstrap_quantiles,
        }
        strategies[dispatch.get(type(resolved), _from_repeated_rows)][name] = resolved
    if _from_repeated_rows in strategies:
        units = split_large_units(units, _MAX_REPEATED_COUNT)
    if len(strategies) > 1:
        units = checkpoint(units)
    results = [
        func(units, columns, stats, by, replicates)
        for func, stats in strategies.items()
    ]
    if len(results) == 1:
        return results[0]
    merged_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    )
    agg_exprs = [F.max(name).alias(name) for name in statistics]
    return merged_df.groupBy(*by, "replicate", "sample_size").agg(*agg_exprs)


def _with_row_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    count = (F.col(weight) if weight else F.lit(1)).cast("long")
    return (
        filter_finite_rows(df, *columns)
        .withColumn(COUNT, count)
        .filter(F.col(COUNT) > 0)
    )


def _from_repeated_rows(
    units: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, Statistic],
    by: Sequence[str],
    replicates: int,
) -> DataFrame:
    weighted_df = with_weights(
        split_large_units(units, _MAX_REPEATED_COUNT), replicates
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col(WEIGHT).cast("int"))).alias(
        "__copy"
    )
    exploded_df = weighted_df.select(*by, "replicate", *columns, copies)
    agg_exprs = [
        func(*map(F.col, columns)).alias(name) for name, func in statistics.items()
    ]
    return exploded_df.groupBy(*by, "replicate").agg(
        F.count("*").alias("sample_size"), *agg_exprs
    )


def _bootstrap_from_weighted_sums(
    units: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, MergeableAggregate],
    by: Sequence[str],
    replicates: int,
) -> DataFrame:
    centred = columns
    if (
        any(stat.shift_invariant for stat in statistics.values())
        and not units.isStreaming
    ):
        means = [F.sum(F.col(name) * F.col(COUNT)) / F.sum(COUNT) for name in columns]
        units = with_group_statistics(units, by, F.array(*means).alias(_CENTRES))
        centred = [F.col(name) - F.col(_CENTRES)[i] for i, name in enumerate(columns)]

    # Term 0 counts all rows. Each statistic appends a non-null count followed by its own terms.
    terms, agg_exprs, stat_exprs = (
        [F.lit(1.0)],
        {"sample_size": _merged_sum(0).cast("long")},
        [],
    )
    for name, statistic in statistics.items():
        stat_terms = statistic.row_terms(
            *(centred if statistic.shift_invariant else columns)
        )
        offset = len(terms)
        terms += [stat_terms[0].isNotNull().cast("double"), *stat_terms]
        n = _merged_sum(offset)
        inputs = {f"__n_{offset}": n.cast("long")}
        inputs |= {
            f"__mean_{i}": _merged_mean(i, n) for i in range(offset + 1, len(terms))
        }
        agg_exprs |= inputs
        stat_exprs.append(statistic.finish(*map(F.col, inputs)).alias(name))

    sums_df = compute_partial_sums(units, terms, by, replicates)
    if by:
        # Repartition before exploding: a few array rows shuffle faster than a row per replicate.
        sums_df = sums_df.repartition(task_count(units.sparkSession), *by)
    return (
        sums_df.withColumn(
            "replicate", F.explode(F.sequence(F.lit(ORIGINAL), F.lit(replicates - 1)))
        )
        .groupBy(*by, "replicate")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .filter(F.col("sample_size") > 0)
        .select(*by, "replicate", "sample_size", *stat_exprs)
    )


def _merged_sum(term_index: int) -> Column:
    return F.sum(F.col(SUMS)[term_index][F.col("replicate") - ORIGINAL])


def _merged_mean(term_index: int, n: Column) -> Column:
    # Clamp so rounding cannot push the mean outside the value range, especially for constant input.
    low = F.min(F.col(LOWS)[term_index])
    high = F.max(F.col(HIGHS)[term_index])
    return clamp(F.try_divide(_merged_sum(term_index), n), low, high)


def _bootstrap_quantiles(
    units: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, Quantile],
    by: Sequence[str],
    replicates: int,
) -> DataFrame:
    """Compute exact quantiles without sorting each resample.

    The d units are split into about sqrt(d) ordered slices. The first pass finds the slice
    containing each target position in each resample. The second recomputes the weights for those
    slices only.
    """
    value = F.col(columns[0])
    numbered_df = with_row_numbers(units, [*by, value], _SLICE)
    slice_size = math.isqrt(numbered_df.count()) + 1
    sliced_df = numbered_df.withColumn(
        _SLICE, integer_divide(F.col(_SLICE), slice_size)
    )

    size = F.col("sample_size")
    position = F.col(_PLACE)
    replicate_keys = [*by, "replicate"]
    window = Window.partitionBy(*replicate_keys)
    positions = F.array(*[quantile.positions(size) for quantile in statistics.values()])
    targets_df = checkpoint(
        _bootstrap_from_weighted_sums(sliced_df, columns, {}, [*by, _SLICE], replicates)
        .withColumns(
            {"__inside": size, "__through": F.sum(size).over(window.orderBy(_SLICE))}
        )
        .withColumn("sample_size", F.sum(size).over(window))
        .select("*", F.posexplode(positions).alias("__statistic", "__places"))
        .select("*", F.inline("__places"))
        .withColumn(_PLACE, position - F.col("__through") + F.col("__inside"))
        .filter(position.between(1, F.col("__inside")))
        .select(*replicate_keys, _SLICE, "sample_size", "__statistic", _PLACE, _PART)
    )
    if not by:
        # Safe to broadcast: at most two targets per replicate and statistic, for any input size.
        targets_df = F.broadcast(targets_df)

    pruned_df = join_on_keys(
        sliced_df, targets_df.select(*by, _SLICE), [*by, _SLICE], "semi"
    )
    slice_keys = [*replicate_keys, _SLICE]
    cum_weight = F.sum(WEIGHT).over(Window.partitionBy(*slice_keys).orderBy(value, KEY))
    weighted_df = join_on_keys(
        with_weights(pruned_df, replicates), targets_df, slice_keys, "semi"
    )
    agg_exprs = [
        F.sum(F.when(F.col("__statistic") == i, value * F.col(_PART))).alias(name)
        for i, name in enumerate(statistics)
    ]
    return (
        join_on_keys(
            weighted_df.withColumn("__last", cum_weight),
            targets_df,
            slice_keys,
            "inner",
        )
        .filter(position.between(F.col("__last") - F.col(WEIGHT) + 1, F.col("__last")))
        .groupBy(*replicate_keys, "sample_size")
        .agg(*agg_exprs)
    )


def quantile_distribution(
    df: DataFrame,
    column: str,
    share: float = 0.5,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute the bootstrap distribution of an exact quantile in the ``quantile`` column."""
    statistics = {"quantile": Quantile(share)}
    return bootstrap_distribution(
        df, [column], statistics, replicates=replicates, seed=seed
    )
