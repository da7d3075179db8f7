"""Running totals, row numbers and top-N rows without sorting a table or group in a single task.

An ordered window moves each group to a single task. These operators range-partition the rows
instead: each range is processed independently, then offset by the totals of the preceding ranges.
Range boundaries are sampled once and checkpointed, so the totals and the rows use the same
boundaries and the rows are shuffled only once.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.numbers import ColumnOrName, number_array
from statloom.operators.joins import join_on_keys
from statloom.session import task_count
from statloom.workspace import checkpoint

_RANGE = "__range"
_SOURCE = "__source"
_SAMPLES_PER_RANGE = 50

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


class _RangeOffset(NamedTuple):
    """A group's sum over the preceding ranges (``before``) and over all ranges (``total``)."""

    before: Column
    total: Column


def running_totals(
    df: DataFrame, order: str, weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cumulative_<weight>`` and ``total_<weight>`` for each integer weight column.

    ``df`` must have one row per group and ``order`` value, as in a frequency table. The cumulative
    weight covers the group's rows up to and including the current row.
    """
    bucketed_df = _with_range_ids(checkpoint(df), F.struct(*by, order))
    window = Window.partitionBy(_RANGE, *by).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partitioned_df = bucketed_df.repartitionById(task_count(df.sparkSession), _RANGE)
    if by:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        partitioned_df = join_on_keys(
            partitioned_df,
            _cross_range_group_offsets(bucketed_df, weights, by),
            [_RANGE, *by],
            "left",
        )
        offsets = [
            _RangeOffset(
                F.zeroifnull(f"__before_{w}"),
                F.coalesce(f"__total_{w}", F.sum(w).over(full_window)),
            )
            for w in weights
        ]
    else:
        offsets = _range_offsets(bucketed_df, [F.sum(weight) for weight in weights])
    results = []
    for weight, offset in zip(weights, offsets):
        results.append(
            (offset.before + F.sum(weight).over(running_window)).alias(
                f"cumulative_{weight}"
            )
        )
        results.append(offset.total.alias(f"total_{weight}"))
    return partitioned_df.select(*df.columns, *results)


def _with_range_ids(df: DataFrame, key: Column) -> DataFrame:
    """Assign distinct keys to roughly equal-sized ranges, one per task, without shuffling rows."""
    num_ranges = task_count(df.sparkSession)
    sample_interval = max(df.count() // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sampled_df = df.filter(F.xxhash64(key) % sample_interval == 0)
    sample = F.col("sample")
    size = F.size("sample").cast("long")
    bounds_expr = F.filter(
        sample, lambda _, i: (i > 0) & (i.cast("long") * num_ranges % size < num_ranges)
    )
    sorted_sample = sampled_df.agg(F.sort_array(F.collect_list(key)).alias("sample"))
    bounds = checkpoint(sorted_sample.select(bounds_expr)).scalar()

    # Binary search for the number of boundaries <= key, using one projection per step.
    range_id = F.col(_RANGE)
    df = df.withColumn(_RANGE, F.lit(0))
    for step in (1 << bit for bit in reversed(range((num_ranges - 1).bit_length()))):
        at_or_above_bound = F.get(bounds, range_id + (step - 1)) <= key
        df = df.withColumn(
            _RANGE, range_id + F.when(at_or_above_bound, step).otherwise(0)
        )
    return df


def _cross_range_group_offsets(
    bucketed_df: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute offsets and totals for groups that span multiple ranges."""
    window = Window.partitionBy(*by).orderBy(_RANGE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_sums = bucketed_df.groupBy(*by, _RANGE).agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    offsets = partial_sums.select(
        *by,
        _RANGE,
        F.count("*").over(full_window).alias("__pieces"),
        *[F.sum(w).over(preceding_window).alias(f"__before_{w}") for w in weights],
        *[F.sum(w).over(full_window).alias(f"__total_{w}") for w in weights],
    )
    # At most two rows per range are broadcast: only its first and last groups can cross a boundary.
    return F.broadcast(offsets.filter(F.col("__pieces") > 1))


def _range_offsets(
    bucketed_df: DataFrame, sums: Sequence[Column]
) -> list[_RangeOffset]:
    """Compute the offsets of each sum for ungrouped data by collecting one row per range."""
    sums_by_range = {
        row[0]: row[1:] for row in bucketed_df.groupBy(_RANGE).agg(*sums).collect()
    }
    zeros = (0,) * len(sums)
    ordered_sums = [
        sums_by_range.get(i, zeros) for i in range(max(sums_by_range, default=0) + 1)
    ]
    return [
        _RangeOffset(
            before=number_array(accumulate(values, initial=0), "long")[F.col(_RANGE)],
            total=F.lit(sum(values)).cast("long"),
        )
        for values in zip(*ordered_sums)
    ]


def with_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output: str
) -> DataFrame:
    """Sort the rows and number them from 1 without gaps. Tied rows get consecutive numbers."""
    # Break ties by input position so that tied rows can be split across partitions. The first
    # sort keeps that position deterministic across task retries.
    partitioned_df = checkpoint(
        df.sortWithinPartitions(*order, *df.columns)
        .withColumn(_SOURCE, F.monotonically_increasing_id())
        .repartitionByRange(*order, _SOURCE)
        .sortWithinPartitions(*order)
        .drop(_SOURCE)
        .withColumns(
            {_RANGE: F.spark_partition_id(), output: _row_number_in_partition()}
        )
    )
    [(offset, _)] = _range_offsets(partitioned_df, [F.count("*")])
    return partitioned_df.withColumn(output, offset + F.col(output)).drop(_RANGE)


def top_n_rows(df: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the first ``count`` rows in the given order, with a 1-based ``place`` column.

    Each task emits only its local top rows, which avoids a global sort.
    """
    top_df = df.orderBy(*order).limit(count).coalesce(1).sortWithinPartitions(*order)
    return top_df.select(_row_number_in_partition().cast("int").alias("place"), "*")


def _row_number_in_partition() -> Column:
    return F.monotonically_increasing_id() % _ROWS_PER_PARTITION + 1
