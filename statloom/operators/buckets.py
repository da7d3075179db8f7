"""Equal-width bucketing and histograms. Only finite values are assigned to a bucket."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.numbers import finite, number_array
from statloom.operators.joins import with_group_statistics
from statloom.operators.prepare import filter_finite_rows

_LOW = "__low"
_HIGH = "__high"
_RANGES = "__ranges"
_FOUND = "__found"


def _value_range(column: str) -> list[Column]:
    return [F.min(finite(column)).alias(_LOW), F.max(finite(column)).alias(_HIGH)]


def _effective_bucket_count(buckets: int) -> Column:
    if buckets < 1:
        raise ValueError(f"There must be at least one bucket, not {buckets}.")
    return F.when(F.col(_LOW) < F.col(_HIGH), buckets).otherwise(1)


def _bucket_edge(index: Column, buckets: int) -> Column:
    # Use the maximum as the last edge, since rounding can leave the computed edge just below it.
    low, high = F.col(_LOW), F.col(_HIGH)
    edge = low + index * ((high - low) / buckets)
    return F.when(index < _effective_bucket_count(buckets), edge).otherwise(high)


def equal_width_edges(
    df: DataFrame, column: str, buckets: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's bucket edges as ``edge_no`` and ``edge``, from minimum to maximum.

    A group of constant values has one bucket and therefore two edges.
    """
    ranges = filter_finite_rows(df, column).groupBy(*by).agg(*_value_range(column))
    edge_indices = F.explode(F.sequence(F.lit(0), _effective_bucket_count(buckets)))
    exploded = ranges.filter(F.col(_LOW).isNotNull()).withColumn(
        "edge_no", edge_indices
    )
    return exploded.select(
        *by, "edge_no", _bucket_edge(F.col("edge_no"), buckets).alias("edge")
    )


def with_equal_width_buckets(
    df: DataFrame,
    column: str,
    buckets: int,
    by: Sequence[str] = (),
    output: str = "bucket",
) -> DataFrame:
    """Add each value's 0-based bucket index, using its group's ``equal_width_edges``.

    Each bucket includes its lower edge; the last bucket also includes the maximum.
    """
    value = finite(column)
    edge_indicators = [
        (value >= _bucket_edge(F.lit(i), buckets)).cast("int") for i in range(buckets)
    ]
    bucket = (
        F.least(
            reduce(operator.add, edge_indicators, F.lit(0)),
            _effective_bucket_count(buckets),
        )
        - 1
    )
    df_with_range = with_group_statistics(df, by, *_value_range(column))
    return df_with_range.withColumn(output, F.when(value.isNotNull(), bucket)).drop(
        _LOW, _HIGH
    )


def with_buckets(
    df: DataFrame, column: str, edges: Sequence[float], output: str = "bucket"
) -> DataFrame:
    """Add each value's 0-based bucket index for the given edges, or NULL if it is out of range.

    Each bucket includes its lower edge; the last bucket also includes its upper edge. Edges must
    be non-decreasing, and buckets between duplicate edges stay empty.
    """
    if len(edges) < 2 or not all(lower <= upper for lower, upper in pairwise(edges)):
        raise ValueError("Buckets need at least two edges in ascending order.")
    value = finite(column)
    lower_edges = number_array(edges[:-1], "double")
    # Use one projection per binary search step to stay within whole-stage codegen.
    df = df.withColumn(_FOUND, F.lit(0))
    for bit in reversed(range((len(edges) - 2).bit_length())):
        candidate = F.col(_FOUND) + (1 << bit)
        bucket = F.when(F.get(lower_edges, candidate) <= value, candidate).otherwise(
            F.col(_FOUND)
        )
        df = df.withColumn(_FOUND, bucket)
    in_range = value.between(edges[0], edges[-1])
    return df.withColumn(output, F.when(in_range, F.col(_FOUND))).drop(_FOUND)


def histograms(df: DataFrame, columns: Sequence[str], buckets: int = 5) -> DataFrame:
    """Compute an equal-width histogram of each column, in two scans for any number of columns.

    A value is assigned to bucket ``floor((x - min) / (max - min) * buckets)``, and the maximum to
    the last bucket. Empty buckets appear with frequency 0. A constant column has only bucket 0,
    and a column with no finite values produces no rows.
    """
    low = F.col(_LOW)
    high = F.col(_HIGH)
    bucket = F.col("bucket")
    last_bucket = _effective_bucket_count(buckets) - 1
    ranges = F.array(*[F.struct(*_value_range(name)) for name in columns])
    values = (
        with_group_statistics(df, (), ranges.alias(_RANGES))
        .select(
            _RANGES,
            F.posexplode(F.array(*map(finite, columns))).alias("number", "value"),
        )
        .filter(F.col("value").isNotNull())
        .withColumns(
            {bound: F.col(_RANGES)[F.col("number")][bound] for bound in (_LOW, _HIGH)}
        )
    )
    raw_bucket = F.floor(F.try_divide(F.col("value") - low, high - low) * buckets)
    bucket_counts = (
        values.groupBy(
            "number", _LOW, _HIGH, F.least(raw_bucket, last_bucket).alias("bucket")
        )
        .count()
        .groupBy("number", _LOW, _HIGH)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias(
                "counts"
            )
        )
    )

    def get_lower_edge(index: Column) -> Column:
        return low + index * (high - low) / buckets

    return bucket_counts.withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), last_bucket))
    ).select(
        F.lit(list(columns))[F.col("number")].alias("column_name"),
        "bucket",
        get_lower_edge(bucket).alias("start_point"),
        F.when(bucket < last_bucket, get_lower_edge(bucket + 1))
        .otherwise(high)
        .alias("end_point"),
        F.zeroifnull(F.try_element_at("counts", bucket)).alias("frequency"),
    )
