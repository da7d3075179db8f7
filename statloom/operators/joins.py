"""Skew-tolerant joins that attach global and per-key aggregates to rows."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from statloom.session import (
    max_broadcast_bytes,
    max_group_rows,
    max_task_rows,
    task_count,
)
from statloom.workspace import checkpoint

_GROUP_ROWS = "__group_rows"
_SALTS = "__salts"
_SALT = "__salt"

# Per-row and per-field size in a broadcast hash table, excluding string and array contents.
_ROW_BYTES = 32
_FIELD_BYTES = 8


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame to every row using one scalar subquery."""
    totals_struct = totals.select(F.struct(*totals.columns)).scalar()
    return df.drop(*totals.columns).select("*", F.inline(F.array(totals_struct)))


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared key columns.

    If the right side has no NULL keys, disable ``null_safe`` to use faster plain equality.
    """
    right_aliases = {key: f"__right_{key}" for key in keys}
    equal = F.equal_null if null_safe else operator.eq
    conditions = [
        equal(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with one row per key, using a broadcast or salted join.

    Estimating the lookup's size triggers a job, so it should be stored or checkpointed. A small
    lookup is broadcast. A large one is shuffled, and its ``weight`` column (the expected row count
    per key) determines the number of salts for each key. Hot keys should therefore be included
    even if they have no values to look up.
    """
    row_bytes = reduce(
        operator.add, map(_field_bytes, lookup.schema), F.lit(_ROW_BYTES)
    )
    any_null = F.bool_or(reduce(operator.or_, map(F.isnull, keys)))
    size, total_weight, null_safe = lookup.agg(
        F.sum(row_bytes), F.sum(weight), any_null
    ).first()
    if (size or 0) <= max_broadcast_bytes(lookup.sparkSession):
        return join_on_keys(df, F.broadcast(lookup), keys, how, null_safe)

    rows_per_task = max(total_weight or 0, 1) / task_count(lookup.sparkSession)
    num_salts = F.greatest(F.ceil(F.col(weight) / rows_per_task), F.lit(1))
    # Safe to broadcast: there are always fewer hot keys than partitions.
    hot_keys = lookup.filter(num_salts > 1).select(*keys, num_salts.alias(_SALTS))
    salted_df = join_on_keys(df, F.broadcast(hot_keys), keys, "left").withColumn(
        _SALT, F.spark_partition_id() % F.coalesce(_SALTS, F.lit(1))
    )
    salted_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on_keys(salted_df, salted_lookup, [*keys, _SALT], how).drop(
        _SALT, _SALTS
    )


def _field_bytes(field: StructField) -> Column:
    return _value_bytes(F.col(field.name), field.dataType)


def _value_bytes(value: Column, data_type: DataType) -> Column:
    zero = F.lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=NumericType()):
            payload_bytes = F.array_size(value).cast("long") * _FIELD_BYTES
        case ArrayType() | MapType() | StructType():
            payload_bytes = F.octet_length(F.to_json(value)).cast("long") * _FIELD_BYTES
        case _:
            payload_bytes = zero
    return F.coalesce(payload_bytes, zero) + _FIELD_BYTES


def with_group_statistics(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Append group-level aggregates to each row.

    Equivalent to a window partitioned by ``by``, without requiring a group to fit in one task.
    """
    if not by:
        return with_totals(df, df.agg(*aggregates))
    group_stats = checkpoint(
        df.groupBy(*by).agg(F.count("*").alias(_GROUP_ROWS), *aggregates)
    )
    base_df = df.drop(*group_stats.columns[len(by) :])
    return lookup_join(base_df, group_stats, by, _GROUP_ROWS).drop(_GROUP_ROWS)


def by_group_size(
    df: DataFrame,
    by: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count rows per group, then apply ``small`` if the group fits in one task, else ``large``.

    Both must return the same columns. ``small`` may shuffle a whole group into one partition,
    which is cheaper; ``large`` must not. Ungrouped input always uses ``large``. The number of
    partitions for the small groups scales with their total row count.
    """
    if not by:
        return large(df)
    group_sizes = checkpoint(df.groupBy(*by).agg(F.count("*").alias(_GROUP_ROWS)))
    is_large = F.col(_GROUP_ROWS) > max_group_rows(df.sparkSession)
    small_count_expr = F.zeroifnull(F.sum(F.when(~is_large, F.col(_GROUP_ROWS))))
    has_large_groups, small_count = group_sizes.agg(
        F.bool_or(is_large), small_count_expr
    ).first()
    if not has_large_groups:
        return small(_repartition_by_group(df, by, small_count))
    if not small_count:
        return large(df)
    tagged_df = lookup_join(df, group_sizes.filter(is_large), by, _GROUP_ROWS)
    is_small = F.col(_GROUP_ROWS).isNull()
    small_df, large_df = (
        tagged_df.filter(cond).drop(_GROUP_ROWS) for cond in (is_small, ~is_small)
    )
    return small(_repartition_by_group(small_df, by, small_count)).unionByName(
        large(large_df)
    )


def _repartition_by_group(
    df: DataFrame, by: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by group so that no partition greatly exceeds ``max_task_rows``.

    This replaces the shuffle for a window or aggregation. Spark sizes that shuffle by compressed
    bytes, which greatly underestimates sort memory, and caps its partition count at a fixed number.
    """
    spark = df.sparkSession
    num_partitions = -(-row_count // max_task_rows(spark))
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *by
    )
