"""Exact ranking, with tied values assigned their average rank."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.numbers import finite
from statloom.operators.joins import by_group_size, lookup_join
from statloom.operators.ordering import running_totals
from statloom.workspace import checkpoint

_COLUMN = "__column"
_VALUE = "__value"
_RANK = "__rank"
_ROWS = "__rows"
_TIES = "__ties"


def with_average_ranks(
    df: DataFrame, outputs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank columns within their groups, ascending from 1. Only finite values get a rank.

    ``outputs`` maps each input column to its rank column. Groups that fit in one task are ranked
    with a window after a single shuffle. Larger groups are joined to a ranked frequency table.
    """
    return by_group_size(
        df,
        by,
        small=lambda small_df: _rank_in_windows(small_df, outputs, by),
        large=lambda large_df: _rank_with_join(large_df, outputs, by),
    )


def _rank_in_windows(
    df: DataFrame, outputs: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    for column, output in outputs.items():
        window = Window.partitionBy(*by).orderBy(F.asc_nulls_last(_VALUE))
        min_rank = F.rank().over(window)
        max_rank = F.count("*").over(window)
        rank = F.when(F.col(_VALUE).isNotNull(), (min_rank + max_rank) / 2)
        df = df.withColumn(_VALUE, finite(column)).withColumn(output, rank)
    return df.drop(_VALUE)


def _rank_with_join(
    df: DataFrame, outputs: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    values = df.select(
        *by, F.posexplode(F.array(*map(finite, outputs))).alias(_COLUMN, _VALUE)
    )
    keys = [_COLUMN, *by, _VALUE]
    # Missing values get no rank but stay in the lookup so that the join can salt skewed NULL keys.
    counts = values.groupBy(*keys).agg(
        F.count("*").alias(_ROWS), F.count(_VALUE).alias(_TIES)
    )
    tie_count = F.nullifzero(_TIES)
    rank = F.col(f"cumulative_{_TIES}") - (tie_count - 1) / 2
    totals = running_totals(counts, _VALUE, [_TIES], [_COLUMN, *by])
    ranks = checkpoint(totals.select(*keys, _ROWS, rank.alias(_RANK)))
    for index, (column, output) in enumerate(outputs.items()):
        lookup = ranks.filter(F.col(_COLUMN) == index).drop(_COLUMN)
        df = lookup_join(
            df.withColumn(_VALUE, finite(column)), lookup, [*by, _VALUE], _ROWS
        )
        df = df.withColumn(output, F.col(_RANK)).drop(_VALUE, _ROWS, _RANK)
    return df
