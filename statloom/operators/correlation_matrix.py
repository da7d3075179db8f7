"""Pairwise correlation and covariance of multiple columns, with one output row per pair.

Each pair uses the rows in which both of its values are finite. Aggregating each pair separately
would recompute a column's moments for every pair it belongs to. Instead, rows are grouped by
missing-value pattern, moments are computed once per pattern, and each pair merges the patterns in
which both of its columns are present.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.correlation import (
    partial_correlation_aggregate,
    merge_correlation_partials,
)
from statloom.operators.prepare import filter_finite_rows, mask_non_finite, union_all
from statloom.operators.ranks import with_average_ranks

_PAIR_COLUMNS = ("column_a", "column_b")

# Each scan reads two column blocks, which bounds the number of patterns and aggregate expressions.
_COLUMNS_PER_BLOCK = 3


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``pearson``, ``covar_samp`` and ``covar_pop`` for all column pairs.

    Pairs satisfy ``column_a <= column_b``, including the diagonal. Up to six columns take one scan.
    """
    block_ids = {
        name: index // _COLUMNS_PER_BLOCK for index, name in enumerate(sorted(columns))
    }
    pairs_by_scan = defaultdict(list)
    for a, b in combinations_with_replacement(block_ids, 2):
        scan_key = (
            (block_ids[a], block_ids[b])
            if block_ids[a] < block_ids[b]
            else (0, max(block_ids[b], 1))
        )
        pairs_by_scan[scan_key].append((a, b))
    partials = union_all(
        _moments_by_missing_pattern(df, pairs) for pairs in pairs_by_scan.values()
    )
    return merge_correlation_partials(partials, "partial", _PAIR_COLUMNS)


def rank_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Spearman correlations over the rows in which all columns are finite."""
    complete_cases = filter_finite_rows(df.select(*columns), *columns)
    ranked = with_average_ranks(complete_cases, {name: name for name in columns})
    matrix = correlation_matrix(ranked, columns).filter(
        F.col("column_a") != F.col("column_b")
    )
    return matrix.select(
        "column_a", "column_b", "n", F.col("pearson").alias("spearman")
    )


def _moments_by_missing_pattern(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute one partial aggregate per column pair and missing-value pattern."""
    columns = sorted({name for pair in pairs for name in pair})
    partial_aggs = [
        F.struct(F.lit(a), F.lit(b), partial_correlation_aggregate(a, b))
        for a, b in pairs
    ]
    # Add an all-NULL row so that every pair appears in the result even if the input is empty.
    placeholder_df = df.sparkSession.range(0, 1, numPartitions=1).select()
    return (
        mask_non_finite(df.select(*columns), *columns)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*map(F.isnull, columns))
        .agg(F.array(*partial_aggs).alias("parts"))
        .select(F.inline("parts").alias(*_PAIR_COLUMNS, "partial"))
    )
