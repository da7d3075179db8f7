"""Pairwise correlations between many daily time series.

A self-join on date would produce a row for every pair and day. Instead, each series is collected
into one row, the series are hashed into blocks of a target size, and each pair of blocks forms one
*tile*. A tile is processed by a single task, so a group of any size is distributed across the
cluster and tasks emit only results.

The input must have string keys and at most one row per key and date. Non-finite values are ignored.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.functions.aggregates import has_multiple_values
from statloom.functions.numbers import finite
from statloom.operators.joins import lookup_join, with_group_statistics
from statloom.operators.series_matrix import (
    find_top_correlations,
    correlate_blocks,
    rank_correlations,
)
from statloom.session import task_count
from statloom.workspace import checkpoint

_TILE = ("__low_block", "__high_block")


class _Tile(NamedTuple):
    """The series in a pair of blocks, sorted by name. A block may be paired with itself."""

    names: pa.Array
    matrix: np.ndarray
    left: np.ndarray
    right: np.ndarray
    one_block: bool


def correlate_within_groups(
    df: DataFrame,
    key: str,
    date: str,
    value: str,
    groups_df: DataFrame,
    group: str,
    block_size: int = 128,
) -> DataFrame:
    """Correlate every pair of series that share a ``group`` in ``groups_df``.

    Returns one row per group and pair, with ``<key>_a`` sorting before ``<key>_b``. ``n`` is the
    number of overlapping days. ``pearson`` and ``spearman`` are computed on those days and are NULL
    if there are fewer than two or either series is constant. Keys missing from ``df`` are ignored.
    """
    members_df = checkpoint(groups_df.select(group, key).distinct())
    group_counts_df = members_df.groupBy(key).agg(F.count("*").alias("__listings"))
    series_df = checkpoint(
        _collect_series(df, key, date, value).join(group_counts_df, key)
    )
    # Join the series last to avoid shuffling them when they can be broadcast.
    tiles_df = _assign_tiles(
        members_df, key, [group], F.ceil(F.count("*") / block_size)
    )
    tiled_series_df = lookup_join(tiles_df, series_df, [key], "__listings", "inner")

    def correlate_tile(tile: _Tile) -> dict:
        n_days, pearson = correlate_blocks(
            tile.matrix, tile.left, tile.right, min_days=2
        )
        pair_mask = np.ones(n_days.shape, bool)
        indices = np.nonzero(np.triu(pair_mask, 1) if tile.one_block else pair_mask)
        a, b = np.sort([tile.left[indices[0]], tile.right[indices[1]]], axis=0)
        return {
            f"{key}_a": tile.names.take(a),
            f"{key}_b": tile.names.take(b),
            "n": n_days[indices],
            "pearson": pearson[indices],
            "spearman": rank_correlations(tile.matrix, a, b),
        }

    schema = (
        f"`{key}_a` string, `{key}_b` string, n bigint, pearson double, spearman double"
    )
    return _apply_per_tile(tiled_series_df, key, [group], correlate_tile, schema)


def find_most_correlated(
    df: DataFrame,
    key: str,
    date: str,
    value: str,
    count: int = 5,
    min_days: int = 30,
    block_bytes: int = 32 << 20,
    step: int = 1024,
) -> DataFrame:
    """For each series, find the ``count`` others most correlated with it on overlapping days.

    The search is exact: it compares every pair with at least ``min_days`` overlapping days on which
    neither series is constant. Each series is replicated once per block, so blocks are as large as
    ``block_bytes`` of values allow while still giving every core a tile. Each task processes its
    tile in chunks of ``step`` by ``step`` series and emits only the top matches per series.
    """
    is_eligible = F.col("__varies") & (F.size("__days") >= min_days)
    series_df = checkpoint(_collect_series(df, key, date, value).where(is_eligible))
    blocks_for_memory = F.ceil(F.sum(F.size("__days")) * 8 / block_bytes)
    max_blocks_for_cores = math.isqrt(
        2 * df.sparkSession.sparkContext.defaultParallelism
    )
    blocks_for_cores = F.least(F.ceil(F.count("*") / step), F.lit(max_blocks_for_cores))
    tiles_df = _assign_tiles(
        series_df, key, [], F.greatest(blocks_for_memory, blocks_for_cores)
    )

    def find_top_in_tile(tile: _Tile) -> dict:
        top_k = find_top_correlations(
            tile.matrix, tile.left, tile.right, count, min_days, step
        )
        names = {
            key: tile.names.take(top_k["own"]),
            "partner": tile.names.take(top_k["partner"]),
        }
        return {**names, **{name: top_k[name] for name in ("n", "pearson", "score")}}

    schema = f"`{key}` string, partner string, n bigint, pearson double, score double"
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("score"), "partner")
    )
    return (
        _apply_per_tile(tiles_df, key, [], find_top_in_tile, schema)
        .select(key, rank.alias("place"), "partner", "n", "pearson")
        .where(F.col("place") <= count)
    )


def _collect_series(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Collect each series into one row of arrays, bounded in length by one value per date."""
    finite_value = finite(value)
    point = F.struct(F.unix_date(date).alias("day"), finite_value.alias("value"))
    points = F.collect_list(
        F.when(finite_value.isNotNull() & F.col(date).isNotNull(), point)
    )
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            points["day"].alias("__days"),
            points["value"].alias("__values"),
            has_multiple_values(finite_value).alias("__varies"),
        )
    )


def _assign_tiles(
    df: DataFrame, key: str, by: Sequence[str], num_blocks_expr: Column
) -> DataFrame:
    """Hash each row into a block and replicate it to every tile containing that block.

    ``num_blocks_expr`` is an aggregate expression for the number of blocks per group.
    """
    num_blocks = F.col("__blocks")
    block = F.col("__block")
    other_block = F.col("__other")
    # Set the partition count explicitly, since AQE would coalesce partitions by size.
    return (
        with_group_statistics(df, by, num_blocks_expr.alias("__blocks"))
        .withColumn("__block", F.pmod(F.xxhash64(key), num_blocks))
        .withColumn("__other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            dict(
                zip(
                    _TILE, (F.least(block, other_block), F.greatest(block, other_block))
                )
            )
        )
        .repartition(task_count(df.sparkSession), *by, *_TILE)
    )


def _apply_per_tile(
    series_df: DataFrame,
    key: str,
    by: Sequence[str],
    func: Callable[[_Tile], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile and combine the returned columns into a DataFrame."""

    def process_tile(table: pa.Table) -> pa.Table:
        tile = _build_tile(table.sort_by(key), key)
        if not (len(tile.left) and len(tile.right)):
            return pa.table({})
        results = {
            name: pa.array(data, from_pandas=True) for name, data in func(tile).items()
        }
        num_rows = len(results["n"])
        return pa.table(
            {**{name: pa.repeat(table[name][0], num_rows) for name in by}, **results}
        )

    fields = [*(series_df.schema[name] for name in by), *StructType.fromDDL(schema)]
    tiles_df = series_df.select(*by, *_TILE, "__block", key, "__days", "__values")
    return tiles_df.groupBy(*by, *_TILE).applyInArrow(process_tile, StructType(fields))


def _build_tile(table: pa.Table, key: str) -> _Tile:
    all_days = pc.list_flatten(table["__days"])
    unique_days = pc.unique(all_days).sort()
    columns = pc.index_in(all_days, unique_days).to_numpy()
    rows = pc.list_parent_indices(table["__days"]).to_numpy()
    values = pc.list_flatten(table["__values"]).to_numpy()
    # Days found in only one series affect no pair. Drop them so that a single long series does not
    # widen the matrix.
    is_shared = np.bincount(columns, minlength=len(unique_days)) > 1
    mask = is_shared[columns]
    matrix = np.full((len(table), is_shared.sum()), np.nan)
    matrix[rows[mask], np.cumsum(is_shared)[columns[mask]] - 1] = values[mask]

    block_ids = table["__block"].to_numpy()
    low_block, high_block = (table[name][0].as_py() for name in _TILE)
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    return _Tile(
        table[key].combine_chunks(), matrix, left, right, low_block == high_block
    )
