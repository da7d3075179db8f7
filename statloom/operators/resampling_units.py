"""Weighted resampling units used to compute bootstrap replicates.

A *unit* represents ``COUNT`` identical rows and has a 64-bit ``KEY`` that determines its weights.
In an array of weights or sums, index 0 is the original sample and index ``r + 1`` is resample r.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from statloom.functions.draws import seeded_hash
from statloom.operators.poisson_weights import PoissonWeights
from statloom.session import task_count

# Replicate ID of the original sample.
ORIGINAL = -1

KEY = "__key"
COUNT = "__count"
WEIGHT = "__weight"
SUMS = "__sums"
LOWS = "__lows"
HIGHS = "__highs"


def aggregate_duplicate_rows(
    df: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Return one unit per distinct combination of ``columns``, summing the input's ``COUNT``."""
    units = df.groupBy(*columns).agg(F.sum(COUNT).alias(COUNT))
    # The hash skips NULL, so without null flags (NULL, 1) and (1, NULL) would get the same draws.
    return units.withColumn(KEY, seeded_hash([*columns, *map(F.isnull, columns)], seed))


def split_large_units(units: DataFrame, max_count: int) -> DataFrame:
    """Split units larger than ``max_count`` into smaller, independently drawn units."""
    size, start = F.lit(max_count), F.col("__start")
    split_df = units.withColumn(
        "__start", F.explode(F.sequence(F.lit(0), F.col(COUNT) - 1, size))
    )
    key = F.when(start == 0, F.col(KEY)).otherwise(F.xxhash64(KEY, start))
    count = F.least(F.col(COUNT) - start, size)
    return split_df.withColumns({KEY: key, COUNT: count}).drop("__start")


def with_weights(units: DataFrame, replicates: int) -> DataFrame:
    """Return one row per unit and ``replicate`` with its ``WEIGHT``, omitting zero weights."""

    @F.arrow_udf("array<bigint>")
    def generate_weights(keys: pa.Array, counts: pa.Array) -> pa.Array:
        matrix = np.empty((len(keys), replicates + 1), np.int64)
        matrix[:, 0] = counts.to_numpy()
        for rows, block in PoissonWeights(replicates).blocks(
            keys.to_numpy(), counts.to_numpy()
        ):
            matrix[rows, 1:] = block
        return _to_list_array(matrix)

    weights = F.posexplode(generate_weights(KEY, COUNT)).alias("replicate", WEIGHT)
    weighted_df = (
        _repartition_units(units, ()).select("*", weights).filter(F.col(WEIGHT) > 0)
    )
    return weighted_df.withColumn("replicate", F.col("replicate") + ORIGINAL)


def compute_partial_sums(
    units: DataFrame, terms: Sequence[Column], by: Sequence[str], replicates: int
) -> DataFrame:
    """Return one row per partition and group with each term's weighted ``SUMS`` per replicate.

    ``LOWS`` and ``HIGHS`` hold each term's minimum and maximum. NULL terms are ignored.
    """
    term_names = [f"__term_{i}" for i in range(len(terms))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = PoissonWeights(replicates)
        for group_key, group in groupby(
            _split_batches_by_group(batches, by), key=itemgetter(0)
        ):
            sums = _sum_group_batches(
                (batch for _, batch in group), term_names, weights
            )
            yield pa.record_batch({**dict(zip(by, group_key)), **sums})

    array_type = ArrayType(DoubleType())
    schema = StructType([units.schema[name] for name in by])
    schema.add(SUMS, ArrayType(array_type)).add(LOWS, array_type).add(HIGHS, array_type)
    named_terms = [term.alias(name) for term, name in zip(terms, term_names)]
    terms_df = _repartition_units(units, by).select(*by, KEY, COUNT, *named_terms)
    return terms_df.mapInArrow(sum_partition, schema)


def _repartition_units(units: DataFrame, by: Sequence[str]) -> DataFrame:
    # Set the partition count explicitly, since AQE would coalesce by size rather than compute cost.
    # Range partitioning keeps a small group in one partition and splits a large one.
    num_tasks = task_count(units.sparkSession)
    df = (
        units.repartitionByRange(num_tasks, *by, KEY)
        if by
        else units.repartition(num_tasks, KEY)
    )
    return df if units.isStreaming else df.sortWithinPartitions(*by, KEY)


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[list[pa.Array], pa.RecordBatch]]:
    """Split batches at group boundaries and yield ``(group key, batch slice)`` pairs."""
    for batch in filter(len, batches):
        is_boundary = np.zeros(len(batch) - 1, bool)
        for name in by:
            codes = (
                batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            is_boundary |= codes[1:] != codes[:-1]
        for start, stop in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
        ):
            yield [batch[name].slice(start, 1) for name in by], batch.slice(
                start, stop - start
            )


def _sum_group_batches(
    batches: Iterable[pa.RecordBatch],
    term_names: Sequence[str],
    weights: PoissonWeights,
) -> dict[str, pa.Array]:
    sums = np.zeros((len(term_names), weights.replicates + 1))
    minima = np.full(len(term_names), np.inf)
    maxima = np.full(len(term_names), -np.inf)
    for batch in batches:
        keys = batch[KEY].to_numpy()
        counts = batch[COUNT].to_numpy()
        values = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in term_names]
        )
        minima = np.fmin(minima, np.fmin.reduce(values, axis=1))
        maxima = np.fmax(maxima, np.fmax.reduce(values, axis=1))
        values[np.isnan(values)] = 0.0
        sums[:, 0] += values @ counts
        for rows, block in weights.blocks(keys, counts):
            sums[:, 1:] += values[:, rows] @ block.astype(np.float64)
    return {
        SUMS: pa.ListArray.from_arrays([0, len(sums)], _to_list_array(sums)),
        LOWS: _to_list_array(minima[None]),
        HIGHS: _to_list_array(maxima[None]),
    }


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
