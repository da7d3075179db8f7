"""Frequency tables, probability mass functions, modes and frequent items.

NULL and NaN are treated as the same missing value. Frequency ties resolve to the smaller value.
"""

import math
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.numbers import floor_fraction, number_array
from statloom.functions.text import parse_as
from statloom.operators.joins import lookup_join, with_totals
from statloom.operators.ordering import top_n_rows
from statloom.operators.prepare import (
    drop_missing,
    numeric_columns,
    present_value,
    check_column_conflicts,
    union_all,
)
from statloom.workspace import checkpoint

_HASHED_BUCKETS = 4096
_MAX_TRACKED_VALUES = 1_000_000

_VALUE = "__value"
_FREQUENCY = "__frequency"
_PRESENT = "__present"
_TIES = "__ties"
_ITEM_COLUMNS = ("column_name", "number_value", "text_value")


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), output: str = "frequency"
) -> DataFrame:
    """Return unordered counts per group and value, with missing values grouped under NULL."""
    check_column_conflicts([*by, column], [output])
    value = present_value(df, column).alias(column)
    return df.groupBy(*by, value).agg(F.count("*").alias(output))


def with_frequencies(
    df: DataFrame, column: str, count_output: str, pmf_output: str | None = None
) -> DataFrame:
    """Add the frequency of each row's value and, optionally, its probability.

    The probability is the frequency divided by the number of non-missing values. Missing values
    are counted together and get a NULL probability.
    """
    result_df = df.withColumn(_VALUE, present_value(df, column))
    counts = checkpoint(value_counts(result_df, _VALUE, output=_FREQUENCY))
    result_df = lookup_join(result_df, counts, [_VALUE], _FREQUENCY)
    result_df = result_df.withColumn(count_output, F.col(_FREQUENCY))
    if pmf_output:
        frequency = F.when(F.col(_VALUE).isNotNull(), F.col(_FREQUENCY))
        result_df = with_totals(result_df, counts.agg(F.sum(frequency).alias(_PRESENT)))
        result_df = result_df.withColumn(pmf_output, frequency / F.col(_PRESENT))
    return result_df.drop(_VALUE, _FREQUENCY, _PRESENT)


def probability_mass(counts: DataFrame, column: str) -> DataFrame:
    """Add ``pmf`` and ``is_mode`` to a frequency table of non-missing values."""
    totals = counts.agg(
        F.sum("frequency").alias(_PRESENT),
        F.min_by(column, F.struct(-F.col("frequency"), column)).alias(_VALUE),
    )
    return with_totals(counts, totals).select(
        *counts.columns,
        (F.col("frequency") / F.col(_PRESENT)).alias("pmf"),
        (F.col(column) == F.col(_VALUE)).alias("is_mode"),
    )


def count_requested_values(
    df: DataFrame, column: str, raw_values: Sequence[str]
) -> DataFrame:
    """Count occurrences of each requested value, returning the original string in ``asked``.

    Strings are parsed as the column's type. Unparseable or absent values get a count of 0.
    """
    data_type = df.schema[column].dataType.simpleString()
    values = [parse_as(F.lit(raw), data_type) for raw in raw_values]
    count_structs = [
        F.struct(
            F.lit(raw).alias("asked"),
            F.count_if(F.col(column) == value).alias("frequency"),
        )
        for raw, value in zip(raw_values, values)
    ]
    return df.agg(F.array(*count_structs).alias("answers")).select(F.inline("answers"))


def top_values(
    df: DataFrame, column: str, count: int = 5, output: str = "frequency"
) -> DataFrame:
    """Return the most frequent non-missing values, with ``place`` and a count in ``output``."""
    check_column_conflicts([column], ["place"])
    counts = value_counts(drop_missing(df, [column]), column, output=output)
    return top_n_rows(counts, [F.desc(output), column], count)


def mode(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's non-missing mode, its frequency and the number of tied values."""
    aggregates = {
        "mode_value": F.max_by(_VALUE, _FREQUENCY),
        "frequency": F.max(_FREQUENCY),
        "tied_values": F.max_by(_TIES, _FREQUENCY),
    }
    check_column_conflicts(by, aggregates)
    return (
        value_counts(drop_missing(df, [column]), column, by, _FREQUENCY)
        .groupBy(*by, _FREQUENCY)
        .agg(F.min(column).alias(_VALUE), F.count("*").alias(_TIES))
        .groupBy(*by)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )


def frequent_candidates(
    df: DataFrame, columns: Sequence[str], supports: Sequence[float] = (0.4,)
) -> DataFrame:
    """Find candidate frequent items per column and ``support``, in one pass and fixed memory.

    Every value above the support threshold is returned, possibly with false positives close to it.
    For supports of at least 0.5%, there are at most ``1 / support`` candidates. Numeric values are
    returned in ``number_value`` and all others in ``text_value``.
    """
    max_items = math.floor(1 / min(supports))
    # The sketch overestimates a relative frequency by at most 4 / (number of tracked values).
    max_error = min(support - 1 / (math.floor(1 / support) + 1) for support in supports)
    capacity = min(math.ceil(4 / max_error), _MAX_TRACKED_VALUES)

    def build_sketch(index: int, column: str) -> Column:
        name = f"{_VALUE}_{index}"
        sql = f"approx_top_k({name}, {2 * max_items}, {capacity}) FILTER (WHERE {name} IS NOT NULL)"

        def to_item_struct(entry: Column) -> Column:
            item = _item_columns(df, column, entry["item"])
            return F.struct(
                *item, entry["count"].alias(_FREQUENCY), F.count(name).alias(_PRESENT)
            )

        return F.transform(F.expr(sql), to_item_struct)

    values = [
        present_value(df, name).alias(f"{_VALUE}_{i}") for i, name in enumerate(columns)
    ]
    return (
        df.select(*values)
        .agg(F.concat(*starmap(build_sketch, enumerate(columns))).alias("items"))
        .select(F.inline("items"))
        .withColumn("support", F.explode(number_array(supports, "double")))
        .filter(F.col(_FREQUENCY) >= F.col("support") * F.col(_PRESENT))
        .select("support", *_ITEM_COLUMNS)
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.4
) -> DataFrame:
    """Return the exact set of values whose relative frequency exceeds ``support`` in each column.

    Missing values are ignored. The first pass counts hash buckets in fixed memory. A frequent
    value must be in a frequent bucket, so the second pass counts only the values in those buckets.
    """
    buckets = [_hashed_bucket(present_value(df, name)) for name in columns]
    is_frequent = F.col("frequency") > floor_fraction(F.col(_PRESENT), support)
    # Each column has at most 1 / support frequent buckets.
    frequent_buckets = (
        df.select(F.posexplode(F.array(*buckets)).alias("number", "bucket"))
        .groupBy("number", "bucket")
        .agg(F.count("bucket").alias("frequency"))
        .withColumn(_PRESENT, F.sum("frequency").over(Window.partitionBy("number")))
        .filter(is_frequent)
        .collect()
    )

    def count_candidates(index: int, column: str) -> DataFrame:
        bucket_rows = [row for row in frequent_buckets if row.number == index]
        candidates_df = df.filter(
            buckets[index].isin([row.bucket for row in bucket_rows])
        )
        counts = value_counts(candidates_df.select(F.col(column).alias(_VALUE)), _VALUE)
        total = (
            F.lit(bucket_rows[0][_PRESENT] if bucket_rows else 0)
            .cast("long")
            .alias(_PRESENT)
        )
        return counts.select(
            *_item_columns(df, column, F.col(_VALUE)), "frequency", total
        )

    window = Window.partitionBy("column_name").orderBy(
        F.desc("frequency"), *_ITEM_COLUMNS[1:]
    )
    return (
        union_all(
            count_candidates(index, column) for index, column in enumerate(columns)
        )
        .filter(is_frequent)
        .select(
            "column_name",
            F.row_number().over(window).alias("place"),
            *_ITEM_COLUMNS[1:],
            "frequency",
            (F.col("frequency") / F.col(_PRESENT)).alias("share"),
        )
    )


def _hashed_bucket(value: Column) -> Column:
    return F.when(value.isNotNull(), F.pmod(F.hash(value), F.lit(_HASHED_BUCKETS)))


def _item_columns(df: DataFrame, column: str, value: Column) -> list[Column]:
    null = F.lit(None)
    number, text = (value, null) if column in numeric_columns(df) else (null, value)
    fields = F.lit(column), number.cast("double"), text.cast("string")
    return [field.alias(name) for field, name in zip(fields, _ITEM_COLUMNS)]
