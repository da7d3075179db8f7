"""Shuffle-free, row-level preprocessing: casts, missing value handling and feature vectors."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from statloom.functions.numbers import finite, nan_to_null
from statloom.functions.text import parse_as


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def present_value(df: DataFrame, column: str) -> Column:
    """Return the column with NaN converted to NULL. Non-floating-point columns are unchanged."""
    is_floating_point = isinstance(df.schema[column].dataType, FloatType | DoubleType)
    return nan_to_null(column) if is_floating_point else F.col(column)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given SQL types, keeping all rows. Invalid values become NULL."""
    return df.withColumns(
        {name: parse_as(name, data_type) for name, data_type in types.items()}
    )


def cast_and_drop_invalid(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given SQL types and drop rows where any cast yields NULL."""
    for name, data_type in types.items():
        # Wrap in a generator so each string is parsed once instead of again in every filter.
        parsed = F.explode(F.array(parse_as(name, data_type)))
        df = df.withColumn(name, parsed).where(F.col(name).isNotNull())
    return df


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any of the given columns (all columns by default)."""
    return df.na.drop(subset=None if columns is None else list(columns))


def fill_missing(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace NULL and NaN in every numeric column, keeping the column's type."""
    # df.na.fill converts integers through a double, which loses precision beyond 2 ** 53.
    return df.withColumns(
        {
            name: F.coalesce(
                present_value(df, name), F.lit(value).cast(df.schema[name].dataType)
            )
            for name in numeric_columns(df)
        }
    )


def to_numeric_matrix(df: DataFrame) -> DataFrame:
    """Select the numeric columns, cast them to double and fill missing values with 0."""
    return fill_missing(
        df.select(*[F.col(name).cast("double") for name in numeric_columns(df)])
    )


def mask_non_finite(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the columns to double and replace non-finite values with NULL, keeping all rows."""
    return df.withColumns({name: finite(name) for name in columns})


def filter_finite_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the columns to double and keep the rows where all of them are finite."""
    cast_df = df.withColumns({name: F.col(name).cast("double") for name in columns})
    return cast_df.where(_all_finite(columns))


def assemble_features(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Assemble columns into an array of doubles, which is NULL unless all values are finite.

    Use ``pyspark.ml.functions.array_to_vector`` to convert the array for Spark ML estimators.
    """
    features = F.array(*[F.col(name).cast("double") for name in columns])
    return df.withColumn(output, F.when(_all_finite(columns), features))


def _all_finite(columns: Sequence[str]) -> Column:
    # Plain comparisons, unlike a CASE expression, are pushed down to the file scan.
    infinity = float("inf")
    return reduce(
        operator.and_, ((F.col(c) > -infinity) & (F.col(c) < infinity) for c in columns)
    )


def check_column_conflicts(
    input_columns: Iterable[str], result_columns: Iterable[str]
) -> None:
    """Raise ``ValueError`` if a retained input column has the same name as a result column."""
    if conflicts := sorted(
        {name.lower() for name in input_columns} & set(result_columns)
    ):
        raise ValueError(
            f"Rename {', '.join(conflicts)} first: a result column has that name."
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
