"""Utilities for CSV data with a header, stored in files or in a string column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statloom.functions.text import (
    CSV_DIALECT,
    split_csv_line,
    is_blank,
    parse_as,
    strip_byte_order_mark,
)
from statloom.session import task_count

_FILE_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_as_text(
    spark: SparkSession, folder: str, names: Sequence[str], null_text: str = ""
) -> DataFrame:
    """Read CSV files as nullable string columns named by position, ignoring the header names."""
    schema = StructType([StructField(name, StringType()) for name in names])
    return (
        spark.read.options(**_FILE_OPTIONS, nullValue=null_text)
        .schema(schema)
        .csv(folder)
    )


def read_csv_with_inferred_schema(
    spark: SparkSession,
    folder: str,
    overrides: Mapping[str, str] | None = None,
    null_text: str = "",
) -> DataFrame:
    """Read CSV files with column names from the header and types inferred from all values.

    ``overrides`` pins the output type of selected columns so that it does not vary with the data.
    Inference only selects the types. Every field is read as a string and converted by the strict
    parser for its type, so its value never depends on other lines or files.
    """
    reader = spark.read.options(**_FILE_OPTIONS, nullValue=null_text)
    inferred_types = dict(reader.csv(folder, inferSchema=True).dtypes)
    raw_df = read_csv_as_text(spark, folder, list(inferred_types), null_text)
    types = {**inferred_types, **(overrides or {})}
    return raw_df.select(
        *[parse_as(f"`{name}`", dtype).alias(name) for name, dtype in types.items()]
    )


def read_whole_csv_files(
    spark: SparkSession, folder: str, name: str, column: str
) -> DataFrame:
    """Read one row per file: the file name minus ``.csv`` in ``name``, the text in ``column``."""
    # The file name is URI-encoded, so a plus sign must not be decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    stem = F.regexp_replace(file_name, r"(?i)\.csv$", "")
    files = spark.read.text(folder, wholetext=True)
    return files.select(stem.alias(name), F.col("value").alias(column))


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files, each with a header, to a folder that does not exist yet."""
    df.write.options(**_FILE_OPTIONS).csv(folder)


def split_csv_texts(files: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Explode a column of CSV file contents into one row per non-blank line after the header.

    The fields in ``names`` are located using each file's own header, and other fields are ignored.
    Values are returned as strings, or NULL if missing or empty.
    """
    other_columns = [name for name in files.columns if name != column]
    num_partitions = task_count(files.sparkSession)
    if files.rdd.getNumPartitions() < num_partitions:
        # CSV text compresses well, so a scan with few partitions can still be expensive to parse.
        files = files.repartition(num_partitions)
    terminated_text = F.concat(strip_byte_order_mark(column), F.lit("\n"))
    normalized_text = F.replace(terminated_text, F.lit("\r\n"), F.lit("\n"))
    lines = F.col("__lines")
    positions = [
        F.array_position(split_csv_line(lines[0]), name).cast("int") for name in names
    ]
    data_line = F.explode(F.slice(lines, 2, F.size(lines)))
    # Wrapping the split in a generator evaluates it once per header or line, not per reference.
    records = (
        files.select(*other_columns, F.split(normalized_text, "\n").alias("__lines"))
        .withColumn("__positions", F.explode(F.array(F.array(*positions))))
        .select(*other_columns, "__positions", data_line.alias("__line"))
        .filter(~is_blank("__line"))
        .withColumn("__fields", F.explode(F.array(split_csv_line("__line"))))
    )
    fields = [
        F.nullif(F.get("__fields", F.col("__positions")[index] - 1), F.lit("")).alias(
            name
        )
        for index, name in enumerate(names)
    ]
    return records.select(*other_columns, *fields)
