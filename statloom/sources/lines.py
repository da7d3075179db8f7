"""Text files as DataFrames with the columns ``file_name``, ``line_no`` and ``line_text``.

A file's header is its first line. Concatenated exports repeat the header later in the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.text import BYTE_ORDER_MARK, is_blank
from statloom.operators.joins import lookup_join, with_group_statistics
from statloom.session import task_count
from statloom.workspace import checkpoint

BLANK = "blank"
HEADER = "header"
DATA = "data"

_FIRST_LINE = "__first_line"


def _first_line() -> Column:
    return F.min_by("line_text", "line_no")


def with_line_kinds(lines: DataFrame) -> DataFrame:
    """Add ``line_kind``: ``BLANK``, ``HEADER`` if equal to the file's first line, or ``DATA``."""
    kind = (
        F.when(is_blank("line_text"), BLANK)
        .when(F.col("line_text") == F.col(_FIRST_LINE), HEADER)
        .otherwise(DATA)
    )
    with_headers = with_group_statistics(
        lines, ["file_name"], _first_line().alias(_FIRST_LINE)
    )
    return with_headers.withColumn("line_kind", kind).drop(_FIRST_LINE)


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank and header lines. Duplicate data lines are kept."""
    return with_line_kinds(lines).filter(F.col("line_kind") == DATA).drop("line_kind")


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read all text files under a folder as lines, splitting on LF, CRLF or CR by default.

    Large files are read in multiple splits, so ``line_no`` is a struct that sorts in file order
    rather than a sequential number. Lines are unchanged, except that one leading byte order mark
    (BOM) per file is stripped if present.
    """
    files = spark.read.text(folder, lineSep=line_end, recursiveFileLookup=True)
    split_offset = F.col("_metadata.file_block_start").alias("split")
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(split_offset, F.monotonically_increasing_id().alias("row")).alias(
            "line_no"
        ),
        F.col("value").alias("line_text"),
    )


def write_lines(lines: DataFrame, folder: str, file_bytes: int = 64 << 20) -> None:
    """Write a DataFrame of lines to a new folder as text files with LF line endings.

    Each line is written to a file that starts with its source file's header. Files with the same
    header are combined and split into shards of about ``file_bytes``, which avoids both oversized
    files and the small files problem regardless of the input layout.
    """
    text = F.col("line_text")
    first_line = F.col(_FIRST_LINE)
    file_size = F.sum(F.octet_length(text) + 1).alias("bytes")
    files = checkpoint(
        lines.groupBy("file_name").agg(_first_line().alias(_FIRST_LINE), file_size)
    )
    num_shards = F.ceil(F.sum("bytes") / file_bytes).alias("shards")
    files = files.withColumn("header", F.sha2(first_line, 256))
    files = checkpoint(with_group_statistics(files, ["header"], num_shards))

    sort_keys = ["line_no", "file_name"]
    is_first_in_shard = (
        F.row_number().over(Window.partitionBy("file").orderBy(*sort_keys)) == 1
    )
    with_header = F.concat_ws("\n", F.when(text != first_line, first_line), text)
    # Readers strip a file's leading BOM. Prepend one so that any BOM that is part of the header
    # is preserved on read.
    with_bom = F.concat(F.lit(BYTE_ORDER_MARK), with_header)
    (
        lookup_join(lines, files, ["file_name"], "bytes")
        .withColumn(
            "file", F.concat_ws("-", "header", F.pmod(F.xxhash64(*sort_keys), "shards"))
        )
        .repartition(task_count(lines.sparkSession), "file")
        .withColumn("line_text", F.when(is_first_in_shard, with_bom).otherwise(text))
        .sortWithinPartitions("file", *sort_keys)
        .select("file", "line_text")
        .write.partitionBy("file")
        .text(folder)
    )
