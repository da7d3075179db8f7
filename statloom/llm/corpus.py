"""Corpus table schemas, document keys, and helpers for joining results back to input rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The composite document key: the id and a hash of the text. Neither is ever NULL.
ID, DIGEST = KEY = ("__id", "__digest")
MISSING_ID = (1 << 63) - 1

# Input columns are packed into this struct to avoid name collisions with helper columns.
ROW = "__row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with NULL replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the document key and the given columns."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID))
    return docs.select(
        doc_id.alias(ID), F.xxhash64(text_or_empty()).alias(DIGEST), *columns
    )


def restore_doc_id(key_id: Column) -> Column:
    """Convert a key id back to a ``doc_id``, mapping the ``MISSING_ID`` sentinel to NULL."""
    return F.nullif(key_id, F.lit(MISSING_ID))


def pack_row() -> Column:
    """Pack all columns into the ``ROW`` struct."""
    return F.struct("*").alias(ROW)


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``ROW`` struct. Each result replaces the column of the same name or is appended."""
    # Compute the results before unpacking, since input column names could otherwise shadow
    # references inside higher-order array functions.
    computed = rows.select(
        ROW, *[result.alias(name) for name, result in results.items()]
    )
    new_columns = {name: F.col(name) for name in results}
    names = rows.schema[ROW].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), F.col(ROW)[name]).alias(name) for name in names
    ]
    return computed.select(*row_columns, *new_columns.values())


def join_results_to_rows(
    docs: DataFrame, results: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Left-join packed rows to ``results``, which must be unique on the document key."""
    return select_with_key(docs, pack_row(), *extra_columns).join(
        results, list(KEY), "left"
    )


def with_struct_fields(
    df: DataFrame, result: Column, names: Sequence[str]
) -> DataFrame:
    """Add struct fields as columns. The struct is evaluated once, even with a downstream filter."""
    rows = df.select(pack_row(), F.explode(F.array(result)).alias("result"))
    return unpack_rows(rows, **{name: F.col("result")[name] for name in names})


def with_scalar_lookup(
    df: DataFrame,
    value: Column,
    table: DataFrame,
    func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Pack each row and add ``func(value, table)`` as ``result``; ``table`` is a scalar subquery.

    The scalar is sent to each task once and is never copied into a row, provided that ``func``
    references it only once. The generators act as optimizer barriers that guarantee this and
    prevent downstream filters and projections from re-evaluating the expression.
    """
    return (
        df.select(pack_row(), F.explode(F.array(value)).alias("value"))
        .withColumn("table", table.scalar())
        .select(ROW, func(F.col("value"), F.col("table")).alias("result"))
        .select(ROW, F.explode(F.array("result")).alias("result"))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark would otherwise re-evaluate it for each element in a higher-order array function.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
