"""Parsing of store exports: CSV lines with nine fields, any of which may be missing or invalid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import (
    csv_field,
    parse_csv_fields,
    parse_as,
    strip_byte_order_mark,
)
from statloom.sources.lines import data_lines, read_lines

# Field names and target types in positional order. Header names are ignored because their
# spelling is inconsistent.
FIELD_TYPES = {
    "store_id": "bigint",
    "day_of_week": "int",
    "sale_date": "string",
    "sales_amount": "double",
    "customer_count": "int",
    "is_open": "int",
    "promo": "int",
    "state_holiday": "string",
    "school_holiday": "string",
}
FIELDS = tuple(FIELD_TYPES)


def with_text_fields(lines: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse each line as nine nullable strings and add the requested fields as columns."""
    if set(fields) == set(FIELDS):
        record = parse_csv_fields("line_text", FIELDS)
    else:
        record = F.struct(
            *[csv_field("line_text", FIELDS, name).alias(name) for name in fields]
        )
    # The generator ensures each line is split once. A filter on a plain column would re-split it.
    return lines.select("*", F.inline(F.array(record)))


def parse_lines(lines: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add the requested fields as typed columns, also keeping the raw customer count string.

    An unparseable field becomes NULL without dropping the line or affecting its other fields.
    """
    parsed_columns = {name: parse_as(name, FIELD_TYPES[name]) for name in fields}
    if "customer_count" in fields:
        parsed_columns["customer_text"] = F.col("customer_count")
    return with_text_fields(lines, fields).withColumns(parsed_columns)


def parse_exports(lines: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse each data line into a typed row."""
    return parse_lines(data_lines(lines), fields).drop("line_text")


def read_raw_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the export files under a folder.

    If exports were concatenated, the byte order mark of each one is stripped.
    """
    return read_lines(spark, folder).withColumn(
        "line_text", strip_byte_order_mark("line_text")
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export files under a folder into one typed row per data line."""
    return parse_exports(read_raw_export_lines(spark, folder)).drop("line_no")


def is_valid_line() -> Column:
    """Check that a parsed line has a store ID and sales amount. Headers and blank lines never do."""
    return F.col("store_id").isNotNull() & F.col("sales_amount").isNotNull()


def parse_valid_sales(lines: DataFrame) -> DataFrame:
    """Parse store ID and sales and keep the valid lines. Stateless, so it also works on streams."""
    return parse_lines(lines, ["store_id", "sales_amount"]).filter(is_valid_line())
