"""Strict parsers for numbers, dates and CSV fields in string columns.

Spark's casts accept strings that are not valid numbers in a data file (``1d``, ``0x1p3``,
``NaN``), so each parser validates the format first. Invalid input becomes NULL.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.numbers import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"

_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"

# Inside a quoted field, quotes are escaped by doubling and backslashes are literal.
CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_FIELD_PATTERN = '(?:"[^"]*+"|[^,])*+'

# Spark's CSV parser fails the whole job on a line with more fields than this.
_MAX_CSV_FIELDS = 20480


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse ASCII digits that fit in ``data_type``, allowing a sign and surrounding spaces."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a calendar date in strict ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as the given SQL type, using a strict parser if one is available."""
    if data_type == "double":
        return parse_double(text)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == "date":
        return parse_date(text)
    return as_column(text).try_cast(data_type)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the byte order mark (BOM) that some programs write at the start of a file."""
    text = as_column(text)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def parse_csv_fields(line: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse the leading fields of a CSV line into a struct of strings, named by position.

    Missing and empty fields are NULL, and extra fields are ignored.
    """
    line = as_column(line)
    leading_fields = F.regexp_extract(
        line, f"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,{len(names) - 1}}}", 0
    )
    line = F.when(F.octet_length(line) < _MAX_CSV_FIELDS, line).otherwise(
        leading_fields
    )
    return F.from_csv(
        line, ", ".join(f"`{name}` string" for name in names), CSV_DIALECT
    )


def csv_field(line: ColumnOrName, names: Sequence[str], name: str) -> Column:
    """Extract a single field, as ``parse_csv_fields`` would return it.

    The CSV parser is skipped unless a quote appears before the end of the field.
    """
    position = names.index(name) + 1
    prefix = F.substring_index(F.concat(line, F.lit("," * position)), ",", position)
    return F.when(prefix.contains('"'), parse_csv_fields(line, names)[name]).otherwise(
        F.nullif(F.substring_index(prefix, ",", -1), F.lit(""))
    )


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted strings."""
    line = as_column(line)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def csv_field_count(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line as the number of commas outside double quotes, plus one."""
    line = as_column(line)
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, '"[^"]*+"', "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )
