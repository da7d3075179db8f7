"""Schema validation for store exports. Expects the output of ``lines.with_line_kinds``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.text import csv_field_count, parse_as, parse_double
from statloom.sources.exports import FIELD_TYPES, FIELDS, with_text_fields
from statloom.sources.lines import BLANK, DATA, HEADER

_QUARANTINE_REASONS = {"short_lines": "too few fields", "bad_sales": "unreadable sales"}


def _quality_checks() -> dict[str, Column]:
    field_count = F.col("field_count")
    sales = F.col("sales_amount")
    return {
        "short_lines": field_count < len(FIELDS),
        "long_lines": field_count > len(FIELDS),
        "missing_sales": sales.isNull(),
        "bad_sales": sales.isNotNull() & parse_double(sales).isNull(),
    }


def _with_audit_columns(lines: DataFrame) -> DataFrame:
    with_field_count = lines.withColumn("field_count", csv_field_count("line_text"))
    return with_text_fields(with_field_count, ["sales_amount"])


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """The data lines that are too short or have unreadable sales, each with its ``reason``."""
    checks = _quality_checks()
    reasons = [
        F.when(checks[name], reason) for name, reason in _QUARANTINE_REASONS.items()
    ]
    return (
        _with_audit_columns(lines.filter(F.col("line_kind") == DATA))
        .select(
            "file_name",
            "line_no",
            "line_text",
            F.concat_ws(", ", *reasons).alias("reason"),
        )
        .filter(F.col("reason") != "")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind and data lines by failed check. A line may fail several."""
    line_counts = lines.groupBy("file_name", "line_kind", "line_text").count()
    kind = F.col("line_kind")
    occurrences = F.col("count")

    def sum_if(condition: Column, value: Column = occurrences) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        _with_audit_columns(line_counts)
        .groupBy("file_name")
        .agg(
            F.sum(occurrences).alias("total_lines"),
            *[
                sum_if(kind == name).alias(f"{name}_lines")
                for name in (BLANK, HEADER, DATA)
            ],
            *[
                sum_if((kind == DATA) & failed).alias(name)
                for name, failed in _quality_checks().items()
            ],
            sum_if(kind == DATA, occurrences - 1).alias("repeated_lines"),
        )
    )


def audit_fields(lines: DataFrame) -> DataFrame:
    """Count the parseable, unparseable and missing values of each field across all data lines."""

    def profile_field(field: str, data_type: str) -> Column:
        parsed_count = F.count(parse_as(field, data_type))
        return F.struct(
            F.lit(field).alias("field_name"),
            F.lit(data_type).alias("data_type"),
            parsed_count.alias("readable"),
            (F.count(field) - parsed_count).alias("unreadable"),
            (F.count("*") - F.count(field)).alias("missing"),
        )

    profiles = [
        profile_field(*field) for field in {**FIELD_TYPES, "sale_date": "date"}.items()
    ]
    raw_df = with_text_fields(lines.filter(F.col("line_kind") == DATA))
    return raw_df.agg(F.array(*profiles).alias("rows")).select(F.inline("rows"))
