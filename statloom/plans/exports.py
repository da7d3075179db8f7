"""Jobs that ingest and audit raw store exports and profile their sales.

Exports are read from the ``store_export_lines`` table by default. If ``csv_folder`` is given, the
job reads the source files in that directory instead.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.buckets import histograms
from statloom.operators.effect_size import effect_size_between
from statloom.operators.frequency import with_frequencies
from statloom.operators.joins import with_totals
from statloom.operators.outliers import build_outlier_report
from statloom.operators.prepare import assemble_features, drop_missing
from statloom.operators.scaling import ScalingModel, with_zscores
from statloom.operators.summary import profile_column
from statloom.plans.registry import job
from statloom.plans.reports import SALES, SALES_LIMIT, read_reports
from statloom.sources import export_audit, exports
from statloom.sources.lines import read_lines, with_line_kinds, write_lines
from statloom.sources.tables import register_view, read_table
from statloom.streaming.stored_moments import StoredMoments
from statloom.workspace import checkpoint, new_scratch_path, store

logger = logging.getLogger(__name__)

_LINE_KEY = ("file_name", "line_no")


def read_export_lines(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Read the raw lines of all exports."""
    if csv_folder:
        return exports.read_raw_export_lines(spark, csv_folder)
    return read_table(spark, data_dir, "store_export_lines")


def _read_exported_sales(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    return exports.parse_exports(
        read_export_lines(spark, data_dir, csv_folder), [SALES]
    )


@job
def store_sales_ingest(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Load the exports from text files into the typed view ``store_sales``.

    Archived lines are first written to scratch files, then read back verbatim.
    """
    lines = read_export_lines(spark, data_dir, csv_folder)
    if not csv_folder:
        staging_path = new_scratch_path(spark, "export-files")
        write_lines(lines, staging_path)
        lines = read_lines(spark, staging_path, line_end="\n")
    parsed_df = exports.parse_exports(lines).select(
        "sale_date",
        "store_id",
        "day_of_week",
        "customer_count",
        "promo",
        "is_open",
        "state_holiday",
        "school_holiday",
        SALES,
        "customer_text",
    )
    return register_view(parsed_df, "store_sales")


@job
def export_line_audit(
    spark: SparkSession, data_dir: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Count each export file's line errors by type, and quarantine the invalid lines.

    Quarantined lines are written to a directory that must not already exist, and registered as the
    view ``export_quarantine``.
    """
    quarantine_path = quarantine_folder or new_scratch_path(spark, "export-quarantine")
    lines = with_line_kinds(read_export_lines(spark, data_dir))
    register_view(
        store(export_audit.find_invalid_lines(lines), quarantine_path),
        "export_quarantine",
    )
    logger.info("Unusable export lines are in %s", quarantine_path)
    return export_audit.audit_files(lines)


@job
def export_field_audit(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Count the parseable, unparseable and missing values of each export field."""
    lines = read_export_lines(spark, data_dir, csv_folder)
    return export_audit.audit_fields(with_line_kinds(lines))


@job
def store_sales_profile(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Profile the exported sales in one row, with mode, quadratic mean and fraction below 8000."""
    return profile_column(
        _read_exported_sales(spark, data_dir, csv_folder), SALES, SALES_LIMIT
    )


@job
def store_sales_outlier_report(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Return the export lines whose sales fall outside the IQR fences.

    Each row includes the quartiles, fences, line count and outlier count. The view
    ``store_sales_outlier_summary`` is registered and the counts are logged even with no outliers.
    """
    sales_df = checkpoint(_read_exported_sales(spark, data_dir, csv_folder))
    outliers, summary = build_outlier_report(sales_df, SALES)
    counts = register_view(summary, "store_sales_outlier_summary").first()
    logger.info(
        "%d of %d export lines are outliers", counts.outlier_rows, counts.total_rows
    )
    return with_totals(outliers, summary)


@job
def store_sales_outlier_summary(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Return one row with the IQR fences and outlier count of the exported sales."""
    sales_df = checkpoint(
        _read_exported_sales(spark, data_dir, csv_folder).select(SALES)
    )
    return build_outlier_report(sales_df, SALES).summary


@job
def store_sales_histogram(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Register a ten-bucket histogram of exported sales as the view ``store_sales_histogram``."""
    sales_df = checkpoint(
        _read_exported_sales(spark, data_dir, csv_folder).select(SALES)
    )
    histogram = histograms(sales_df, [SALES], buckets=10)
    return register_view(histogram.drop("column_name"), "store_sales_histogram")


def enrich_sales(df: DataFrame) -> DataFrame:
    """Add the frequency, probability, z-score and scaled value of each row's sales.

    These columns are overwritten if they already exist.
    """
    model = ScalingModel.fit(assemble_features(df, [SALES], "features"), "features")
    enriched_df = with_frequencies(
        with_zscores(df, SALES), SALES, "sales_count", "sales_pmf"
    )
    return _with_scaled_sales(enriched_df, model, "sales_scaled")


def _with_scaled_sales(
    df: DataFrame, model: ScalingModel, output_col: str
) -> DataFrame:
    scaled_df = model.transform(
        assemble_features(df, [SALES], output_col), output_col, output_col
    )
    return scaled_df.withColumn(output_col, F.col(output_col)[0])


@job
def store_sales_enrichment(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Enrich each export line with its sales frequency, probability, z-score and scaled value."""
    enriched_df = enrich_sales(
        checkpoint(_read_exported_sales(spark, data_dir, csv_folder))
    )
    return enriched_df.select(
        *_LINE_KEY, SALES, "sales_count", "sales_pmf", "z", "sales_scaled"
    )


@job
def scale_exports_with_saved_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fit a scaler on historical sales, save and reload it, and standardise the exported sales."""
    model_path = model_folder or new_scratch_path(spark, "sales-scaling-model")
    history_df = assemble_features(read_reports(spark, data_dir), [SALES], "features")
    ScalingModel.fit(history_df, "features").save(spark, model_path)
    model = ScalingModel.load(spark, model_path)
    return _with_scaled_sales(_read_exported_sales(spark, data_dir), model, "sales_z")


@job
def merge_store_moments(
    spark: SparkSession, data_dir: str, state_folder: str | None = None
) -> DataFrame:
    """Merge the exports into persisted partial aggregates and return statistics per store.

    Later runs with the same ``state_folder`` skip the historical data and merge only new files.
    """
    moments = StoredMoments(
        spark, state_folder or new_scratch_path(spark, "store-moments")
    )
    moments.start_from(read_reports(spark, data_dir))
    moments.merge(read_export_lines(spark, data_dir))
    return moments.result()


@job
def export_shift_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's d between each store's exported and historical sales."""
    exports_df = exports.parse_valid_sales(read_export_lines(spark, data_dir))
    history_df = drop_missing(read_reports(spark, data_dir), ["store_id"])
    return effect_size_between(exports_df, SALES, history_df, SALES, ["store_id"]).drop(
        "cohens_d_dof"
    )
