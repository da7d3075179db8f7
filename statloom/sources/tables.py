"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

_QUOTE_SCHEMA = (
    "quote_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint, adj_close double"
)

SCHEMAS = {
    # Daily store reports, typed but not cleaned. Only row_id is unique.
    "store_days": (
        "row_id bigint, store_id bigint, day_of_week int, sale_date string, sales_amount double, "
        "customer_count int, is_open int, promo int, state_holiday string, "
        "school_holiday string, received_at timestamp"
    ),
    # Raw lines from CSV exports of newer store reports.
    "store_export_lines": "file_name string, line_no bigint, line_text string",
    # Daily stock quotes as fetched. A later fetch for the same date supersedes earlier ones.
    "stock_quotes": f"symbol string, {_QUOTE_SCHEMA}, fetched_at timestamp",
    # One downloaded CSV file of quotes per symbol.
    "quote_files": "symbol string, csv_text string",
    # The market index, with one row per trading day.
    "index_quotes": _QUOTE_SCHEMA,
    # Analyst-defined sets of symbols to compare with each other.
    "watchlists": "watchlist_id bigint, symbol string",
    # Taxpayer counts by gender, pre-aggregated per area, year and age band.
    "income_counts": (
        "area_id bigint, tax_year int, age_band string, income string, male_count bigint, "
        "female_count bigint, footnote string"
    ),
    # Skewed measurements before (a) and after (b) a change, as strings. obs_id is unique.
    "skewed_samples": "obs_id bigint, series_id bigint, value_a string, value_b string",
    # High-dimensional feature vectors.
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so that no file is opened until a job runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int = 10_000
) -> DataFrame:
    """Read a table as a file stream. A large backlog is processed in multiple micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def register_view(df: DataFrame, view: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return a query that selects from it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT * FROM {view}")


def read_catalog_table(
    spark: SparkSession, data_dir: str, name: str, existing_table: str | None = None
) -> DataFrame:
    """Read ``existing_table`` through the catalog if given, otherwise the input table ``name``.

    The input table is registered as the view ``input_<name>`` to avoid shadowing a catalog table.
    """
    if not existing_table:
        read_table(spark, data_dir, name).createOrReplaceTempView(f"input_{name}")
    return spark.table(existing_table or f"input_{name}")
