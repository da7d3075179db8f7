"""Stock quote jobs. A stock's daily price is the most recently fetched adjusted close for that day.

Jobs on raw files read the ``quote_files`` table, or the ``<symbol>.csv`` files in ``csv_folder``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.aggregates import count_complete_pairs
from statloom.functions.mergeable import share_at_or_below, share_below
from statloom.functions.numbers import finite
from statloom.functions.text import parse_date, parse_double
from statloom.operators.buckets import histograms
from statloom.operators.correlation import correlation_statistics
from statloom.operators.outliers import find_outliers
from statloom.operators.prepare import (
    mask_non_finite,
    numeric_columns,
    to_numeric_matrix,
)
from statloom.operators.series import align_with_base, get_latest_records
from statloom.operators.series_pairs import (
    correlate_within_groups,
    find_most_correlated,
)
from statloom.plans.registry import job
from statloom.sources.csv import (
    read_csv_with_inferred_schema,
    read_whole_csv_files,
    split_csv_texts,
    write_csv,
)
from statloom.sources.tables import register_view, read_table
from statloom.workspace import checkpoint, new_scratch_path

_QUOTE_KEY = ("symbol", "quote_date")

# Maps each CSV header in a quote file to its output column name and data type.
_FILE_COLUMNS = {
    "Date": ("quote_date", "date"),
    "Open": ("open_price", "double"),
    "High": ("high_price", "double"),
    "Low": ("low_price", "double"),
    "Close": ("close_price", "double"),
    "Volume": ("volume", "bigint"),
    "Adj Close": ("adj_close", "double"),
}


def _read_latest_quotes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_latest_records(
        read_table(spark, data_dir, "stock_quotes"), _QUOTE_KEY, "fetched_at", columns
    )


def _read_index_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    index_quotes = read_table(spark, data_dir, "index_quotes")
    return index_quotes.select("quote_date", finite("adj_close").alias("index_price"))


def _read_quote_files(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    if csv_folder:
        return read_whole_csv_files(spark, csv_folder, "symbol", "csv_text")
    return read_table(spark, data_dir, "quote_files")


@job
def quote_files_load(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Load the raw quote files using their headers and schema inference.

    The small files are first compacted into a few large CSV files with a symbol column, because
    listing and opening one file per symbol would cost more than reading the data.
    """
    staging_dir = new_scratch_path(spark, "quote-files")
    files = _read_quote_files(spark, data_dir, csv_folder)
    # Prefix and URL-encode symbols so they cannot be parsed as a number, a null or a line break.
    encoded = files.withColumn("symbol", F.concat(F.lit("$"), F.url_encode("symbol")))
    write_csv(split_csv_texts(encoded, "csv_text", list(_FILE_COLUMNS)), staging_dir)
    column_types = {
        header: data_type for header, (_, data_type) in _FILE_COLUMNS.items()
    }
    return read_csv_with_inferred_schema(
        spark, staging_dir, column_types, null_text="null"
    ).select(
        F.url_decode(F.substr("symbol", F.lit(2))).alias("symbol"),
        *[F.col(header).alias(name) for header, (name, _) in _FILE_COLUMNS.items()],
    )


def align_quote_files(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Align the rows of each quote file with the index's trading dates.

    The files are parsed once, and the result is registered as the view ``aligned_quote_files``.
    """
    files = _read_quote_files(spark, data_dir, csv_folder)
    prices = split_csv_texts(files, "csv_text", list(_FILE_COLUMNS)).select(
        "symbol",
        parse_date("Date").alias("quote_date"),
        parse_double("Adj Close").alias("share_price"),
    )
    index_prices = _read_index_prices(spark, data_dir)
    aligned = align_with_base(
        checkpoint(prices), index_prices, *_QUOTE_KEY, members=files
    )
    return register_view(aligned, "aligned_quote_files")


def index_dependence(aligned_prices: DataFrame) -> DataFrame:
    """Compute each symbol's correlations and covariances with the index from aligned prices."""
    return correlation_statistics(
        aligned_prices, "index_price", "share_price", ["symbol"]
    ).select(
        "symbol",
        F.col("total_rows").alias("aligned_rows"),
        F.col("n").alias("complete_rows"),
        "pearson",
        "spearman",
        "covar_samp",
        "covar_pop",
        "pearson_zero",
        "covar_zero",
    )


@job
def stock_dependence_report(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Report correlations and covariances with the index for each symbol in the quote files."""
    symbols = _read_quote_files(spark, data_dir, csv_folder).select("symbol")
    stats = index_dependence(align_quote_files(spark, data_dir, csv_folder))
    # The left join keeps symbols with no aligned rows, which only occurs when the index is empty.
    return symbols.join(stats, "symbol", "left").withColumns(
        {name: F.zeroifnull(name) for name in ("aligned_rows", "complete_rows")}
    )


@job
def align_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each stock's prices with the index's trading dates, leaving missing prices NULL."""
    latest_quotes = _read_latest_quotes(spark, data_dir, "adj_close")
    prices = latest_quotes.select(*_QUOTE_KEY, finite("adj_close").alias("share_price"))
    return align_with_base(prices, _read_index_prices(spark, data_dir), *_QUOTE_KEY)


@job
def numeric_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all fetched quotes to numeric matrix rows, filling missing values with 0."""
    return to_numeric_matrix(read_table(spark, data_dir, "stock_quotes"))


@job
def quote_column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-bucket histogram of every numeric column of the fetched quotes."""
    quotes = read_table(spark, data_dir, "stock_quotes")
    return histograms(quotes, numeric_columns(quotes))


@job
def volume_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with outlier trading volume, using per-symbol IQR fences."""
    volumes = checkpoint(_read_latest_quotes(spark, data_dir, "volume"))
    return find_outliers(volumes, "volume", ["symbol"])


@job
def cdf_at_row_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's fraction of days with close < open and with close <= open."""
    price_cols = "close_price", "open_price"
    return (
        mask_non_finite(_read_latest_quotes(spark, data_dir, *price_cols), *price_cols)
        .groupBy("symbol")
        .agg(
            count_complete_pairs(*price_cols).alias("n"),
            share_below(*price_cols).alias("share_below"),
            share_at_or_below(*price_cols).alias("share_at_or_below"),
        )
    )


@job
def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman price correlations within each watchlist."""
    prices = _read_latest_quotes(spark, data_dir, "adj_close")
    watchlists = read_table(spark, data_dir, "watchlists")
    return correlate_within_groups(
        prices, *_QUOTE_KEY, "adj_close", watchlists, "watchlist_id"
    )


@job
def most_correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated symbols with at least 30 overlapping days."""
    prices = _read_latest_quotes(spark, data_dir, "adj_close")
    return find_most_correlated(prices, *_QUOTE_KEY, "adj_close", count=5, min_days=30)
