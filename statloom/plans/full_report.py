"""End-to-end job that runs all analyses on the raw inputs and builds one metrics table."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.approximate import five_number_summary
from statloom.operators.bootstrap import bootstrap_difference, bootstrap_test
from statloom.operators.buckets import histograms
from statloom.operators.effect_size import effect_sizes
from statloom.operators.frequency import frequent_values, top_values
from statloom.operators.outliers import build_outlier_report
from statloom.operators.prepare import cast_columns, union_all
from statloom.operators.summary import describe, profile_column
from statloom.plans.exports import enrich_sales, read_export_lines
from statloom.plans.income import run_gender_independence_test, read_catalog_incomes
from statloom.plans.measurements import AFTER_COLUMN, BEFORE_COLUMN, EXPECTED_MEAN
from statloom.plans.quotes import align_quote_files, index_dependence
from statloom.plans.registry import job
from statloom.plans.reports import SALES, SALES_LIMIT
from statloom.sources.exports import parse_exports
from statloom.sources.tables import read_catalog_table, register_view
from statloom.workspace import checkpoint, store

logger = logging.getLogger(__name__)


@job
def run_all_analyses(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Load each input once, register the views, and run summaries, tests and bootstraps in order.

    Returns one row per metric: the ``step`` number, ``analysis`` name, ``subject`` (for multi-row
    analyses), ``measure`` and ``value``. Boolean results are encoded as 1 or 0.
    Rerunning replaces the views but does not overwrite any files.
    """
    step_results = []
    for step, (analysis, result, subject_cols) in enumerate(
        _iter_analyses(spark, data_dir, seed), start=1
    ):
        step_results.append(
            checkpoint(_unpivot_measures(step, analysis, result, subject_cols))
        )
        logger.info("Finished step %d: %s", step, analysis)
    return register_view(union_all(step_results), "analysis_figures")


def _iter_analyses(
    spark: SparkSession, data_dir: str, seed: int
) -> Iterator[tuple[str, DataFrame, Sequence[str]]]:
    """Yield the name, result DataFrame and key columns of each analysis."""
    parsed_df = parse_exports(read_export_lines(spark, data_dir)).drop(
        "file_name", "line_no"
    )
    sales = register_view(store(parsed_df), "store_sales")
    prices = align_quote_files(spark, data_dir)
    incomes = checkpoint(read_catalog_incomes(spark, data_dir))
    samples = read_catalog_table(spark, data_dir, "skewed_samples").select(
        BEFORE_COLUMN, AFTER_COLUMN
    )
    measurements = checkpoint(
        cast_columns(samples, {BEFORE_COLUMN: "double", AFTER_COLUMN: "double"})
    )
    register_view(enrich_sales(sales), "enriched_store_sales")

    yield "sales_columns", describe(sales), ["column_name"]
    yield "sales_profile", profile_column(sales, SALES, SALES_LIMIT), []
    yield "sales_top_values", top_values(sales, SALES), ["place"]
    frequent_items = frequent_values(
        sales, [SALES, "customer_count", "is_open", "promo"]
    )
    yield "sales_frequent_values", frequent_items, ["column_name", "place"]
    yield "sales_five_numbers", five_number_summary(sales, SALES), []
    yield "sales_outliers", build_outlier_report(sales.select(SALES), SALES).summary, []
    histogram = histograms(sales, [SALES], buckets=10).drop("column_name")
    yield "sales_histogram", register_view(histogram, "store_sales_histogram"), [
        "bucket"
    ]

    yield "index_dependence", index_dependence(prices), ["symbol"]

    yield "income_gender_independence", run_gender_independence_test(incomes), []
    promo_effect = effect_sizes(
        sales, [SALES], F.col("promo") == 1, F.col("promo") == 0
    )
    yield "promotion_effect", promo_effect, ["column_name"]

    yield "mean_test", bootstrap_test(
        measurements, BEFORE_COLUMN, EXPECTED_MEAN, seed=seed
    ), []
    yield "self_comparison", bootstrap_difference(
        measurements, BEFORE_COLUMN, measurements, BEFORE_COLUMN, seed=seed
    ), []
    difference_test = bootstrap_difference(
        measurements, BEFORE_COLUMN, measurements, AFTER_COLUMN, tail=0.05, seed=seed
    )
    yield "one_tailed_test", difference_test.drop("ci_upper", "reject_h0"), []


def _unpivot_measures(
    step: int, analysis: str, df: DataFrame, subject_cols: Sequence[str]
) -> DataFrame:
    measure_cols = [
        name
        for name, dtype in df.dtypes
        if dtype != "string" and name not in subject_cols
    ]
    wide_df = df.select(
        F.lit(step).alias("step"),
        F.lit(analysis).alias("analysis"),
        F.concat_ws(" ", *[F.col(name).cast("string") for name in subject_cols]).alias(
            "subject"
        ),
        *[F.col(name).cast("double") for name in measure_cols],
    )
    return wide_df.unpivot(
        ["step", "analysis", "subject"], measure_cols, "measure", "value"
    )
