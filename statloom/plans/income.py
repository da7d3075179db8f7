"""Jobs on taxpayer counts pre-aggregated by gender. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.buckets import equal_width_edges, with_equal_width_buckets
from statloom.operators.contingency import (
    MIN_CELL_COUNT,
    independence_test,
    sum_cells,
    with_margins,
)
from statloom.operators.distribution import exact_quantiles
from statloom.operators.ordering import with_row_numbers
from statloom.operators.prepare import drop_missing, cast_and_drop_invalid
from statloom.operators.summary import grouped_sums
from statloom.plans.registry import job
from statloom.sources.tables import read_catalog_table, register_view, read_table

INCOME_BUCKETS = 6
GENDER_COUNT_COLUMNS = {"male": "male_count", "female": "female_count"}

_CELLS = INCOME_BUCKETS * len(GENDER_COUNT_COLUMNS)


def _read_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_and_drop_invalid(
        read_table(spark, data_dir, "income_counts"), {"income": "double"}
    )


def read_catalog_incomes(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Read valid incomes and their counts from ``income_counts`` or a catalog ``table``."""
    counts = read_catalog_table(spark, data_dir, "income_counts", table)
    return cast_and_drop_invalid(
        counts.select("income", *GENDER_COUNT_COLUMNS.values()), {"income": "double"}
    )


def run_gender_independence_test(incomes: DataFrame) -> DataFrame:
    """Bucket incomes, register the view ``bucketed_income``, and test independence from gender."""
    bucketed = with_equal_width_buckets(incomes, "income", INCOME_BUCKETS)
    cells = sum_cells(
        register_view(bucketed, "bucketed_income"),
        "bucket",
        "gender",
        GENDER_COUNT_COLUMNS,
    )
    return independence_test(cells, "bucket", "gender", max_cells=_CELLS).drop(
        "min_expected"
    )


@job
def income_gender_independence(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Test whether income, split into six equal-width buckets, is independent of gender.

    If ``table`` is given, that catalog table is read instead of ``income_counts``.
    """
    return run_gender_independence_test(read_catalog_incomes(spark, data_dir, table))


@job
def income_contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the income-by-gender contingency table, with marginal totals and expected counts.

    The ``enough`` column flags cells that meet the minimum observed count.
    """
    bucketed = with_equal_width_buckets(
        _read_incomes(spark, data_dir), "income", INCOME_BUCKETS
    )
    cells = sum_cells(bucketed, "bucket", "gender", GENDER_COUNT_COLUMNS)
    contingency_table = with_margins(cells, "bucket", "gender", max_cells=_CELLS)
    return contingency_table.withColumn("enough", F.col("observed") >= MIN_CELL_COUNT)


@job
def area_independence_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test independence of income and gender in each area, using per-area bucket edges."""
    group_cols = ["area_id"]
    incomes = _read_incomes(spark, data_dir)
    bucketed = with_equal_width_buckets(incomes, "income", INCOME_BUCKETS, group_cols)
    cells = sum_cells(bucketed, "bucket", "gender", GENDER_COUNT_COLUMNS, group_cols)
    results = independence_test(cells, "bucket", "gender", group_cols, max_cells=_CELLS)
    return results.drop("min_expected", "applicable")


@job
def income_splits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of six equal-width income buckets for each tax year."""
    incomes = drop_missing(_read_incomes(spark, data_dir), ["tax_year"])
    return equal_width_edges(incomes, "income", INCOME_BUCKETS, ["tax_year"])


@job
def income_rows_sorted_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the income rows, ordered by bucket, income, area and counts."""
    # The bucket index is monotonic in income, so sorting by income also sorts by bucket.
    sort_cols = ["income", "area_id", *GENDER_COUNT_COLUMNS.values()]
    numbered = with_row_numbers(
        _read_incomes(spark, data_dir).select(*sort_cols), sort_cols, "row_no"
    )
    bucketed = with_equal_width_buckets(numbered, "income", INCOME_BUCKETS)
    return bucketed.select("row_no", "bucket", *sort_cols)


@job
def income_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the male and female counts by area and tax year, regardless of income."""
    counts = read_table(spark, data_dir, "income_counts")
    totals = grouped_sums(
        counts, list(GENDER_COUNT_COLUMNS.values()), ["area_id", "tax_year"]
    )
    return totals.withColumnsRenamed(
        {column: f"{gender}_total" for gender, column in GENDER_COUNT_COLUMNS.items()}
    )


@job
def income_quartiles_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact income quartiles by tax year and gender, weighted by taxpayer count."""
    incomes = drop_missing(_read_incomes(spark, data_dir), ["tax_year"])
    count_cols = [
        F.col(column).alias(gender) for gender, column in GENDER_COUNT_COLUMNS.items()
    ]
    unpivoted = incomes.unpivot(["tax_year", "income"], count_cols, "gender", "persons")
    quartiles = exact_quantiles(
        unpivoted, "income", by=["tax_year", "gender"], weight="persons"
    )
    return quartiles.withColumnRenamed("n", "persons")
