"""Contingency tables and Pearson's chi-squared test of independence.

Tables are stored in long format, with one row per observed cell and its count in ``observed``.
They are never pivoted, so either variable may have any number of categories.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.chi_squared import chi_squared_upper_tail
from statloom.operators.joins import with_group_statistics
from statloom.session import max_group_rows
from statloom.workspace import checkpoint

# Minimum count per cell for the test to be reliable, by the usual rule of thumb.
MIN_CELL_COUNT = 5

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-12


def count_cells(
    df: DataFrame, row: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the observations per cell, excluding rows where either category is NULL."""
    complete_cases = df.filter(F.col(row).isNotNull() & F.col(column).isNotNull())
    return complete_cases.groupBy(*by, row, column).agg(F.count("*").alias("observed"))


def sum_cells(
    df: DataFrame,
    row: str,
    column: str,
    count_columns: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build contingency table cells from pre-aggregated counts.

    ``count_columns`` maps each category of the new ``column`` to the input column holding its
    counts. NULL and negative counts are treated as 0.
    """
    sums = [
        F.sum(F.greatest(source, F.lit(0))).alias(label)
        for label, source in count_columns.items()
    ]
    return (
        df.groupBy(*by, row)
        .agg(*sums)
        .unpivot([*by, row], list(count_columns), column, "observed")
    )


def with_margins(
    cells: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    max_cells: int | None = None,
) -> DataFrame:
    """Add ``row_total``, ``column_total``, ``total`` and the ``expected`` count under independence.

    Small tables use window functions; large ones use aggregates that are joined back.
    ``max_cells`` is a known upper bound on the cells per table; if omitted, they are counted.
    """
    if max_cells is None or not by:
        cells = checkpoint(cells)
    if max_cells is None:
        max_cells = cells.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    fits_in_task = max_cells <= max_group_rows(cells.sparkSession)
    margins = cells
    for name, keys in {
        "total": by,
        "column_total": [*by, column],
        "row_total": [*by, row],
    }.items():
        if fits_in_task and keys:
            margins = margins.withColumn(
                name, F.sum("observed").over(Window.partitionBy(*keys))
            )
        else:
            margins = with_group_statistics(
                margins, keys, F.sum("observed").alias(name)
            )
    expected = F.try_divide(
        F.col("row_total").cast("double") * F.col("column_total"), "total"
    )
    return margins.select(
        *cells.columns, "row_total", "column_total", "total", expected.alias("expected")
    )


def independence_test(
    cells: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    max_cells: int | None = None,
) -> DataFrame:
    """Test each table for independence, without continuity correction.

    Returns one row per table: ``total``, ``statistic``, ``dof``, ``p_value``, ``reject_h0`` at
    significance level ``alpha``, the minimum cell counts ``min_observed`` and ``min_expected``,
    and ``applicable``, which is true if every observed count is at least ``MIN_CELL_COUNT``.
    Rows and columns that sum to 0 are excluded, but other empty cells are included. With fewer
    than two rows or columns, the statistic is 0 and the p-value is 1.
    """
    observed = F.col("observed")
    expected = F.col("expected")
    row_total = F.when(observed > 0, F.col("row_total"))
    # An empty cell contributes its expected count, derived per column from the missing rows' totals.
    empty_cell_terms = (F.col("total") - F.sum(row_total)) * F.try_divide(
        "column_total", "total"
    )
    nonempty_cell_terms = F.sum(
        F.when(observed > 0, (observed - expected) ** 2 / expected)
    )
    column_stats = (
        with_margins(cells, row, column, by, max_cells)
        .groupBy(*by, column, "column_total", "total")
        .agg(
            (nonempty_cell_terms + empty_cell_terms).alias("statistic"),
            F.count(row_total).alias("cells"),
            F.sum(observed / row_total).alias("row_shares"),
            F.min(F.nullifzero(observed)).alias("min_observed"),
            F.min(row_total).alias("min_row_total"),
        )
    )
    # Each row's proportions sum to 1, so summing them over all cells gives the row count.
    n_rows = F.rint(F.zeroifnull(F.sum("row_shares"))).cast("long")
    n_columns = F.count_if(F.col("column_total") > 0)
    is_testable = (n_rows > 1) & (n_columns > 1)
    min_column_proportion = F.min(F.try_divide(F.nullifzero("column_total"), "total"))
    table_stats = column_stats.groupBy(*by).agg(
        F.zeroifnull(F.max("total")).alias("total"),
        F.when(is_testable, F.sum("statistic")).otherwise(0.0).alias("statistic"),
        F.when(is_testable, (n_rows - 1) * (n_columns - 1)).otherwise(0).alias("dof"),
        F.when(F.sum("cells") < n_rows * n_columns, 0)
        .otherwise(F.min("min_observed"))
        .alias("min_observed"),
        (F.min("min_row_total") * min_column_proportion).alias("min_expected"),
    )
    p_value = F.col("p_value")
    return table_stats.withColumn(
        "p_value", chi_squared_upper_tail("statistic", "dof")
    ).select(
        *by,
        "total",
        "statistic",
        "dof",
        F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value).alias("p_value"),
        (p_value < alpha).alias("reject_h0"),
        "min_observed",
        "min_expected",
        (F.zeroifnull("min_observed") >= MIN_CELL_COUNT).alias("applicable"),
    )


def screen_covariates(
    df: DataFrame,
    outcome: str,
    covariates: Sequence[str],
    alpha: float = 0.05,
    retention_threshold: float = 0.1,
) -> DataFrame:
    """Test each covariate against a categorical outcome, building all tables in one scan.

    A covariate is ``significant`` if its p-value is below ``alpha``. It is ``retained`` for
    modeling up to the looser ``retention_threshold``, to avoid dropping useful ones too early.
    """
    string_df = df.select(outcome, *[F.col(name).cast("string") for name in covariates])
    long_df = string_df.unpivot(outcome, list(covariates), "covariate", "__category")
    cells = count_cells(long_df, outcome, "__category", ["covariate"])
    # Add a zero-count cell per covariate so that those with no observations stay in the result.
    placeholder_cells = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(covariates))).alias("covariate"),
        F.col("id").alias("observed"),
    )
    cells = cells.unionByName(placeholder_cells, allowMissingColumns=True)
    return independence_test(cells, "__category", outcome, ["covariate"], alpha).select(
        "covariate",
        F.col("total").alias("n"),
        "statistic",
        "dof",
        "p_value",
        F.col("reject_h0").alias("significant"),
        (F.col("p_value") <= retention_threshold).alias("retained"),
    )
