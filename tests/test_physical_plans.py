"""Physical plan checks for column pruning, predicate pushdown and unnecessary scans or shuffles."""

import re

import pytest

from statloom.plans import features, quotes, reports, sales_estimates, sales_relations
from tests.support import physical_plan


@pytest.mark.parametrize(
    "job",
    [
        reports.drop_incomplete_rows,
        reports.fill_missing_numbers,
        reports.preview_largest_sales,
        quotes.numeric_matrix_rows,
        features.assemble_feature_vectors,
        features.store_zscores,
        features.standard_scale_features,
        features.standard_scale_wide_vectors,
        sales_estimates.approx_percentile_ranks,
        sales_relations.resample_rows,
    ],
)
def test_rows_are_not_shuffled(spark, odd_dir, job):
    assert not re.search(r"\bExchange ", physical_plan(job(spark, odd_dir)))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.top_sales_values, {"sales_amount"}),
        (reports.store_customer_mode, {"store_id", "customer_count", "is_open"}),
        (
            sales_estimates.approx_weekday_quartiles,
            {"day_of_week", "promo", "sales_amount"},
        ),
        (sales_relations.measure_correlation_matrix, set(sales_relations.MEASURES)),
    ],
)
def test_job_scans_once_and_prunes_unused_columns(spark, odd_dir, job, columns):
    [scanned_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(job(spark, odd_dir))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(is_open,1)" in physical_plan(
        reports.store_customer_mode(spark, odd_dir)
    )


def test_two_sample_bootstrap_scans_once_per_group(spark, odd_dir):
    plan = physical_plan(sales_relations.bootstrap_promo_lift(spark, odd_dir))
    assert plan.count("FileScan") == 2
