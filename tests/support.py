"""Helpers for building test input and comparing results."""

import io
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from statloom.operators.prepare import create_local_dataframe
from statloom.session import temporary_settings
from statloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def make_df(spark, rows, schema):
    """Create a DataFrame from an iterable of tuples."""
    return create_local_dataframe(spark, list(rows), schema)


def numbers(spark, values):
    """Create a DataFrame with the values in a single double column, ``x``."""
    return make_df(spark, [(value,) for value in values], "x double")


def make_arrow_table(name, rows):
    """Create an Arrow table from tuples, using the schema of the named input table."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, rows_by_table):
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as a list of tuples. Lists are returned unchanged."""
    if isinstance(result, list):
        return result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_values_by_group(data_dir, query):
    """Return the sorted values of the query's last column, grouped by its other columns."""
    groups = defaultdict(list)
    for *key, value in collect_tuples(run_sql(data_dir, query)):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def rank_distance(sorted_values, value, target_rank):
    """Return the distance from ``target_rank`` to the nearest 1-based rank of an observed value."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} was not observed"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that rows match in any order, with a relative and absolute tolerance for doubles."""
    actual = collect_tuples(actual)
    expected = collect_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            tuple(actual_row), tuple(expected_row), tolerance
        ), f"{actual_row} instead of {expected_row}"


def _row_sort_key(row):
    """Sort by the exact fields first, so that floating-point error cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    rounded = [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _is_close(actual, expected, tolerance):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def physical_plan(df):
    """Return the output of ``df.explain()`` with untruncated scan metadata."""
    full_metadata_settings = temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}
    )
    with full_metadata_settings, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
