"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    """Return the rows of the sample ``documents`` table as dictionaries."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
