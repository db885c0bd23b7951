"""Fixtures for the sample text tables."""

import pyarrow.parquet as pq
import pytest

from tests.support.tables import get_test_data_dir


@pytest.fixture(scope="session")
def data_dir():
    return str(get_test_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def documents(data_dir):
    """The rows of the ``documents`` table, keyed by ``doc_id``."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
