"""Helpers for running Spark queries and DuckDB SQL on the same files and comparing the results."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Executor, Future
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_test_data_dir(scale_factor: str) -> Path:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


class CachedQueryRunner:
    """Runs each query once against a data directory and caches the result across tests."""

    def __init__(self, spark: SparkSession, data_dir: Path, pool: Executor):
        self.spark = spark
        self.folder = data_dir
        self._pool = pool
        self._results: dict[Callable, Future] = {}
        self._database = duckdb.connect()
        for table_path in data_dir.glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self._database.read_parquet(str(file_pattern)).create_view(table_path.stem)

    def start(self, query: Callable) -> Future:
        if query not in self._results:
            self._results[query] = self._pool.submit(
                lambda: query(self.spark, str(self.folder)).toArrow()
            )
        return self._results[query]

    def result(self, query: Callable) -> pa.Table:
        return self.start(query).result()

    def sql(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()


def write_table(
    path: Path, rows: Iterable[Mapping], column_types: Mapping[str, str]
) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring order. Floats are compared with a tolerance."""
    actual, expected = _stringify_list_columns(actual), _stringify_list_columns(
        expected
    )
    column_types = {field.name: field.type for field in actual.schema}
    assert column_types == {field.name: field.type for field in expected.schema}
    assert actual.num_rows == expected.num_rows
    float_columns = [
        name for name, dtype in column_types.items() if pa.types.is_floating(dtype)
    ]
    exact_columns = [name for name in column_types if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def _stringify_list_columns(table: pa.Table) -> pa.Table:
    """Convert list columns to strings, because Arrow cannot sort by lists."""
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            strings = pa.array(map(repr, table[index].to_pylist()), pa.string())
            table = table.set_column(index, f"{field.name} as text", strings)
    return table
