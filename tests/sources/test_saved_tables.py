"""Tests that saved tables round-trip their values and are overwritten atomically."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fraudprep.errors import IncompleteOutputError
from fraudprep.schemas import to_ddl
from fraudprep.sources.saved import CsvTable, ParquetTable
from fraudprep.sources.tables import read_table, create_small_df
from tests.support.awkward_tables import EDGE_CASE_STRINGS
from tests.support.frames import collect_tuples
from tests.support.tables import write_table

TYPES = {"text": "string", "id": "bigint", "time": "timestamp_ntz", "number": "double"}


def simulate_interrupted_write(table, df):
    with pytest.raises(KeyboardInterrupt), table.new_version() as path:
        df.write.parquet(path)
        raise KeyboardInterrupt


def test_table_can_be_overwritten_while_reading_from_itself(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert sorted(collect_tuples(table.read())) == [(10,), (11,), (12,)]


def test_interrupted_write_keeps_previous_version_until_next_commit(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    simulate_interrupted_write(table, spark.range(2))
    assert (table.read().count(), table.superseded()) == (1, [])
    with pytest.raises(IncompleteOutputError, match="did not finish"):
        table.require_finished()

    table.replace(spark.range(3))
    table.require_finished()
    assert table.read().count() == 3
    assert [Path(path).name for path in table.superseded()] == [
        "v00000001",
        "v00000002",
    ]


def test_read_raises_without_committed_version(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    simulate_interrupted_write(table, spark.range(2))
    with pytest.raises(IncompleteOutputError, match="no finished result"):
        table.read()


def test_csv_round_trip_preserves_values(session, tmp_path):
    texts = [text for text in EDGE_CASE_STRINGS if text != ""]
    texts += [
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "\r",
        "\t",
        "\0",
        'a\0"b',
        "\ufeffx",
        "\u2028",
        "null",
    ]
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31),
        None,
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None, 1e22]
    rows = [(text, n, times[n % 4], numbers[n % 5]) for n, text in enumerate(texts)]
    table = CsvTable(session, str(tmp_path), TYPES)
    table.replace(create_small_df(session, rows, to_ddl(TYPES)))
    assert collect_tuples(table.read().orderBy("id")) == rows


def test_empty_csv_table_preserves_schema(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path), TYPES)
    table.replace(create_small_df(spark, [], to_ddl(TYPES)), order=["id"])
    assert (dict(table.read().dtypes), table.read().count()) == (TYPES, 0)


def test_ordered_export_is_globally_sorted_across_files(session, tmp_path):
    table = CsvTable(session, str(tmp_path), TYPES)
    table.replace(session.range(1, 501).orderBy(F.hash("id")), order=["id"])
    lines_per_file = [
        path.read_text().split() for path in sorted(Path(table.current()).glob("*.csv"))
    ]
    assert len(lines_per_file) > 1
    assert {lines[0] for lines in lines_per_file} == {"id"}
    assert [int(line) for lines in lines_per_file for line in lines[1:]] == list(
        range(1, 501)
    )
    assert sorted(collect_tuples(table.read_numbered())) == [
        (n, n) for n in range(1, 501)
    ]


def test_ordered_export_writes_one_file_per_partition(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path), TYPES, rows_per_file=10)
    table.replace(spark.range(300).orderBy(F.hash("id")), order=["id"])
    files = sorted(Path(table.current()).glob("*.csv"))
    assert len(files) == 30 and all(path.name.endswith("-c000.csv") for path in files)
    assert [int(line) for path in files for line in path.read_text().split()[1:]] == [
        *range(300)
    ]


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    write_table(tmp_path / "ip_ranges.parquet", [], {"country": "string"})
    with pytest.raises(
        ValueError, match="lower_bound_ip_address, upper_bound_ip_address"
    ):
        read_table(spark, str(tmp_path), "ip_ranges")
