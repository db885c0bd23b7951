"""Tests for reading a directory of irregular CSV files. The corrupt records are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from fraudprep.plans.workspace import Workspace
from fraudprep.queries import loading
from fraudprep.sources.lines import scan_lines, with_line_numbers
from tests.support.awkward_tables import EXPORT_FILES
from tests.support.frames import collect_tuples
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def export_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, lines in EXPORT_FILES.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


@pytest.mark.parametrize(
    "scan",
    [
        loading.scan_purchase_csv,
        loading.scan_card_csv,
        loading.scan_ip_range_csv,
        loading.infer_csv_column_types,
        loading.scan_csv_with_inferred_types,
    ],
)
def test_directory_scan_matches_line_table_scan(spark, awkward, export_folder, scan):
    relative_path = substring_index("file_path", "/", -2)
    actual_df = scan(spark, export_folder).withColumn("file_path", relative_path)
    assert_same_rows(actual_df.toArrow(), awkward.result(scan))


def test_malformed_lines_are_quarantined_with_path_text_and_reason(
    spark, export_folder, tmp_path
):
    loading.scan_purchase_csv(spark, export_folder, str(tmp_path))
    reasons = {}
    for row in (
        Workspace(spark, str(tmp_path)).quarantine("purchases_lines").read().collect()
    ):
        file_name = row.file_path.rpartition("/")[2]
        assert row.line_text == EXPORT_FILES[f"purchases/{file_name}"][row.line_no - 1]
        reasons[file_name, row.line_no] = row.reason
    assert reasons == {
        ("plain.csv", 7): "unclosed quote",
        ("plain.csv", 8): "more fields than the header",
        ("plain.csv", 9): "txn_id is not a bigint",
        ("plain.csv", 10): "user_id is not a bigint",
        ("plain.csv", 11): "purchase_value is not a double",
        ("plain.csv", 12): "user_id is not a bigint",
        ("broken_header.csv", 2): "no readable header",
        ("empty_header.csv", 2): "no readable header",
    }


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "numbers.txt").write_text("".join(f"{n}\n" for n in range(1, 3001)))
    lines_df = with_line_numbers(scan_lines(session, str(tmp_path)))
    assert lines_df.select(spark_partition_id()).distinct().count() > 5
    numbered_df = lines_df.select("line_no", "line_text")
    assert sorted(collect_tuples(numbered_df)) == [(n, str(n)) for n in range(1, 3001)]


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    (tmp_path / "purchases").mkdir()
    file_contents = [
        "id,price,gap,code\n1,2,3,4\n2,3,NA,5",
        "CODE,id,price\nx,3,0.5",
        "id",
    ]
    for i, text in enumerate(file_contents):
        (tmp_path / "purchases" / f"{i}.csv").write_text(text)
    df = loading.scan_csv_with_inferred_types(spark, str(tmp_path)).drop("file_path")
    expected_types = {
        "code": "string",
        "id": "bigint",
        "price": "double",
        "gap": "double",
    }
    assert df.dtypes == list(expected_types.items())
    assert sorted(collect_tuples(df)) == [
        ("4", 1, 2, 3),
        ("5", 2, 3, None),
        ("x", 3, 0.5, None),
    ]
