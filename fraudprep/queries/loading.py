"""Ingestion of irregular CSV exports.

The data folder contains either the CSV files or an ``export_lines`` table of their raw lines.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudprep import schemas
from fraudprep.plans.workspace import Workspace
from fraudprep.sources.csv_scan import IrregularExport
from fraudprep.sources.folders import list_names
from fraudprep.sources.lines import scan_lines
from fraudprep.sources.tables import read_table


def scan_purchase_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files under ``purchases/`` and quarantine malformed lines."""
    return _scan_accepted_rows(
        Workspace(spark, output_dir), data_dir, "purchases", schemas.RAW_PURCHASES
    )


def scan_card_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files under ``cards/`` and quarantine malformed lines."""
    return _scan_accepted_rows(
        Workspace(spark, output_dir), data_dir, "cards", schemas.RAW_CARDS
    )


def scan_ip_range_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files under ``ranges/`` and quarantine malformed lines."""
    return _scan_accepted_rows(
        Workspace(spark, output_dir), data_dir, "ranges", schemas.RAW_RANGES
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to help detect schema drift."""
    return IrregularExport(_lines(spark, data_dir, "")).column_types()


def scan_csv_with_inferred_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = "purchases",
) -> DataFrame:
    """Parse all columns of the CSV files under ``<kind>/`` using an inferred schema."""
    return _scan_accepted_rows(
        Workspace(spark, output_dir), data_dir, kind, columns=None
    )


def _scan_accepted_rows(
    workspace: Workspace, data_dir: str, kind: str, columns: Mapping[str, str] | None
) -> DataFrame:
    export = IrregularExport(_lines(workspace.spark, data_dir, f"{kind}/"))
    scan_result = export.scan(columns or export.inferred_columns())
    workspace.quarantine(f"{kind}_lines").replace(scan_result.rejected)
    return scan_result.accepted


def _lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    if "export_lines.parquet" not in list_names(spark, data_dir):
        return scan_lines(spark, f"{data_dir}/{folder}")
    return read_table(spark, data_dir, "export_lines").filter(
        col("file_path").startswith(folder)
    )
