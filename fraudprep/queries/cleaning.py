"""Clean the raw tables and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from fraudprep.operators.conflicts import check_key, conflict_report
from fraudprep.operators.dedup import deduplicate_by_key
from fraudprep.plans import cleaning
from fraudprep.plans.workspace import Workspace
from fraudprep.queries.data_folder import DataFolder
from fraudprep.schemas import KEY, VERSION_ORDER

PREVIEW_ROWS = 5


def clean_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated, typed, valid purchases with a numeric IP. Quarantine invalid rows."""
    raw = DataFolder(spark, data_dir).raw("shop_purchases")
    Workspace(spark, output_dir).quarantine("purchases").replace(
        cleaning.rejected_purchases(raw)
    )
    return cleaning.clean_purchases(raw)


def rejected_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid purchases and return the raw values checked and all rejection reasons."""
    rejected = cleaning.rejected_purchases(
        DataFolder(spark, data_dir).raw("shop_purchases")
    )
    quarantined = Workspace(spark, output_dir).quarantine("purchases").replace(rejected)
    reason_columns = [name for name in quarantined.columns if name.startswith("bad_")]
    return quarantined.select(
        KEY, "signup_time", "purchase_time", "ip_address", *reason_columns, "copies"
    )


def preview_clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cleaned purchases with the smallest keys as a preview of a load."""
    return cleaning.get_first_purchases(
        DataFolder(spark, data_dir).raw("shop_purchases"), PREVIEW_ROWS
    )


def clean_card_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated payments with a label of 0 or 1 to CSV. Quarantine invalid rows."""
    raw = DataFolder(spark, data_dir).raw("card_payments")
    workspace = Workspace(spark, output_dir)
    workspace.quarantine("cards").replace(cleaning.get_rejected_cards(raw))
    return workspace.card_stage.replace(cleaning.clean_cards(raw))


def ip_range_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated IP ranges with numeric bounds. Quarantine ranges with invalid bounds."""
    raw = DataFolder(spark, data_dir).raw("ip_ranges")
    Workspace(spark, output_dir).quarantine("ranges").replace(
        cleaning.get_rejected_ranges(raw)
    )
    return cleaning.clean_ranges(raw)


def quarantine_key_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the keys with conflicting rows across the export and feed, and the differing columns.

    All versions of those keys are quarantined, and one raw row is saved for every other key.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    raw = data.raw("shop_purchases").unionByName(
        data.raw("purchase_feed").drop(*VERSION_ORDER)
    )
    consistent, conflicting = check_key(raw, KEY)
    workspace.table("consistent_purchases").replace(deduplicate_by_key(consistent, KEY))
    return conflict_report(
        workspace.quarantine("key_conflicts").replace(conflicting), KEY
    )
