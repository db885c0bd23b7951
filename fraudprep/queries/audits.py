"""Data quality audits of a load: missing values, row count reconciliation and replayed charges."""

from pyspark.sql import DataFrame, SparkSession

from fraudprep.plans import audits
from fraudprep.queries.data_folder import DataFolder


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the three raw inputs."""
    data = DataFolder(spark, data_dir)
    table_names = ("shop_purchases", "card_payments", "ip_ranges")
    return audits.count_missing_values({name: data.raw(name) for name in table_names})


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped at each step and the rows remaining for the training sets."""
    data = DataFolder(spark, data_dir)
    purchases = data.raw("shop_purchases")
    cards = data.raw("card_payments")
    return audits.reconcile_row_counts(purchases, cards, data.ranges())


def replayed_card_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of card payments that have different keys but identical features."""
    return audits.find_replayed_charges(DataFolder(spark, data_dir).cards())
