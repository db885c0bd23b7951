"""Graph queries over accounts that share devices or IP addresses."""

from pyspark.sql import DataFrame, SparkSession

from fraudprep.plans.account_graph import AccountGraph
from fraudprep.queries.data_folder import DataFolder


def linked_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ring (connected component of linked accounts) that each account belongs to."""
    return AccountGraph(DataFolder(spark, data_dir).purchases()).rings()


def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hops from each account to the nearest account with known fraud."""
    return AccountGraph(DataFolder(spark, data_dir).purchases()).hops_to_fraud()


def propagated_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a risk score for each account, based on its own fraud and that of linked accounts."""
    return AccountGraph(DataFolder(spark, data_dir).purchases()).propagated_risk()
