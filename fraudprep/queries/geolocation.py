"""IP geolocation of purchases, and coverage checks on the IP range table."""

from pyspark.sql import DataFrame, SparkSession

from fraudprep.plans import geolocation
from fraudprep.queries.data_folder import DataFolder


def geolocate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned purchases that fall within an IP range, with that range's country."""
    return DataFolder(spark, data_dir).located_purchases().drop("ip_int")


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by row count in the raw export."""
    data = DataFolder(spark, data_dir)
    return geolocation.top_countries(data.raw("shop_purchases"), data.ranges())


def next_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cleaned purchase to the first range that starts at or above its IP address."""
    data = DataFolder(spark, data_dir)
    return geolocation.with_next_range(
        data.purchases().select("txn_id", "ip_int"), data.ranges()
    )


def geolocation_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the match status and country of purchases under containment and forward matching."""
    data = DataFolder(spark, data_dir)
    return geolocation.compare_modes(data.purchases(), data.ranges())


def ip_coverage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the IP ranges into disjoint segments over the whole IPv4 space, including gaps."""
    return geolocation.build_coverage_segments(DataFolder(spark, data_dir).ranges())


def unlocated_address_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases and fraud cases dropped by geolocation, per IP address block."""
    data = DataFolder(spark, data_dir)
    return geolocation.summarize_unlocated_blocks(data.purchases(), data.ranges())


def relocate_with_next_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose location changes when ``ip_ranges_next`` replaces ``ip_ranges``."""
    data = DataFolder(spark, data_dir)
    return geolocation.find_location_changes(
        data.purchases(), data.ranges(), data.ranges("ip_ranges_next")
    )
