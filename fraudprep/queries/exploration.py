"""Exploratory reports on class balance, value distributions and fraud rates."""

from pyspark.sql import DataFrame, SparkSession

from fraudprep.plans import fraud_rates, profiles, sketches
from fraudprep.queries.data_folder import DataFolder
from fraudprep.schemas import CREDIT, FRAUD


def explore_raw_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and shares for both raw exports, with purchase value box plot stats."""
    data = DataFolder(spark, data_dir)
    return profiles.raw_class_overview(
        data.raw("shop_purchases"), data.raw("card_payments")
    )


def purchase_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw purchases whose value is outside the IQR fences for their class."""
    return profiles.value_outliers(DataFolder(spark, data_dir).raw("shop_purchases"))


def class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and shares for both cleaned datasets."""
    data = DataFolder(spark, data_dir)
    return profiles.class_balance(
        {FRAUD.name: data.purchases(), CREDIT.name: data.cards()}
    )


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics per numeric feature and label for both datasets."""
    return DataFolder(spark, data_dir).for_both_datasets(profiles.feature_boxes)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles per numeric feature and label for both datasets in a single pass."""
    return DataFolder(spark, data_dir).for_both_datasets(
        profiles.approximate_feature_quartiles
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and label for both datasets."""
    return DataFolder(spark, data_dir).for_both_datasets(profiles.feature_correlations)


def country_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud count, rate and value by country."""
    return fraud_rates.aggregate_by_country(
        DataFolder(spark, data_dir).located_purchases()
    )


def fraud_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by weekday and hour, with subtotals and a grand total."""
    return fraud_rates.aggregate_by_hour_and_weekday(
        DataFolder(spark, data_dir).located_purchases()
    )


def fraud_by_signup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by time between signup and purchase."""
    return fraud_rates.aggregate_by_signup_delay(
        DataFolder(spark, data_dir).located_purchases()
    )


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each traffic source, browser and sex."""
    return fraud_rates.aggregate_by_category(
        DataFolder(spark, data_dir).located_purchases()
    )


def shared_device_and_ip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and fraud rate for devices and IP addresses shared by multiple users."""
    return fraud_rates.aggregate_by_shared_device_and_ip(
        DataFolder(spark, data_dir).located_purchases()
    )


def approx_distinct_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, devices and IP addresses, per country and overall."""
    return sketches.estimate_distinct_entities_by_country(
        DataFolder(spark, data_dir).located_purchases()
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, devices and IP addresses that account for at least 0.1% of purchases."""
    return sketches.find_hot_keys(DataFolder(spark, data_dir).purchases())
