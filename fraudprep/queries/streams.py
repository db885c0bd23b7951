"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from fraudprep.plans.classifiers import FraudModel
from fraudprep.plans.training_sets import build_training_set
from fraudprep.plans.workspace import Workspace
from fraudprep.queries.data_folder import DataFolder
from fraudprep.schemas import FRAUD
from fraudprep.streaming import bursts, feed, purchases


def stream_clean_and_geolocate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and geolocate incoming purchases, and append them to the output."""
    data = DataFolder(spark, data_dir)
    output = Workspace(spark, output_dir).stream("located_purchases")
    raw_df = data.stream("shop_purchases")
    return purchases.clean_and_geolocate(raw_df, data.geolocator(), output).drained()


def stream_daily_class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain purchase and fraud counts per day and country."""
    data = DataFolder(spark, data_dir)
    output = Workspace(spark, output_dir).stream("daily_class_balance")
    raw_df = data.stream("shop_purchases")
    return purchases.daily_class_balance(raw_df, data.geolocator(), output).drained()


def stream_usage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain purchase counts per user, device and IP address."""
    data = DataFolder(spark, data_dir)
    output = Workspace(spark, output_dir).stream("usage_counts")
    raw_df = data.stream("shop_purchases")
    return purchases.usage_counts(raw_df, data.geolocator(), output).drained()


def stream_user_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the time between each user's consecutive purchases, handling out-of-order data."""
    data = DataFolder(spark, data_dir)
    output = Workspace(spark, output_dir).stream("user_gaps")
    raw_df = data.stream("shop_purchases")
    return (
        purchases.user_gaps(raw_df, data.geolocator(), output).drained().drop("ip_int")
    )


def stream_device_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on bursts of purchases by three or more accounts from one device."""
    data = DataFolder(spark, data_dir)
    output = Workspace(spark, output_dir).stream("device_bursts")
    return bursts.device_bursts(data.stream("shop_purchases"), output).drained()


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed messages to maintain the latest version of each purchase in the feed."""
    data = DataFolder(spark, data_dir)
    output = Workspace(spark, output_dir).stream("current_versions")
    return feed.current_versions(data.stream("purchase_feed"), output).drained()


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly metrics on duplicate, invalid and late feed messages."""
    data = DataFolder(spark, data_dir)
    output = Workspace(spark, output_dir).stream("feed_health")
    return feed.feed_health(data.stream("purchase_feed"), output).drained()


def stream_feed_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich new purchases with their country and features, based on the saved feature table."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    geolocator = data.geolocator()
    history_df = workspace.feature_table().read_or_create(
        lambda: data.featured_purchases(geolocator)
    )
    output = workspace.stream(workspace.pinned("feed_features"))
    return feed.feed_features(
        data.stream("purchase_feed"), geolocator, history_df, output
    ).drained()


def stream_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new purchases with the saved model, training one first if none exists."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    geolocator = data.geolocator()
    history_df = workspace.feature_table().read_or_create(
        lambda: data.featured_purchases(geolocator)
    )

    def train_model() -> FraudModel:
        training_set = build_training_set(history_df, FRAUD)
        return FraudModel.fit(training_set.training_vectors(), training_set.encoder)

    model = workspace.saved_or_learned(workspace.model, FRAUD.name, train_model)
    output = workspace.stream(workspace.pinned("feed_scores"))
    messages_df = data.stream("purchase_feed")
    return feed.feed_scores(
        messages_df, geolocator, history_df, model, output
    ).drained()
