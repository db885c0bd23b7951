"""Incremental updates to saved tables from the feed of new and corrected purchases."""

from pyspark.sql import DataFrame, SparkSession

from fraudprep.operators.encoding import FeatureEncoder
from fraudprep.operators.scaling import Scaler
from fraudprep.plans import cleaning, feed
from fraudprep.plans.training_sets import fit_one_hot_encoder, to_readable_vectors
from fraudprep.plans.workspace import Workspace
from fraudprep.queries.data_folder import DataFolder
from fraudprep.schemas import FRAUD, LABEL
from fraudprep.session import run_concurrently


def merge_feed_into_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the purchases table, initializing it from the cleaned export if new."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    messages_df = data.raw("purchase_feed")
    purchases_table = workspace.merged_purchases()
    if not purchases_table.live():
        purchases_table.write_batch(
            feed.with_default_lineage(data.purchases()), purchases_table.next_batch_id()
        )
    rejected_table = workspace.rejected_messages()
    rejected_table.write_batch(
        cleaning.rejected_purchases(messages_df), rejected_table.next_batch_id()
    )
    feed.upsert_messages(purchases_table, feed.get_latest_valid_messages(messages_df))
    return purchases_table.read().drop("received_at")


def incremental_feature_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the saved feature table, reading the export only if the table is missing.

    Only changed rows are written. The update is idempotent, and feeds may arrive out of order.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    geolocator = data.geolocator()
    workspace.feature_table().read_or_create(
        lambda: data.featured_purchases(geolocator)
    )
    table = workspace.updated_features()
    table.apply(feed.get_latest_valid_messages(data.raw("purchase_feed")), geolocator)
    return table.read()


def transform_feed_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the feed's purchases with the saved scaler and categories fitted on the export."""
    feed_df, encoder = _load_feed_features_and_encoder(
        data_dir, Workspace(spark, output_dir)
    )
    return to_readable_vectors(feed_df.withColumnRenamed(LABEL, "label"), encoder)


def feed_feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure feature drift in the feed's purchases against the saved scaler and categories."""
    feed_df, encoder = _load_feed_features_and_encoder(
        data_dir, Workspace(spark, output_dir)
    )
    return feed.compute_feature_drift(feed_df, encoder)


def _load_feed_features_and_encoder(
    data_dir: str, workspace: Workspace
) -> tuple[DataFrame, FeatureEncoder]:
    """Return the feed's purchases with up-to-date features, and an encoder not fitted on them."""
    data = DataFolder(workspace.spark, data_dir)
    geolocator = data.geolocator()
    history_df = workspace.feature_table().read_or_create(
        lambda: data.featured_purchases(geolocator)
    )

    def compute_feed_features() -> DataFrame:
        latest_df = feed.get_latest_valid_messages(data.raw("purchase_feed"))
        return feed.compute_changed_features(
            history_df, latest_df, geolocator, only_winners=True
        )

    load_or_fit = workspace.saved_or_learned
    feed_df, scaler, one_hot = run_concurrently(
        data.spark,
        compute_feed_features,
        lambda: load_or_fit(
            workspace.scales, FRAUD.name, lambda: Scaler.fit(history_df, FRAUD.numeric)
        ),
        lambda: load_or_fit(
            workspace.categories,
            FRAUD.name,
            lambda: fit_one_hot_encoder(history_df, FRAUD),
        ),
    )
    return feed_df, FeatureEncoder(scaler, one_hot)
