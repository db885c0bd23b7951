"""Model-ready train and test sets."""

from pyspark.sql import DataFrame, SparkSession

from fraudprep.operators.neighbours import NeighbourMode
from fraudprep.plans import training_audits
from fraudprep.plans.preparation import bundle_from_stages, save_stages
from fraudprep.plans.training_sets import (
    TrainingOptions,
    TrainingSet,
    build_training_set,
    split_dataset,
)
from fraudprep.plans.workspace import Workspace
from fraudprep.queries.data_folder import DataFolder
from fraudprep.schemas import ENTITY_KEYS, CREDIT, FRAUD, Dataset


def purchase_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Split, encode and oversample the purchase features, and save them with their encoder."""
    training_set = build_training_set(
        DataFolder(spark, data_dir).featured_purchases(), FRAUD, options
    )
    return _save_and_load_samples(training_set, Workspace(spark, output_dir))


def approx_purchase_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the purchase training set, oversampling with approximate nearest neighbours."""
    options = TrainingOptions(neighbour_mode=NeighbourMode.APPROXIMATE)
    return purchase_training_set(spark, data_dir, output_dir, options)


def card_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Split, scale and oversample the cleaned payments, and save them with their scaler."""
    training_set = build_training_set(
        DataFolder(spark, data_dir).cards(), CREDIT, options
    )
    return _save_and_load_samples(training_set, Workspace(spark, output_dir))


def resume_from_saved_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the two CSV stages, then build the bundle of both datasets from those stages alone."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    save_stages(data.located_with_copies(), data.cards(), workspace)
    return bundle_from_stages(workspace).samples()


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test purchases that share a user, device or IP address with the training split."""
    features_df = DataFolder(spark, data_dir).featured_purchases()
    return training_audits.compute_entity_overlap(
        split_dataset(features_df, FRAUD, keep=ENTITY_KEYS.values())
    )


def oversampling_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely synthetic rows match real ones, per dataset and numeric feature."""

    def compute_fidelity(df: DataFrame, dataset: Dataset) -> DataFrame:
        return training_audits.compute_oversampling_fidelity(
            build_training_set(df, dataset)
        )

    return DataFolder(spark, data_dir).for_both_datasets(compute_fidelity)


def _save_and_load_samples(
    training_set: TrainingSet, workspace: Workspace
) -> DataFrame:
    return (
        workspace.bundle(training_set.rows.dataset.name)
        .replace([training_set])
        .samples()
        .drop("dataset")
    )
