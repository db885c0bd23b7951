"""The individual steps of building a training set, each fitted on the full dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudprep.operators import splits
from fraudprep.operators.encoding import FeatureEncoder
from fraudprep.operators.neighbours import NeighbourMode
from fraudprep.operators.reshape import union_with_source_name
from fraudprep.operators.scaling import Scaler
from fraudprep.operators.smote import Smote
from fraudprep.plans.training_sets import (
    vectorize_complete_rows,
    fit_one_hot_encoder,
    find_minority_neighbours,
    materialize_model_inputs,
    to_readable_vectors,
)
from fraudprep.plans.workspace import Workspace
from fraudprep.queries.data_folder import DataFolder
from fraudprep.schemas import CREDIT, FRAUD, KEY, Dataset
from fraudprep.session import map_concurrently


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cleaned purchases and payments to a seeded 80/20 split, stratified by label."""
    data = DataFolder(spark, data_dir)
    fraud_df, credit_df = map_concurrently(
        spark,
        lambda df: splits.stratified_split(
            materialize_model_inputs(df, ()), KEY, "label"
        ).rows,
        (data.purchases(), data.cards()),
    )
    return union_with_source_name(
        {FRAUD.name: fraud_df, CREDIT.name: credit_df}, "dataset"
    )


def fit_feature_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the mean and scale of every numeric feature in both datasets."""
    workspace = Workspace(spark, output_dir)

    def fit_and_save_scaler(df: DataFrame, dataset: Dataset) -> DataFrame:
        scaler = Scaler.fit(df, dataset.numeric)
        return workspace.scales(dataset.name).replace(scaler).to_table(spark)

    return DataFolder(spark, data_dir).for_both_datasets(fit_and_save_scaler)


def scale_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every feature of the cleaned payments to zero mean and unit variance."""
    cards_df = materialize_model_inputs(
        DataFolder(spark, data_dir).cards(), CREDIT.features
    )
    return Scaler.fit(cards_df, CREDIT.numeric).transform(cards_df)


def fit_category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary that maps purchase categories to vector positions."""
    encoder = fit_one_hot_encoder(
        DataFolder(spark, data_dir).located_with_copies(), FRAUD
    )
    return (
        Workspace(spark, output_dir).categories(FRAUD.name).replace(encoder).vocabulary
    )


def encode_purchase_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a sparse feature vector for each purchase and return the vectors in compact form."""
    inputs_df = materialize_model_inputs(
        DataFolder(spark, data_dir).featured_purchases(), FRAUD.features
    )
    encoder = FeatureEncoder.fit(inputs_df, FRAUD.numeric, FRAUD.categorical)
    sparse_features = encoder.layout.stored("features").alias("features")
    vectors_df = encoder.transform(inputs_df).select(KEY, "label", sparse_features)
    Workspace(spark, output_dir).table("purchase_vectors").replace(vectors_df)
    return to_readable_vectors(inputs_df, encoder)


def card_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class payment."""
    return find_minority_neighbours(
        *vectorize_complete_rows(DataFolder(spark, data_dir).cards(), CREDIT)
    )


def purchase_minority_neighbours(
    spark: SparkSession, data_dir: str, mode: NeighbourMode = NeighbourMode.EXACT
) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class purchase."""
    vectors_df, layout = vectorize_complete_rows(
        DataFolder(spark, data_dir).featured_purchases(), FRAUD
    )
    return find_minority_neighbours(vectors_df, layout, mode)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest same-class neighbours of each minority-class purchase.

    The search considers fewer candidates but almost always finds the exact neighbours.
    """
    return purchase_minority_neighbours(spark, data_dir, NeighbourMode.APPROXIMATE)


def oversample_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the payments that have no missing features and balance the classes with SMOTE."""
    vectors_df, layout = vectorize_complete_rows(
        DataFolder(spark, data_dir).cards(), CREDIT
    )
    # With no categorical features, the stored vector's values array is the full dense vector.
    return (
        Smote(layout)
        .balance(vectors_df, KEY)
        .withColumn("features", col("features.values"))
    )
