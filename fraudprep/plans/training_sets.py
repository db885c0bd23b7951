"""Build model-ready train and test sets from a labelled table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudprep.errors import InputError
from fraudprep.functions.values import all_not_null, quoted
from fraudprep.functions.vectors import VectorLayout, with_vector_type
from fraudprep.operators.checkpoints import (
    materialize_to_parquet,
    materialize_with_task_size,
)
from fraudprep.operators.encoding import FeatureEncoder
from fraudprep.operators.neighbours import NeighbourMode, find_nearest_neighbours
from fraudprep.operators.one_hot import OneHotEncoder
from fraudprep.operators.smote import Smote, to_original_samples
from fraudprep.operators.splits import count_rows_by_label, stratified_split
from fraudprep.schemas import KEY, LABEL, Dataset
from fraudprep.settings import FIT_ROWS


@dataclass(frozen=True)
class TrainingOptions:
    """Test set fraction, random seed and nearest-neighbour settings for SMOTE."""

    test_share: float = 0.2
    seed: int = 42
    neighbours: int = 5
    neighbour_mode: NeighbourMode = NeighbourMode.EXACT

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise InputError("the test share must lie between 0 and 1")
        if self.neighbours < 1:
            raise InputError("oversampling needs at least one neighbour")


@dataclass(frozen=True)
class DatasetSplit:
    """A dataset's unencoded train and test rows, plus the rows excluded as ``incomplete``."""

    dataset: Dataset
    train: DataFrame
    test: DataFrame
    incomplete: DataFrame
    train_counts: Mapping[int, int] | None = None


@dataclass(frozen=True)
class TrainingSet:
    """Encoded train and test samples, with ``features`` in the storage format.

    Only ``train`` is oversampled, and the encoder is fitted on its real rows only.
    """

    rows: DatasetSplit
    encoder: FeatureEncoder
    train: DataFrame
    test: DataFrame

    def training_vectors(self) -> DataFrame:
        """Return ``is_synthetic``, ``label`` and MLlib ``features`` of ``train`` for fitting."""
        if not any(scale.value_count for scale in self.encoder.scaler.scales):
            raise InputError(
                f"the {self.rows.dataset.name} dataset has no rows to learn from"
            )
        return _to_mllib_vectors(self.train)

    def test_vectors(self) -> DataFrame:
        """Return ``is_synthetic``, ``label`` and MLlib ``features`` of ``test`` for scoring."""
        return _to_mllib_vectors(self.test)


def _to_mllib_vectors(samples: DataFrame) -> DataFrame:
    projected = samples.select("is_synthetic", "label", "features")
    schema = with_vector_type(projected.schema, "features")
    return materialize_with_task_size(
        projected, schema, FIT_ROWS.read(samples.sparkSession)
    )


def materialize_model_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Materialize the key, ``label`` and features to Parquet, as fitting takes several passes."""
    return materialize_to_parquet(
        df.selectExpr(KEY, f"{LABEL} AS label", *map(quoted, features))
    )


def split_dataset(
    df: DataFrame,
    dataset: Dataset,
    options: TrainingOptions = TrainingOptions(),
    keep: Iterable[str] = (),
) -> DatasetSplit:
    """Separate the rows with a null numeric feature and split the rest, stratified by label.

    Non-feature columns are dropped, except for the key, the label and those in ``keep``.
    """
    flagged = df.withColumn("is_complete", all_not_null(dataset.numeric))
    inputs = materialize_model_inputs(
        flagged, [*dataset.features, *keep, "is_complete"]
    )
    complete, incomplete = (
        inputs.filter(col("is_complete") == flag).drop("is_complete")
        for flag in (True, False)
    )
    split_df, train_counts = stratified_split(
        complete, KEY, "label", options.test_share, options.seed
    )
    train, test = (split_df.filter(col("split") == name) for name in ("train", "test"))
    return DatasetSplit(dataset, train, test, incomplete, train_counts)


def encode_and_oversample(
    split: DatasetSplit, options: TrainingOptions = TrainingOptions()
) -> TrainingSet:
    """Fit the encoder on the training set, encode both sets, and oversample the training set."""
    encoder = FeatureEncoder.fit(
        split.train, split.dataset.numeric, split.dataset.categorical
    )
    smote = Smote(
        encoder.layout, options.neighbours, options.neighbour_mode, options.seed
    )
    train = smote.balance(encoder.transform(split.train), KEY, split.train_counts)
    test = to_original_samples(encoder.transform(split.test), KEY, encoder.layout)
    return TrainingSet(split, encoder, train, test)


def build_training_set(
    df: DataFrame, dataset: Dataset, options: TrainingOptions = TrainingOptions()
) -> TrainingSet:
    """Split, scale, encode and oversample a purchase feature table or a cleaned card table."""
    return encode_and_oversample(split_dataset(df, dataset, options), options)


def fit_one_hot_encoder(df: DataFrame, dataset: Dataset) -> OneHotEncoder:
    """Fit a one-hot encoder on all rows, with vector positions after the numeric features."""
    return OneHotEncoder.fit(df, dataset.categorical, start=len(dataset.numeric))


def vectorize_complete_rows(
    df: DataFrame, dataset: Dataset
) -> tuple[DataFrame, VectorLayout]:
    """Encode complete rows as key, ``label`` and compact ``features``, fitting on all rows."""
    inputs = materialize_model_inputs(df, dataset.features)
    encoder = FeatureEncoder.fit(inputs, dataset.numeric, dataset.categorical)
    encoded = encoder.transform(inputs.filter(all_not_null(dataset.numeric)))
    return encoded.select(KEY, "label", "features"), encoder.layout


def to_readable_vectors(df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Return each row's vector as columns of standardized values and one-hot positions."""
    return encoder.with_parts(df).select(
        KEY,
        "label",
        *(f"{name}_z" for name in encoder.numeric),
        *(f"{name}_position" for name in encoder.categorical),
        lit(encoder.layout.length).alias("vector_length"),
    )


def find_minority_neighbours(
    vectors: DataFrame, layout: VectorLayout, mode: NeighbourMode = NeighbourMode.EXACT
) -> DataFrame:
    """Find the nearest neighbours within the minority class, using label 1 on a tie."""
    counts = count_rows_by_label(vectors, "label")
    minority_label = int(counts.get(1, 0) <= counts.get(0, 0))
    minority = vectors.filter(col("label") == minority_label)
    return find_nearest_neighbours(
        minority, KEY, layout, mode=mode, size=counts.get(minority_label, 0)
    )
