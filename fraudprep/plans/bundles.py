"""Versioned storage for train and test sets and their fitted encoders."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, size
from pyspark.sql.types import StructType

from fraudprep.functions.vectors import with_vector_type
from fraudprep.operators.encoding import FeatureEncoder
from fraudprep.plans.training_sets import TrainingSet
from fraudprep.schemas import to_ddl
from fraudprep.session import map_concurrently, run_concurrently
from fraudprep.sources.versions import VersionedFolder

SAMPLE_COLUMNS = {
    "dataset": "string",
    "is_synthetic": "boolean",
    "sample_id": "bigint",
    "split": "string",
    "label": "int",
    "features": "array<double>",
    "base_txn_id": "bigint",
    "neighbour_txn_id": "bigint",
    "step": "double",
}


class Bundle(VersionedFolder):
    """Training sets that are saved and replaced together. Each version contains::

    samples/dataset=<name>/split=<train|test>/   encoded samples
    encoders/<name>/                             fitted means, scales and categories
    incomplete/<name>/                           rows excluded for missing features
    """

    def replace(self, training_sets: Sequence[TrainingSet]) -> "Bundle":
        with self.new_version() as path:
            map_concurrently(
                self.spark,
                lambda training_set: self._write(training_set, path),
                training_sets,
            )
        return self

    def samples(
        self, dataset: str | None = None, split: str | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`vectors` with ``features`` as ``array<double>``."""
        return self.vectors(dataset, split).withColumn(
            "features", vector_to_array("features")
        )

    def vectors(
        self, dataset: str | None = None, split: str | None = None
    ) -> DataFrame:
        """Read samples with MLlib vectors. Filtering by dataset or split prunes partitions."""
        schema = with_vector_type(
            StructType.fromDDL(to_ddl(SAMPLE_COLUMNS)), "features"
        )
        samples_df = self.spark.read.schema(schema).parquet(f"{self.current()}/samples")
        if dataset:
            samples_df = samples_df.filter(col("dataset") == dataset)
        if split:
            samples_df = samples_df.filter(col("split") == split)
        return samples_df.select(*SAMPLE_COLUMNS)

    def encoder(self, dataset: str) -> FeatureEncoder:
        return FeatureEncoder.load(self.spark, f"{self.current()}/encoders/{dataset}")

    def incomplete(self, dataset: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.current()}/incomplete/{dataset}")

    def summary(self) -> DataFrame:
        """Return original and synthetic row counts and vector size per dataset, split and label."""
        storage_schema = SAMPLE_COLUMNS | {
            "features": "struct<size: int, values: array<double>>"
        }
        # The size field is only set for sparse vectors.
        vector_size = coalesce("features.size", size("features.values"))
        return (
            self.spark.read.schema(to_ddl(storage_schema))
            .parquet(f"{self.current()}/samples")
            .groupBy("dataset", "split", "label")
            .agg(
                count_if(~col("is_synthetic")).alias("original_rows"),
                count_if("is_synthetic").alias("synthetic_rows"),
                F.max(vector_size).alias("feature_count"),
            )
        )

    def _write(self, training_set: TrainingSet, path: str) -> None:
        dataset_name = training_set.rows.dataset.name
        samples_path = f"{path}/samples/dataset={dataset_name}"
        run_concurrently(
            self.spark,
            lambda: training_set.train.write.parquet(f"{samples_path}/split=train"),
            lambda: training_set.test.write.parquet(f"{samples_path}/split=test"),
            lambda: training_set.encoder.save(
                self.spark, f"{path}/encoders/{dataset_name}"
            ),
            lambda: training_set.rows.incomplete.write.parquet(
                f"{path}/incomplete/{dataset_name}"
            ),
        )
