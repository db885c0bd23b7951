"""A baseline fraud classifier for checking that a prepared training set has predictive signal."""

import threading
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit

from fraudprep.functions.values import all_not_null, quoted
from fraudprep.functions.vectors import with_vector_type
from fraudprep.operators.checkpoints import materialize_to_parquet
from fraudprep.operators.encoding import FeatureEncoder
from fraudprep.operators.joins import Lookup
from fraudprep.settings import FIT_ROWS
from fraudprep.sources.tables import create_small_df

ALERT_THRESHOLD = 0.5
RIDGE_PENALTY = 0.05

_LARGE_FIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class FraudModel:
    """A fitted MLlib classifier and the encoder that produced its training vectors."""

    encoder: FeatureEncoder
    classifier: ProbabilisticClassificationModel

    @classmethod
    def fit(
        cls,
        vectors_df: DataFrame,
        encoder: FeatureEncoder,
        estimator: ProbabilisticClassifier | None = None,
    ) -> "FraudModel":
        """Fit on the ``label`` and MLlib ``features`` of samples encoded by ``encoder``.

        The default estimator is a ridge logistic regression. It has a unique optimum, so the
        result does not depend on how the training data is partitioned.
        """
        estimator = estimator or LogisticRegression(regParam=RIDGE_PENALTY)
        return cls(encoder, fit_with_concurrency_limit(estimator, vectors_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        encoder = FeatureEncoder.load(spark, f"{path}/encoder")
        return cls(encoder, *PipelineModel.load(f"{path}/classifier").stages)

    def save(self, spark: SparkSession, path: str) -> None:
        self.encoder.save(spark, f"{path}/encoder")
        # PipelineModel records the classifier's class, so it can be loaded without knowing it.
        PipelineModel([self.classifier]).save(f"{path}/classifier")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability ``score`` to unencoded rows; null if a numeric feature is."""
        is_linear = isinstance(self.classifier, LogisticRegressionModel)
        scored_df = (
            self._score_by_weights(df) if is_linear else self._score_by_vectors(df)
        )
        return scored_df.select(*map(quoted, df.columns), "score")

    def _score_by_weights(self, df: DataFrame) -> DataFrame:
        """Score from coefficients, joining category weights to keep plan size vocabulary-independent."""
        weights = self.classifier.coefficients.toArray().tolist()
        weights_df = create_small_df(
            df.sparkSession, enumerate(weights), "position int, weight double"
        )
        log_odds = lit(self.classifier.intercept)
        encoded_df = self.encoder.with_parts(df)
        for name, weight in zip(self.encoder.numeric, weights):
            log_odds += col(quoted(f"{name}_z")) * weight
        for name in self.encoder.categorical:
            weight_lookup = Lookup(
                weights_df.toDF(f"{name}_position", f"{name}_weight"), 24 * len(weights)
            )
            encoded_df = weight_lookup.join_onto(encoded_df, [f"{name}_position"])
            log_odds += coalesce(f"{name}_weight", lit(0.0))
        return encoded_df.withColumn("score", 1 / (1 + exp(-log_odds)))

    def _score_by_vectors(self, df: DataFrame) -> DataFrame:
        is_complete = all_not_null(self.encoder.numeric)
        encoded_df = self.encoder.transform(df.filter(is_complete))
        serialized_df = encoded_df.withColumn(
            "features", self.encoder.layout.stored("features")
        )
        vectors_df = materialize_to_parquet(
            serialized_df, with_vector_type(serialized_df.schema, "features")
        )
        scored_df = self.classifier.transform(vectors_df).withColumn(
            "score", fraud_probability()
        )
        scored_df = scored_df.select(*map(quoted, df.columns), "score")
        return scored_df.unionByName(df.filter(~is_complete), allowMissingColumns=True)


def fit_with_concurrency_limit(
    estimator: ProbabilisticClassifier, vectors_df: DataFrame
) -> ProbabilisticClassificationModel:
    """Fit ``estimator``, running fits that are large enough to use all cores one at a time.

    ``vectors_df`` should be cheap to count. Every fit caches its own copy of the vectors, and a
    random forest stores the one-hot features densely. Concurrent large fits evict each other's
    cached data to disk, which must then be read back on every iteration.
    """
    spark = vectors_df.sparkSession
    is_large = (
        vectors_df.count()
        > FIT_ROWS.read(spark) * spark.sparkContext.defaultParallelism
    )
    with _LARGE_FIT_LOCK if is_large else nullcontext():
        return estimator.fit(vectors_df)


def fraud_probability() -> Column:
    """Extract the fraud probability from an MLlib classifier's ``probability`` column."""
    return 1 - vector_to_array("probability")[0]
