"""k-means clustering with cluster ids derived from member keys."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, count, lit, sqrt, zip_with

from fraudprep.operators.checkpoints import checkpoint_with_count
from fraudprep.session import map_concurrently

# A single initialization can converge to a poor local optimum, so keep the best of several.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-3


def cluster_vectors(
    df: DataFrame, key_col: str, vector_col: str, clusters: int, seed: int = 42
) -> DataFrame:
    """Return each row's ``cluster_id``, ``cluster_size`` and ``distance`` to its cluster centroid.

    A cluster's id is its smallest key. Too few distinct vectors result in fewer clusters.
    """
    features_df, row_count = checkpoint_with_count(
        df.select(key_col, array_to_vector(vector_col).alias("features"))
    )
    predictions_df = features_df.withColumn("prediction", lit(0))
    if row_count:
        # With fewer init steps, a few extreme outliers could leave fewer centres than requested.
        params = {
            "initSteps": clusters,
            "maxIter": MAX_ITERATIONS,
            "tol": CONVERGENCE_TOLERANCE,
        }
        estimators = (
            KMeans(k=clusters, seed=seed + i, **params)
            for i in range(NUM_INITIALIZATIONS)
        )
        models = map_concurrently(
            df.sparkSession, lambda kmeans: kmeans.fit(features_df), estimators
        )
        predictions_df = min(models, key=_model_sort_key).transform(features_df)

    cluster_stats_df = predictions_df.groupBy("prediction").agg(
        F.min(key_col).alias("cluster_id"),
        count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(col("features"))).alias("mean"),
    )
    diffs = zip_with(
        vector_to_array("features"), "mean", lambda value, mean: value - mean
    )
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x))
    return predictions_df.join(broadcast(cluster_stats_df), "prediction").select(
        key_col, "cluster_id", "cluster_size", distance.alias("distance")
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
