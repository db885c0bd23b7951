"""Training set audits for train/test leakage and distortion from oversampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from fraudprep.operators.reshape import unpivot_as_strings, get_name_at_position
from fraudprep.plans.training_sets import DatasetSplit, TrainingSet
from fraudprep.schemas import ENTITY_KEYS


def compute_entity_overlap(split: DatasetSplit) -> DataFrame:
    """Count the test rows whose entity also appears in the training set, per entity type and label.

    ``known_rows`` counts test rows whose entity has any training row, and ``known_fraud_rows``
    those whose entity has a fraudulent one. The more the test fraud overlaps, the more test scores
    overstate model performance on unseen entities. ``split`` must include the entity key columns.
    """
    combined = split.train.union(split.test)
    in_train_sql = "split = 'train' AND key_value IS NOT NULL"
    test_counts_sql = ", ".join(
        f"count_if(split = 'test' AND label = {label})" for label in (0, 1)
    )
    return (
        unpivot_as_strings(
            combined, ["split", "label"], ENTITY_KEYS.values(), "key_kind", "key_value"
        )
        .groupBy("key_kind", "key_value")
        .agg(
            expr(f"bool_or({in_train_sql}) AS is_known"),
            expr(f"bool_or({in_train_sql} AND label = 1) AS is_known_fraud"),
            expr(f"array({test_counts_sql}) AS tested"),
        )
        .select("*", posexplode("tested").alias("label", "rows"))
        .groupBy("key_kind", "label")
        .agg(
            F.sum("rows").alias("test_rows"),
            expr("sum(IF(is_known, rows, 0)) AS known_rows"),
            expr("sum(IF(is_known_fraud, rows, 0)) AS known_fraud_rows"),
        )
    )


def compute_oversampling_fidelity(training_set: TrainingSet) -> DataFrame:
    """Compare real and synthetic mean and stddev for each oversampled label and numeric feature.

    Values are standardized. Interpolation shrinks the variance, so a ``deviation_ratio`` far below
    1 indicates that the synthetic rows lack the feature's extreme values.
    """
    numeric_features = training_set.encoder.numeric

    def summary_aggs(prefix: str, condition: Column) -> list[Column]:
        value = when(condition, col("value"))
        return [
            count(value).alias(f"{prefix}_rows"),
            avg(value).alias(f"{prefix}_mean"),
            stddev_pop(value).alias(f"{prefix}_deviation"),
        ]

    # Stored vectors list their numeric features first, including explicit zeros.
    numeric_values = posexplode(
        F.slice("features.values", 1, len(numeric_features))
    ).alias("position", "value")
    is_synthetic = col("is_synthetic")
    return (
        training_set.train.select("label", "is_synthetic", numeric_values)
        .groupBy("position", "label")
        .agg(
            *summary_aggs("real", ~is_synthetic),
            *summary_aggs("synthetic", is_synthetic),
        )
        .filter("synthetic_rows > 0")
        .select(
            get_name_at_position(numeric_features, "position").alias("feature"), "*"
        )
        .withColumn(
            "deviation_ratio", try_divide("synthetic_deviation", "real_deviation")
        )
        .drop("position")
    )
