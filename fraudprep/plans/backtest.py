"""Walk-forward backtesting: each month is scored by a model trained on earlier months."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, trunc

from fraudprep.functions.values import all_not_null
from fraudprep.operators.neighbours import NeighbourMode
from fraudprep.operators.reshape import union_all
from fraudprep.plans.classifiers import FraudModel
from fraudprep.plans.training_sets import (
    DatasetSplit,
    TrainingOptions,
    encode_and_oversample,
    materialize_model_inputs,
)
from fraudprep.plans.velocity import add_point_in_time_features
from fraudprep.schemas import FRAUD, KEY
from fraudprep.session import map_concurrently
from fraudprep.sources.tables import create_small_df

_TEST_MONTH_SCHEMA = (
    "test_month date, train_rows bigint, train_fraud_rows bigint, scored boolean"
)


def run_walk_forward_backtest(
    located_df: DataFrame,
    options: TrainingOptions = TrainingOptions(
        neighbour_mode=NeighbourMode.APPROXIMATE
    ),
) -> DataFrame:
    """Score every complete purchase using point-in-time features.

    Encoding, oversampling and the classifier are refitted for each ``test_month`` on all earlier
    months. ``scored`` is false while either label has too few training rows to oversample.
    """
    features_df = add_point_in_time_features(located_df).filter(
        all_not_null(FRAUD.numeric)
    )
    with_month_df = features_df.withColumn(
        "test_month", trunc(col("purchase_time").cast("date"), "month")
    )
    inputs_df = materialize_model_inputs(with_month_df, [*FRAUD.features, "test_month"])
    month_col = col("test_month")

    # Safe to collect: there are at most two rows per month, one for each label.
    train_counts, running_counts = {}, Counter()
    for month, label, count in sorted(
        inputs_df.groupBy("test_month", "label").count().collect()
    ):
        train_counts.setdefault(month, running_counts.copy())
        running_counts[label] += count
    scorable_months = [
        month
        for month, counts in train_counts.items()
        if min(counts[0], counts[1]) > options.neighbours
    ]

    def score_month(month: date) -> DataFrame:
        train_df = inputs_df.filter(month_col < month)
        test_df = inputs_df.filter(month_col == month)
        split = DatasetSplit(
            FRAUD, train_df, test_df, inputs_df.limit(0), train_counts[month]
        )
        training_set = encode_and_oversample(split, options)
        return FraudModel.fit(
            training_set.training_vectors(), training_set.encoder
        ).score(test_df)

    spark = inputs_df.sparkSession
    unscored_df = inputs_df.filter(~month_col.isin(scorable_months)).selectExpr(
        "*", "double(NULL) AS score"
    )
    month_stats = (
        (month, counts.total(), counts[1], month in scorable_months)
        for month, counts in train_counts.items()
    )
    return (
        union_all([unscored_df, *map_concurrently(spark, score_month, scorable_months)])
        .join(
            broadcast(create_small_df(spark, month_stats, _TEST_MONTH_SCHEMA)),
            "test_month",
        )
        .select(
            KEY,
            "test_month",
            "label",
            "train_rows",
            "train_fraud_rows",
            "scored",
            "score",
        )
    )
