"""Tests for classifier training and scoring on synthetic data."""

import time
from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegression
from fraudprep.plans.classifiers import FraudModel, fraud_probability
from fraudprep.plans.training_sets import build_training_set
from fraudprep.schemas import Dataset
from tests.support.frames import largest_partition_share, get_query_plan, collect_tuples


def test_scoring_plan_size_does_not_grow_with_vocabulary(spark):
    df = spark.range(125_000).selectExpr(
        "id AS txn_id",
        "int(id % 2) AS class",
        "double(id % 6) AS x",
        "string(id) AS code",
    )
    training_set = build_training_set(df, Dataset("codes", ("x",), ("code",)))
    vectors_df = training_set.training_vectors()
    model = FraudModel.fit(
        vectors_df, training_set.encoder, LogisticRegression(maxIter=1)
    )
    scored_df = model.score(training_set.rows.train)
    assert (
        training_set.encoder.layout.length == 100_000
        and len(get_query_plan(scored_df)) < 20_000
    )
    expected_df = model.classifier.transform(vectors_df).withColumn(
        "score", fraud_probability()
    )
    means = (
        dict(collect_tuples(scores.groupBy("label").avg("score")))
        for scores in (scored_df, expected_df)
    )
    assert next(means) == pytest.approx(next(means))


def test_training_vector_partition_size_is_bounded(spark):
    session = spark.newSession()
    row_count = 1000 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.fraudprep.fitRows", "100")
    df = session.range(row_count).selectExpr(
        "id txn_id", "int(id % 2) class", "double(id) x"
    )
    vectors_df = build_training_set(df, Dataset("line", ("x",))).training_vectors()
    assert vectors_df.count() == vectors_df.distinct().count() == 0.8 * row_count
    assert largest_partition_share(vectors_df.select("label")) * 0.8 * row_count <= 200
