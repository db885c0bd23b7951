"""Tests for scaling and one-hot encoding against hand-computed values."""

import pytest

from fraudprep.operators.encoding import FeatureEncoder
from fraudprep.operators.one_hot import OneHotEncoder
from fraudprep.operators.scaling import Scaler
from fraudprep.sources.tables import create_small_df
from tests.support.frames import collect_tuples

SCHEMA = "id int, spread double, constant int, letter string, single string"
TRAIN_ROWS = [(0, 1.0, 7, "b", "s"), (1, 2.0, 7, "a", "s"), (2, 3.0, 7, None, "s")]
TRAIN_ROWS += [(3, None, None, "B", "s")]
UNSEEN_ROWS = [(4, 4.0, 9, "z", None)]
EXPECTED_VECTORS = [
    [-1.224745, 0, 0, 1, 0],
    [0, 0, 1, 0, 0],
    [1.224745, 0, 0, 0, 1],
    [None, None, 0, 0, 0],
    [2.449490, 2, 0, 0, 0],
]


def fit_encoder(session):
    train_df = create_small_df(session, TRAIN_ROWS, SCHEMA)
    return FeatureEncoder.fit(train_df, ["spread", "constant"], ["letter", "single"])


def vectors(session, encoder):
    encoded_df = encoder.transform_dense(
        create_small_df(session, TRAIN_ROWS + UNSEEN_ROWS, SCHEMA)
    )
    return [row.features for row in sorted(encoded_df.collect())]


def test_encoder_uses_population_stddev_and_drops_first_category(session):
    assert vectors(session, fit_encoder(session)) == [
        pytest.approx(vector, abs=1e-6) for vector in EXPECTED_VECTORS
    ]


def test_encoder_save_load_round_trip(spark, tmp_path):
    encoder = fit_encoder(spark)
    encoder.save(spark, str(tmp_path))
    assert vectors(spark, FeatureEncoder.load(spark, str(tmp_path))) == vectors(
        spark, encoder
    )


def test_scaler_handles_constant_and_all_null_features(spark):
    df = spark.range(1000).selectExpr("0.1d AS `a.tenth`", "double(NULL) AS empty")
    scaler = Scaler.fit(df, ["a.tenth", "empty"])
    assert scaler.scales == (
        ("a.tenth", 0, 1000, 0.1, 1.0),
        ("empty", 1, 0, None, None),
    )
    assert collect_tuples(scaler.transform(df).distinct()) == [(0.0, None)]


def test_one_hot_encoder_handles_vocabulary_too_large_to_broadcast(strained):
    df = strained.range(900).selectExpr("id", "lpad(least(id, 599), 3, '0') AS code")
    encoder = OneHotEncoder.fit(df, ["code"], start=1)
    assert not encoder.categories.is_small
    positions = dict(
        collect_tuples(encoder.with_positions(df).select("id", "code_position"))
    )
    assert positions == {key: min(key, 599) or None for key in range(900)}
