"""Tests for the number of full-row shuffles in feature engineering, on synthetic data."""

from fraudprep.plans.features import add_features
from tests.support.frames import collect_tuples
from tests.support.shuffles import PAYLOAD_EXPR, count_payload_shuffles

ROW_COUNT = 600


def purchases(spark, user_id_expr="id % 200"):
    return spark.range(ROW_COUNT).selectExpr(
        "id AS txn_id",
        f"{user_id_expr} AS user_id",
        "timestamp_ntz'2024-01-01' AS signup_time",
        "timestampadd(HOUR, int(id * 7 % 101), timestamp_ntz'2024-01-02') AS purchase_time",
        "concat('d', id % 450) AS device_id",
        "concat('1.0.0.', id % 250) AS ip_address",
        PAYLOAD_EXPR,
    )


def test_add_features_shuffles_full_rows_once(spark):
    assert (
        count_payload_shuffles(
            spark, ROW_COUNT, lambda: add_features(purchases(spark)).collect()
        )
        == 1
    )
