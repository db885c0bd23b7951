"""Tests for which saved purchase data the drift report shuffles, on synthetic data."""

from fraudprep.plans.training_sets import fit_one_hot_encoder
from fraudprep.plans.workspace import Workspace
from fraudprep.queries.data_folder import DataFolder
from fraudprep.queries.updates import feed_feature_drift
from fraudprep.schemas import FRAUD
from tests.support.shuffles import PAYLOAD_EXPR, count_payload_shuffles

ROW_COUNT = 300


def test_drift_report_does_not_shuffle_saved_categorical_values(spark, tmp_path):
    session = spark.newSession()
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    raw_df = session.range(ROW_COUNT).selectExpr(
        "id AS txn_id",
        "id % 100 AS user_id",
        "'2024-01-01 00:00:00' AS signup_time",
        "'2024-01-02 00:00:00' AS purchase_time",
        "double(id) AS purchase_value",
        *(f"'a' AS {name}" for name in ("device_id", "source", "browser", "sex")),
        "30L AS age",
        "'1.0.0.1' AS ip_address",
        "0d AS class",
    )
    message_exprs = "txn_id AS message_id", "timestamp_ntz'2024-01-03' AS received_at"
    bounds_sql = "'1.0.0.0' lower_bound_ip_address, '1.0.0.9' upper_bound_ip_address"
    raw_df.write.parquet(f"{data_dir}/shop_purchases.parquet")
    raw_df.filter("txn_id < 3").selectExpr(*message_exprs, "*").write.parquet(
        f"{data_dir}/purchase_feed.parquet"
    )
    session.sql(f"SELECT {bounds_sql}, 'A' country").write.parquet(
        f"{data_dir}/ip_ranges.parquet"
    )
    features_df = DataFolder(session, data_dir).featured_purchases()
    payload_df = (
        features_df.selectExpr("*", "txn_id AS id")
        .selectExpr("*", PAYLOAD_EXPR)
        .drop("id", "browser")
    )
    workspace = Workspace(session, output_dir)
    workspace.feature_table().replace(payload_df.withColumnRenamed("note", "browser"))
    workspace.categories(FRAUD.name).replace(fit_one_hot_encoder(features_df, FRAUD))
    session.conf.set("spark.fraudprep.broadcastBytes", "0")
    drift_rows = []

    def run_report() -> None:
        drift_rows.extend(feed_feature_drift(session, data_dir, output_dir).collect())

    assert count_payload_shuffles(session, ROW_COUNT, run_report) == 0
    counts = [
        (row.row_count, row.missing_count, row.unseen_count) for row in drift_rows
    ]
    assert counts == [(3, 0, None)] * 10 + [(3, 0, 0)] * 4
