"""Tests for persisted job outputs and how later runs reuse them."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fraudprep.plans.workspace import Workspace
from fraudprep.queries import cleaning, encoding, streams, updates, updates_sql
from fraudprep.queries.cleaning_sql import IS_VALID, REJECTED_PURCHASES
from tests.support.tables import assert_same_rows


@pytest.fixture
def data(awkward, tmp_path):
    return shutil.copytree(awkward.folder, tmp_path / "data")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


def test_every_purchase_is_either_cleaned_or_quarantined(
    spark, awkward, data, workspace
):
    cleaned_df = cleaning.clean_purchases(spark, str(data), workspace.root).select(
        "txn_id"
    )
    combined_df = cleaned_df.union(
        workspace.quarantine("purchases").read().select("txn_id")
    )
    assert_same_rows(
        combined_df.toArrow(), awkward.sql("SELECT DISTINCT txn_id FROM shop_purchases")
    )


def test_stream_quarantines_each_invalid_purchase_once(spark, awkward, data, workspace):
    streams.stream_clean_and_geolocate(spark, str(data), workspace.root)
    quarantined_df = workspace.stream("located_purchases").read("quarantine")
    expected = awkward.sql(REJECTED_PURCHASES).drop(["copies"])
    assert_same_rows(quarantined_df.select(expected.column_names).toArrow(), expected)


def test_out_of_order_upserts_keep_latest_versions(session, awkward, data, workspace):
    messages = pq.read_table(data / "purchase_feed.parquet")
    recent_messages = messages.filter(pc.day(pc.field("received_at")) >= 12)
    for batch in (recent_messages, messages, recent_messages):
        pq.write_table(batch, data / "purchase_feed.parquet")
        merged_df = updates.merge_feed_into_purchases(
            session, str(data), workspace.root
        )
    assert_same_rows(merged_df.toArrow(), awkward.sql(updates_sql.MERGED_PURCHASES))

    typed_sql = updates_sql.TYPED_MESSAGES
    invalid_ids = awkward.sql(
        f"SELECT message_id FROM ({typed_sql}) WHERE NOT {IS_VALID}"
    )
    quarantined_df = workspace.rejected_messages().read().select("message_id")
    assert_same_rows(quarantined_df.toArrow(), invalid_ids)


def test_feed_is_encoded_with_saved_scaler_and_vocabulary(
    spark, supplied, data, workspace
):
    fit_data_dir = str(supplied.folder)
    scaler_df = encoding.fit_feature_scaler(spark, fit_data_dir, workspace.root)
    vocabulary_df = encoding.fit_category_vocabulary(
        spark, fit_data_dir, workspace.root
    )
    encoded_pdf = updates.transform_feed_purchases(
        spark, str(data), workspace.root
    ).toPandas()
    assert set(encoded_pdf.vector_length) == {
        10 + vocabulary_df.where("category_no > 0").count()
    }
    weekday_stats = scaler_df.where("feature = 'day_of_week'").first()
    assert set(
        (encoded_pdf.day_of_week_z * weekday_stats.scale + weekday_stats.mean).round(9)
    ) <= set(range(7))
