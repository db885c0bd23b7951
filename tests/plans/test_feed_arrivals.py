"""Tests for the cost of computing features for only a large feed's rows, on synthetic data."""

import re

from pyspark.sql.functions import col, expr, lit

from fraudprep.operators.checkpoints import materialize_to_parquet
from fraudprep.operators.joins import Lookup
from fraudprep.plans.features import add_features, with_ip_int
from fraudprep.plans.feed import compute_changed_features
from fraudprep.plans.geolocation import Geolocator
from tests.plans.test_feature_shuffles import ROW_COUNT, purchases
from tests.plans.test_large_feeds import saved_table_and_feed
from tests.support.shuffles import count_payload_shuffles


def arrivals(saved_df, updates_df, geolocator):
    return compute_changed_features(
        saved_df, Lookup(updates_df, 2**40), geolocator, only_winners=True
    )


def test_users_absent_from_large_feed_are_not_shuffled(spark):
    saved_df, updates, geolocator = saved_table_and_feed(spark)
    disjoint_keys = {
        "txn_id": -1 - saved_df.txn_id,
        "user_id": -1 - saved_df.user_id,
        "device_id": saved_df.note,
    }
    unmatched_df = saved_df.withColumns(disjoint_keys).withColumn(
        "ip_address", lit("1.0.0.255")
    )
    expected = (
        compute_changed_features(saved_df, updates, geolocator)
        .filter("from_feed")
        .collect()
    )
    actual = []

    def apply_feed() -> None:
        actual.extend(
            arrivals(saved_df.union(unmatched_df), updates.table, geolocator).collect()
        )

    assert count_payload_shuffles(saved_df.sparkSession, ROW_COUNT, apply_feed) == 0
    assert len(expected) == 10 and sorted(actual) == sorted(expected)


def test_extra_columns_do_not_widen_sort_input(spark, capsys):
    saved_df, updates, geolocator = saved_table_and_feed(spark)

    def get_max_sort_width(extra_count: int) -> int:
        extra_cols = {f"extra_{i}": col("txn_id") + i for i in range(extra_count)}
        df = arrivals(
            saved_df.withColumns(extra_cols),
            updates.table.withColumns(extra_cols),
            geolocator,
        )
        df.explain("formatted")
        return max(
            map(int, re.findall(r"\) Sort\nInput \[(\d+)\]", capsys.readouterr().out))
        )

    assert get_max_sort_width(20) == get_max_sort_width(1)


def test_incremental_features_match_full_rebuild(session):
    ranges_df = session.sql(
        "SELECT 16777216L AS lower_int, 16777471L AS upper_int, 'A' AS country"
    )
    geolocator = Geolocator(ranges_df)
    user_id_template = (
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 3 = 0 THEN 5 ELSE id % {} END"
    )
    base_df = (
        purchases(session, user_id_template.format(200))
        .drop("note")
        .filter("txn_id < 500")
    )
    updated_cols = {
        "device_id": expr("IF(txn_id % 50 = 0, NULL, concat('d', txn_id % 30))"),
        "ip_address": expr("IF(txn_id % 40 = 0, '9.9.9.9', ip_address)"),
    }
    feed_df = (
        purchases(session, user_id_template.format(90))
        .drop("note")
        .filter("txn_id % 10 = 0")
    )
    feed_df = feed_df.withColumns(updated_cols)
    saved_df, rebuilt_df = (
        materialize_to_parquet(add_features(geolocator.locate(with_ip_int(df))))
        for df in (base_df, base_df.filter("txn_id % 10 != 0").union(feed_df))
    )
    actual_df = arrivals(
        saved_df.union(saved_df), with_ip_int(feed_df), geolocator
    ).select(rebuilt_df.columns)
    expected = rebuilt_df.filter("txn_id % 10 = 0").collect()
    assert len(expected) == 45 and sorted(actual_df.collect()) == sorted(expected)
