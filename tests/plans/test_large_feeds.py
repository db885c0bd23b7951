"""Tests for feeds that are too large to broadcast, on synthetic data."""

from fraudprep.operators.checkpoints import materialize_to_parquet
from fraudprep.operators.joins import Lookup
from fraudprep.plans.features import add_features, with_ip_int
from fraudprep.plans.feed import compute_changed_features
from fraudprep.plans.geolocation import Geolocator
from tests.plans.test_feature_shuffles import ROW_COUNT, purchases
from tests.support.shuffles import count_payload_shuffles


def test_large_feed_matches_broadcast_result_and_shuffles_table_twice(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ranges_df = session.sql(
        "SELECT 16777216L AS lower_int, 16777471L AS upper_int, 'A' AS country"
    )
    geolocator = Geolocator(ranges_df)
    saved_df = materialize_to_parquet(
        add_features(geolocator.locate(with_ip_int(purchases(session))))
    )
    updates = Lookup.of(
        with_ip_int(purchases(session, "id + 1").filter("txn_id % 60 = 0"))
    )
    changes = []

    def apply_large_feed() -> None:
        large_feed = Lookup(updates.table, 2**40)
        changes.extend(
            compute_changed_features(saved_df, large_feed, geolocator).collect()
        )

    assert count_payload_shuffles(session, ROW_COUNT, apply_large_feed) == 2
    assert 10 < len(changes) < ROW_COUNT
    assert sorted(changes) == sorted(
        compute_changed_features(saved_df, updates, geolocator).collect()
    )


def saved_table_and_feed(spark):
    """Return a feature table, feed updates and a geolocator, with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ranges_df = session.sql(
        "SELECT 16777216L AS lower_int, 16777471L AS upper_int, 'A' AS country"
    )
    geolocator = Geolocator(ranges_df)
    saved_df = materialize_to_parquet(
        add_features(geolocator.locate(with_ip_int(purchases(session))))
    )
    updates = Lookup.of(
        with_ip_int(purchases(session, "id + 1").filter("txn_id % 60 = 0"))
    )
    return saved_df, updates, geolocator


def test_feed_only_features_do_not_shuffle_full_saved_rows(spark):
    saved_df, updates, geolocator = saved_table_and_feed(spark)
    expected = sorted(
        compute_changed_features(saved_df, updates, geolocator)
        .filter("from_feed")
        .collect()
    )
    results = []

    def apply_small_and_large_feeds() -> None:
        for feed in (updates, Lookup(updates.table, 2**40)):
            df = compute_changed_features(saved_df, feed, geolocator, only_winners=True)
            results.append(sorted(df.collect()))

    assert (
        count_payload_shuffles(
            saved_df.sparkSession, ROW_COUNT, apply_small_and_large_feeds
        )
        == 0
    )
    assert len(expected) == 10 and results == [expected, expected]
