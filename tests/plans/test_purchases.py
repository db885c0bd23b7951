"""Tests for purchase cleaning, geolocation and features against hand-computed results."""

import re

import pytest

from fraudprep.plans import cleaning
from fraudprep.plans.features import add_features
from fraudprep.plans.geolocation import Geolocator
from fraudprep.plans.velocity import find_country_switches, compute_trailing_counts
from fraudprep.queries import geolocation
from fraudprep.queries.data_folder import DataFolder
from fraudprep.schemas import DERIVED_FEATURES, RAW_PURCHASES, RAW_RANGES, to_ddl
from fraudprep.sources.tables import create_small_df
from tests.support.frames import get_query_plan, collect_tuples

DEFAULT_PURCHASE = {
    "user_id": 1,
    "signup_time": "2024-01-01 00:00:00",
    "purchase_time": "2024-01-01 10:00:00",
    "device_id": "d1",
    "ip_address": "1.0.0.1",
    "class": 0.0,
}


def make_raw_purchases(spark, columns, *rows):
    records = [
        DEFAULT_PURCHASE | {"txn_id": n} | dict(zip(columns, row))
        for n, row in enumerate(rows)
    ]
    values = [map(record.get, RAW_PURCHASES) for record in records]
    return create_small_df(spark, values, to_ddl(RAW_PURCHASES))


def test_derived_features_for_three_users(session):
    raw_df = make_raw_purchases(
        session,
        ["user_id", "signup_time", "purchase_time", "device_id", "ip_address"],
        (1, "2024-01-01 00:00:00", "2024-01-01 10:00:00", "d1", "1.0.0.1"),
        (1, "2024-01-01 00:00:00", "2024-01-01 12:30:00", "d1", "1.0.0.1"),
        (1, "2024-01-01 00:00:00", "2024-01-07 12:30:00", "d2", "1.0.0.2"),
        (2, "2024-01-03 00:00:00", "2024-01-02 23:30:00", "d1", "1.0.0.2"),
        (3, "2024-01-03 00:00:00", "2024-01-04 00:00:00", "d3", "1.0.0.10"),
        (3, "2024-01-03 00:00:00", "2024-01-04 00:00:00", "d3", "1.0.0.9"),
        (None, "2024-01-03 00:00:00", "2024-01-04 00:00:00", "", "1.0.0.09"),
    )
    features_df = add_features(cleaning.filter_valid_purchases(raw_df)).orderBy(
        "txn_id"
    )
    assert collect_tuples(features_df.select(*DERIVED_FEATURES)) == [
        (10, 0, 10, 3, 999, 1145.5 / 3, 3, 2),
        (12, 0, 12.5, 3, 2.5, 1145.5 / 3, 3, 2),
        (12, 6, 156.5, 3, 144, 1145.5 / 3, 1, 2),
        (23, 1, -0.5, 1, 999, 999, 3, 2),
        (0, 3, 24, 2, 0, 499.5, 2, 1),
        (0, 3, 24, 2, 999, 499.5, 2, 1),
        (0, 3, 24, None, 999, None, None, 1),
    ]


@pytest.mark.parametrize(
    ("mode", "expected"), [("containment", "-ADAB-CC-"), ("forward", "AABBBCC--")]
)
def test_geolocation_modes(session, mode, expected):
    ranges = [(10, 19, "A"), (20, 29, "B"), (40, 49, "C"), (14, 16, "D")]
    ranges_df = create_small_df(
        session, ranges, "lower_int bigint, upper_int bigint, country string"
    )
    addresses = [5, 10, 15, 19, 20, 35, 40, 45, 50]
    purchases_df = create_small_df(session, zip(addresses), "ip_int bigint")
    actual = sorted(collect_tuples(Geolocator(ranges_df, mode).locate(purchases_df)))
    assert actual == [pair for pair in zip(addresses, expected) if pair[1] != "-"]


def test_trailing_window_excludes_start_and_includes_tied_timestamps(spark):
    times = [
        "01 10:00:00",
        "01 10:00:00.000001",
        "01 11:00:00",
        "01 11:00:00",
        "02 10:00:00",
    ]
    raw_df = make_raw_purchases(
        spark, ["purchase_time"], *([f"2024-01-{time}"] for time in times)
    )
    counts_df = compute_trailing_counts(
        cleaning.filter_valid_purchases(raw_df)
    ).orderBy("txn_id")
    expected = [(1, 1), (2, 2), (3, 4), (3, 4), (1, 4)]
    assert (
        collect_tuples(counts_df.select("user_count_1h", "user_count_24h")) == expected
    )


def test_country_switch_requires_two_non_null_countries_within_24_hours(spark):
    raw_df = make_raw_purchases(
        spark,
        ["purchase_time", "source"],
        ("2024-01-01 00:00:00", "Chad"),
        ("2024-01-02 00:00:00", "Peru"),
        ("2024-01-03 00:00:00.000001", "Chad"),
        ("2024-01-03 01:00:00", None),
        ("2024-01-03 02:00:00", "Peru"),
    )
    geolocated_df = cleaning.filter_valid_purchases(raw_df).withColumnRenamed(
        "source", "country"
    )
    assert collect_tuples(find_country_switches(geolocated_df)) == [
        (1, 1, 0, "Chad", "Peru", 24.0, 0)
    ]


def test_cleaning_reports_missing_columns_and_preserves_extra_columns(spark):
    raw_df = make_raw_purchases(spark, [], ())
    assert (
        cleaning.clean_purchases(raw_df.selectExpr("*", "'gift' AS note")).first().note
        == "gift"
    )
    with pytest.raises(ValueError, match="lacks the columns age, class"):
        cleaning.clean_purchases(raw_df.drop("age", "class"))


def test_rejected_ranges_and_cards_include_reason(spark):
    bounds = [("1.0.0.2", "1.0.0.1")] * 2 + [("", "1.0.0.1"), ("1.0", "1.0.0.1")]
    bounds += [("1.0.0.9", "1.0.0.10")]
    ranges_df = create_small_df(
        spark, [(*pair, "Peru") for pair in bounds], to_ddl(RAW_RANGES)
    )
    reasons = dict(
        collect_tuples(
            cleaning.get_rejected_ranges(ranges_df).select("reason", "copies")
        )
    )
    assert reasons == {"swapped bounds": 2, "missing bound": 1, "malformed bound": 1}

    cards_df = create_small_df(
        spark, [(1, None), (2, -1.0), (3, 1.0)], "txn_id bigint, Class double"
    )
    reasons = dict(
        collect_tuples(cleaning.get_rejected_cards(cards_df).select("txn_id", "reason"))
    )
    assert reasons == {1: "missing label", 2: "unknown label"}


def test_feature_table_plan_has_three_shuffles_and_no_python_udfs(supplied):
    plan = get_query_plan(
        DataFolder(supplied.spark, str(supplied.folder)).featured_purchases()
    )
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "device_id",
        "ip_address",
        "user_id",
    ]
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|SinglePartition", plan)


def test_top_countries_reads_only_ip_address_column(supplied):
    plan = get_query_plan(
        geolocation.top_countries(supplied.spark, str(supplied.folder))
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<ip_address:string>"]
