"""Tests that approximate queries stay within their documented error bounds."""

import math

import pytest

from fraudprep.plans.sketches import find_hot_keys
from fraudprep.queries import exploration
from fraudprep.queries.cleaning_sql import CLEAN_PURCHASES
from fraudprep.queries.exploration_sql import FEATURE_VALUES
from fraudprep.queries.geolocation_sql import LOCATED

# The reference SQL sums a user's gaps individually, so its mean gap differs by rounding error.
FLOAT_TOLERANCE = 1e-9


def index_by_keys(table, *keys):
    rows = {tuple(row[key] for key in keys): row for row in table.to_pylist()}
    assert len(rows) == table.num_rows
    return rows


@pytest.mark.parametrize("query", [exploration.approx_feature_quartiles])
def test_approx_quartiles_are_within_rank_error_bound(tables, result):
    group_cols = ("dataset", "feature", "label")
    exact = tables.sql(
        f"""SELECT dataset, feature, label, list(value ORDER BY value) AS ascending
        FROM ({FEATURE_VALUES}) WHERE value IS NOT NULL GROUP BY ALL"""
    )
    estimates = index_by_keys(result, *group_cols)
    exact = index_by_keys(exact, *group_cols)
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        values = exact[key]["ascending"]
        max_rank = len(values) - 1
        rank_error = 0.001 * len(values) + 2
        assert row["value_count"] == len(values)
        assert row["min_value"] == pytest.approx(values[0], abs=FLOAT_TOLERANCE)
        assert row["max_value"] == pytest.approx(values[max_rank], abs=FLOAT_TOLERANCE)
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (
                row[name]
                >= values[max(math.floor(quantile * max_rank - rank_error), 0)]
                - FLOAT_TOLERANCE
            )
            assert (
                row[name]
                <= values[min(math.ceil(quantile * max_rank + rank_error), max_rank)]
                + FLOAT_TOLERANCE
            )


@pytest.mark.parametrize("query", [exploration.approx_distinct_by_country])
def test_approx_distinct_counts_are_within_five_percent(tables, result):
    exact = tables.sql(
        f"""SELECT grouping(country) = 1 AS is_total, country, count(*) AS purchases,
            count(DISTINCT user_id) AS user_estimate, count(DISTINCT device_id) AS device_estimate,
            count(DISTINCT ip_address) AS ip_estimate
        FROM ({LOCATED}) GROUP BY ROLLUP (country)"""
    )
    estimates = index_by_keys(result, "is_total", "country")
    exact = index_by_keys(exact, "is_total", "country")
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["purchases"] == exact[key]["purchases"]
        for name in ("user_estimate", "device_estimate", "ip_estimate"):
            assert row[name] == pytest.approx(exact[key][name], rel=0.05, abs=2)


@pytest.mark.parametrize("query", [exploration.approx_hot_keys])
def test_hot_keys_include_all_frequent_and_no_rare_values(tables, result):
    row_count = tables.sql(CLEAN_PURCHASES).num_rows
    exact = tables.sql(f"""SELECT key_kind, key_value, count(*) AS uses
        FROM (SELECT user_id::VARCHAR AS user_id, device_id, ip_address FROM ({CLEAN_PURCHASES}))
            UNPIVOT (key_value FOR key_kind IN (user_id, device_id, ip_address))
        GROUP BY ALL""")
    hot_keys, exact = index_by_keys(result, "key_kind", "key_value"), index_by_keys(
        exact, "key_kind", "key_value"
    )
    assert {
        key for key, row in exact.items() if row["uses"] >= row_count / 1000
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert exact[key]["uses"] >= row_count / 2000
        assert abs(row["estimated_count"] - exact[key]["uses"]) <= math.ceil(
            row_count / 2000
        )


def test_hot_keys_stay_within_error_bound_when_sketch_exceeds_capacity(spark):
    # User 0 has exactly 0.1% of the rows, and user 1 has just under 0.05%.
    user_id_expr = "CASE WHEN id % 1000 = 0 THEN 0 WHEN id % 2010 = 1 THEN 1 WHEN id % 3 = 0 THEN 3 END"
    purchases_df = spark.range(0, 1_000_000, numPartitions=4).selectExpr(
        f"coalesce({user_id_expr}, -id) AS user_id",
        "string(NULL) AS device_id",
        "string(id) AS ip_address",
    )
    hot_keys = index_by_keys(
        find_hot_keys(purchases_df).toArrow(), "key_kind", "key_value"
    )
    counts = {key: row["estimated_count"] for key, row in hot_keys.items()}
    assert counts == pytest.approx(
        {("user_id", "0"): 1000, ("user_id", "3"): 333_000}, abs=500
    )
