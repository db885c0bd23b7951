"""The eight time, velocity and frequency features for geolocated purchases.

Counts and mean gaps cover all of a user's purchases, including later ones, so they leak future
data into a model. See :mod:`fraudprep.plans.velocity` for point-in-time versions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, hour, lit, weekday

from fraudprep.functions.addresses import ipv4_to_long
from fraudprep.functions.times import hours_between
from fraudprep.functions.values import quoted
from fraudprep.operators.key_windows import (
    KeyWindow,
    max_aggregate,
    row_count,
    min_aggregate,
    with_window_and_counts,
)
from fraudprep.schemas import DERIVED_FEATURES, KEY

# Placeholder for the gap before a user's first purchase. It is included in the user's mean gap.
DEFAULT_GAP_HOURS = 999.0

# Chronological sort order for purchases, with tie-breakers.
PURCHASE_ORDER = ("purchase_time", "ip_int", "txn_id")

USAGE_COUNT_COLUMNS = {
    "device_id": "device_usage_count",
    "ip_address": "ip_usage_count",
}


def add_features(
    located_df: DataFrame, num_partitions_fn: Callable[[int], int] | None = None
) -> DataFrame:
    """Append the eight features, replacing any existing ones, and drop ``ip_int``.

    ``located_df`` should be cheap to scan and may contain duplicates. Full rows are shuffled once,
    by user. If given, ``num_partitions_fn`` maps a row count to a partition count, and the result
    is range-partitioned by :func:`export_order`.
    """
    purchases_df = with_ip_int(located_df.drop(*DERIVED_FEATURES))
    windowed_df = with_window_and_counts(
        purchases_df,
        PURCHASE_ORDER,
        user_window(),
        USAGE_COUNT_COLUMNS,
        KEY,
        num_partitions_fn,
    )
    passthrough_cols = [
        quoted(name) for name in purchases_df.columns if name != "ip_int"
    ]
    return with_time_features(with_gap_features(windowed_df)).select(
        *passthrough_cols, *DERIVED_FEATURES
    )


def with_ip_int(purchases_df: DataFrame) -> DataFrame:
    """Add the numeric IP address ``ip_int`` if it is missing, since saved tables omit it."""
    if "ip_int" in purchases_df.columns:
        return purchases_df
    return purchases_df.withColumn("ip_int", ipv4_to_long("ip_address"))


def with_time_features(purchases_df: DataFrame) -> DataFrame:
    """Add the hour of day, the day of week (Monday is 0) and the signed hours since signup."""
    purchase_time = col("purchase_time")
    return purchases_df.withColumns(
        {
            "hour_of_day": hour(purchase_time),
            "day_of_week": weekday(purchase_time),
            "time_since_signup_hours": hours_between(col("signup_time"), purchase_time),
        }
    )


def user_window() -> KeyWindow:
    """Return the per-user window for the purchase count and :func:`with_gap_features` inputs."""
    return KeyWindow(
        "user_id",
        before={"previous_time": max_aggregate("purchase_time")},
        whole={
            "user_transaction_count": row_count(),
            "first_time": min_aggregate("purchase_time"),
            "last_time": max_aggregate("purchase_time"),
        },
    )


def with_gap_features(purchases_df: DataFrame) -> DataFrame:
    """Derive the purchase gap and the user's mean gap from the :func:`user_window` columns."""
    mean_gap = mean_gap_hours(
        *map(col, ("first_time", "last_time", "user_transaction_count"))
    )
    return purchases_df.withColumns(
        {
            "time_diff_prev_purchase_hours": gap_hours(col("previous_time")),
            "user_avg_gap_hours": mean_gap,
        }
    ).drop("previous_time", "first_time", "last_time")


def gap_hours(previous_time: Column) -> Column:
    """Return the hours since the previous purchase, or ``DEFAULT_GAP_HOURS`` if there is none."""
    return coalesce(
        hours_between(previous_time, col("purchase_time")), lit(DEFAULT_GAP_HOURS)
    )


def mean_gap_hours(
    first_time: Column, last_time: Column, purchase_count: Column
) -> Column:
    """Return the mean gap, including the placeholder. Actual gaps sum to last minus first time."""
    return (hours_between(first_time, last_time) + DEFAULT_GAP_HOURS) / purchase_count


def export_order() -> list[Column]:
    """Return the sort order for feature table exports: user (nulls last), then purchase order."""
    ip_int = ipv4_to_long("ip_address")
    return [asc_nulls_last("user_id"), col("purchase_time"), ip_int, col("txn_id")]
