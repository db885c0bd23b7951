"""Purchase velocity features for users, devices and IP addresses.

All inputs are geolocated purchases that still have ``ip_int``. They should be cheap to scan, and
may contain duplicates, which are counted once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, try_divide

from fraudprep.functions.times import hours_between, interval
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.dedup import deduplicate_by_key
from fraudprep.operators.key_windows import (
    KeyWindow,
    max_aggregate,
    row_count,
    min_aggregate,
    with_key_windows,
)
from fraudprep.operators.trailing import with_trailing_counts
from fraudprep.plans.features import (
    PURCHASE_ORDER,
    mean_gap_hours,
    with_gap_features,
    with_time_features,
)
from fraudprep.schemas import ENTITY_KEYS, KEY

TRAILING_SPANS = {"count_1h": timedelta(hours=1), "count_24h": timedelta(hours=24)}

_COUNT_COLUMN_BY_ENTITY = {
    "user": "user_transaction_count",
    "device": "device_usage_count",
    "ip": "ip_usage_count",
}


def with_previous_purchase(purchases: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the user's preceding purchase as the struct ``previous``, dropping rows without a user.

    The struct holds the ordering columns and ``extra_columns``. It is null for a first purchase.
    """
    current_purchase = struct(*PURCHASE_ORDER, *extra_columns)
    return with_key_windows(
        purchases.filter(col("user_id").isNotNull()).withColumn(
            "_own", current_purchase
        ),
        PURCHASE_ORDER,
        KeyWindow("user_id", before={"previous": max_aggregate("_own")}),
        row_key=KEY,
    ).drop("_own")


def build_user_profiles(purchases: DataFrame) -> DataFrame:
    """Return each user's purchase count, first and last purchase time, and mean and minimum gap."""
    first_time = F.min("purchase_time")
    last_time = F.max("purchase_time")
    gap_hours = hours_between(col("previous.purchase_time"), col("purchase_time"))
    return (
        with_previous_purchase(purchases.select("user_id", *PURCHASE_ORDER))
        .groupBy("user_id")
        .agg(
            count("*").alias("user_transaction_count"),
            first_time.alias("first_purchase_time"),
            last_time.alias("last_purchase_time"),
            mean_gap_hours(first_time, last_time, count("*")).alias(
                "user_avg_gap_hours"
            ),
            try_divide(hours_between(first_time, last_time), count("*") - 1).alias(
                "real_avg_gap_hours"
            ),
            F.min(gap_hours).alias("min_gap_hours"),
        )
    )


def find_country_switches(
    purchases: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return purchases whose country differs from that of the user's previous purchase.

    Both countries must be non-null, and the purchases at most ``max_gap`` apart.
    """
    projected = purchases.select("user_id", *PURCHASE_ORDER, "country", "class")
    previous_time = col("previous.purchase_time")
    current_time = col("purchase_time")
    return (
        with_previous_purchase(projected, "country")
        .filter(col("previous.country") != col("country"))
        .filter(current_time - previous_time <= interval(max_gap))
        .select(
            "txn_id",
            "user_id",
            col("previous.txn_id").alias("previous_txn_id"),
            col("previous.country").alias("previous_country"),
            "country",
            hours_between(previous_time, current_time).alias("gap_hours"),
            "class",
        )
    )


def add_point_in_time_features(purchases: DataFrame) -> DataFrame:
    """Add the eight derived features, with the counts and mean gap computed as of each purchase."""
    user_aggs = {
        "user": row_count(),
        "first_time": min_aggregate("purchase_time"),
        "previous_time": max_aggregate("purchase_time"),
    }
    windowed = with_key_windows(
        purchases,
        PURCHASE_ORDER,
        KeyWindow("user_id", before=user_aggs),
        KeyWindow("device_id", before={"device": row_count()}),
        KeyWindow("ip_address", before={"ip": row_count()}),
        row_key=KEY,
    )
    running_stats = {
        name: col(entity) + 1 for entity, name in _COUNT_COLUMN_BY_ENTITY.items()
    } | {
        "first_time": coalesce("first_time", "purchase_time"),
        "last_time": col("purchase_time"),
    }
    return with_time_features(
        with_gap_features(windowed.withColumns(running_stats))
    ).drop(*ENTITY_KEYS)


def compute_point_in_time_features(purchases: DataFrame) -> DataFrame:
    """Return the three entity counts and the mean gap as of each purchase, with no lookahead."""
    return add_point_in_time_features(purchases).select(
        "txn_id",
        *(
            col(name).alias(f"{entity}_count_so_far")
            for entity, name in _COUNT_COLUMN_BY_ENTITY.items()
        ),
        col("user_avg_gap_hours").alias("avg_gap_so_far_hours"),
    )


def compute_trailing_counts(purchases: DataFrame) -> DataFrame:
    """Count purchases per user, device and IP in the 1h and 24h windows ending at each purchase."""
    deduplicated = checkpoint(
        deduplicate_by_key(
            purchases.select(KEY, "purchase_time", *ENTITY_KEYS.values()), KEY
        )
    )
    entity_keys_sql = ", ".join(
        f"'{index}' || {key}" for index, key in enumerate(ENTITY_KEYS.values())
    )
    entity_events = deduplicated.selectExpr(
        KEY, "purchase_time", f"posexplode(array({entity_keys_sql})) AS (kind, buyer)"
    ).filter("buyer IS NOT NULL")
    pivot_aggs = (
        expr(
            f"max({count_column}) FILTER (WHERE kind = {index}) AS {entity}_{count_column}"
        )
        for index, entity in enumerate(ENTITY_KEYS)
        for count_column in TRAILING_SPANS
    )
    entity_counts = with_trailing_counts(
        entity_events, "buyer", "purchase_time", TRAILING_SPANS
    )
    return entity_counts.groupBy(KEY).agg(*pivot_aggs)
