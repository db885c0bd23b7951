"""DuckDB SQL equivalents of the queries in :mod:`fraudprep.queries.features`."""

from fraudprep.queries.geolocation_sql import LOCATED, WITH_NEXT_RANGE
from fraudprep.schemas import ENTITY_KEYS

ORDER_BY_PURCHASE = "ORDER BY purchase_time, ip_int, txn_id"


def hours_between_sql(start: str, end: str = "purchase_time") -> str:
    """Return SQL for the fractional hours between two timestamps."""
    return f"(date_diff('microsecond', {start}, {end}) / 3600e6)"


def _window_sql(key: str, aggregate: str = "count(*)", frame: str = "") -> str:
    return f"CASE WHEN {key} IS NOT NULL THEN {aggregate} OVER (PARTITION BY {key} {frame}) END"


_RAW_GAP_HOURS = hours_between_sql(
    _window_sql("user_id", "lag(purchase_time)", ORDER_BY_PURCHASE)
)


def add_features_sql(located_sql: str) -> str:
    """Return SQL that adds the eight derived features to geolocated purchases."""
    return f"""
SELECT *,
    {_window_sql("user_id", "avg(time_diff_prev_purchase_hours)")} AS user_avg_gap_hours,
    {_window_sql("device_id")} AS device_usage_count,
    {_window_sql("ip_address")} AS ip_usage_count
FROM (
    SELECT *,
        CAST(hour(purchase_time) AS INTEGER) AS hour_of_day,
        CAST(isodow(purchase_time) - 1 AS INTEGER) AS day_of_week,
        {hours_between_sql("signup_time")} AS time_since_signup_hours,
        {_window_sql("user_id")} AS user_transaction_count,
        coalesce({_RAW_GAP_HOURS}, 999) AS time_diff_prev_purchase_hours
    FROM ({located_sql}))"""


FEATURED = add_features_sql(LOCATED)

FEATURE_TABLE = f"SELECT * EXCLUDE (ip_int) FROM ({FEATURED})"

FORWARD_FEATURE_TABLE = f"""
SELECT * EXCLUDE (ip_int, lower_int, upper_int)
FROM ({add_features_sql(f"{WITH_NEXT_RANGE} WHERE ip_int <= upper_int")})"""

NUMBERED_FEATURE_TABLE = f"""
SELECT row_number() OVER (ORDER BY user_id NULLS LAST, purchase_time, ip_int, txn_id) AS row_no,
    * EXCLUDE (ip_int)
FROM ({FEATURED})"""

USER_PROFILES = f"""
SELECT user_id, count(*) AS user_transaction_count,
    min(purchase_time) AS first_purchase_time, max(purchase_time) AS last_purchase_time,
    avg(coalesce(gap, 999)) AS user_avg_gap_hours,
    avg(gap) AS real_avg_gap_hours, min(gap) AS min_gap_hours
FROM (SELECT *, {_RAW_GAP_HOURS} AS gap FROM ({LOCATED}))
WHERE user_id IS NOT NULL
GROUP BY user_id"""

COUNTRY_SWITCHES = f"""
SELECT txn_id, user_id, lag(txn_id) OVER bought AS previous_txn_id,
    lag(country) OVER bought AS previous_country, country, {_RAW_GAP_HOURS} AS gap_hours, class
FROM ({LOCATED})
WINDOW bought AS (PARTITION BY user_id {ORDER_BY_PURCHASE})
QUALIFY previous_country <> country AND gap_hours <= 24"""

_RUNNING_COUNTS = ", ".join(
    f"{_window_sql(key, frame=ORDER_BY_PURCHASE)} AS {entity}_count_so_far"
    for entity, key in ENTITY_KEYS.items()
)
POINT_IN_TIME_FEATURES = f"""
SELECT txn_id, {_RUNNING_COUNTS},
    {_window_sql("user_id", "avg(time_diff_prev_purchase_hours)", ORDER_BY_PURCHASE)} AS avg_gap_so_far_hours
FROM ({FEATURED})"""

_TRAILING_FRAME = (
    "ORDER BY epoch_us(purchase_time) RANGE BETWEEN {} PRECEDING AND CURRENT ROW"
)
_TRAILING_COLUMNS = ", ".join(
    f"{_window_sql(key, frame=_TRAILING_FRAME.format(hours * 3_600_000_000 - 1))} AS {entity}_count_{hours}h"
    for entity, key in ENTITY_KEYS.items()
    for hours in (1, 24)
)
TRAILING_COUNTS = f"SELECT txn_id, {_TRAILING_COLUMNS} FROM ({LOCATED})"
