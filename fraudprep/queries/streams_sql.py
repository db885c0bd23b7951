"""DuckDB SQL for the final output of the streaming jobs in :mod:`fraudprep.queries.streams`."""

from fraudprep.queries.cleaning_sql import CLEAN_PURCHASES, IS_VALID
from fraudprep.queries.exploration_sql import FRAUD_RATES
from fraudprep.queries.features_sql import (
    FEATURED,
    ORDER_BY_PURCHASE,
    hours_between_sql,
)
from fraudprep.queries.geolocation_sql import LOCATED, located
from fraudprep.queries.updates_sql import TYPED_MESSAGES

DAILY_CLASS_BALANCE = f"""
SELECT CAST(purchase_time AS DATE) AS purchase_date, country, {FRAUD_RATES}
FROM ({LOCATED})
GROUP BY purchase_date, country"""

USAGE_COUNTS = f"""
SELECT key_kind, key_value, count(*) AS usage_count, max(purchase_time) AS last_seen
FROM (SELECT * REPLACE (CAST(user_id AS VARCHAR) AS user_id) FROM ({LOCATED}))
    UNPIVOT (key_value FOR key_kind IN (user_id, device_id, ip_address))
GROUP BY key_kind, key_value"""

USER_GAPS = f"""
SELECT txn_id, user_id, purchase_time,
    lag(txn_id) OVER (PARTITION BY user_id {ORDER_BY_PURCHASE}) AS previous_txn_id,
    time_diff_prev_purchase_hours
FROM ({FEATURED})
WHERE user_id IS NOT NULL"""

DEVICE_BURSTS = f"""
WITH spaced AS (
    SELECT *, purchase_time > INTERVAL 30 MINUTE
        + lag(purchase_time) OVER (PARTITION BY device_id {ORDER_BY_PURCHASE}) AS after_pause
    FROM ({CLEAN_PURCHASES})
    WHERE device_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY device_id {ORDER_BY_PURCHASE}) AS burst
    FROM spaced)
SELECT device_id, min(purchase_time) AS first_purchase_time,
    max(purchase_time) AS last_purchase_time, count(*) AS purchases,
    count(DISTINCT user_id) AS user_count, count(*) FILTER (class = 1) AS fraud_purchases
FROM numbered
GROUP BY device_id, burst
HAVING user_count >= 3"""

FEED_HEALTH = f"""
SELECT received_hour, deliveries, count(*) AS messages,
    count(*) FILTER (NOT {IS_VALID}) AS invalid_messages,
    count(*) FILTER ({IS_VALID} AND received_at > purchase_time + INTERVAL 24 HOUR) AS late_messages
FROM ({TYPED_MESSAGES})
JOIN (
    SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS deliveries
    FROM purchase_feed
    GROUP BY received_hour
) ON received_hour = date_trunc('hour', received_at)
GROUP BY received_hour, deliveries"""

FEATURED_MESSAGES = f"""
WITH history AS MATERIALIZED ({FEATURED}),
message AS MATERIALIZED (
    FROM ({located(f"FROM ({TYPED_MESSAGES}) WHERE {IS_VALID}")})
    WHERE txn_id NOT IN (SELECT txn_id FROM history)),
timelines AS (
    SELECT message_id, txn_id, purchase_time, ip_int FROM message
    UNION ALL
    SELECT message_id, history.txn_id, history.purchase_time, history.ip_int
    FROM message JOIN history USING (user_id)),
gaps AS (
    SELECT message_id, txn_id, gap, count(*) OVER own AS bought, avg(gap) OVER own AS mean_gap
    FROM (
        SELECT *, lag(purchase_time) OVER (PARTITION BY message_id {ORDER_BY_PURCHASE}) AS previous_time,
            coalesce({hours_between_sql("previous_time")}, 999) AS gap
        FROM timelines)
    WINDOW own AS (PARTITION BY message_id))
SELECT message.* EXCLUDE (received_at, ip_int),
    CAST(hour(purchase_time) AS INTEGER) AS hour_of_day,
    CAST(isodow(purchase_time) - 1 AS INTEGER) AS day_of_week,
    {hours_between_sql("signup_time")} AS time_since_signup_hours,
    CASE WHEN user_id IS NOT NULL THEN bought END AS user_transaction_count,
    gap AS time_diff_prev_purchase_hours,
    CASE WHEN user_id IS NOT NULL THEN mean_gap END AS user_avg_gap_hours,
    CASE WHEN device_id IS NOT NULL THEN
        1 + (SELECT count(*) FROM history WHERE history.device_id = message.device_id)
    END AS device_usage_count,
    1 + (SELECT count(*) FROM history WHERE history.ip_address = message.ip_address)
        AS ip_usage_count
FROM message JOIN gaps USING (message_id, txn_id)"""
