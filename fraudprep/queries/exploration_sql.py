"""DuckDB SQL equivalents of the queries in :mod:`fraudprep.queries.exploration`."""

from collections.abc import Callable
from itertools import combinations

from fraudprep.queries.cleaning_sql import CLEAN_CARDS, CLEAN_PURCHASES
from fraudprep.queries.features_sql import FEATURE_TABLE
from fraudprep.queries.geolocation_sql import FRAUD_COUNTS, LOCATED
from fraudprep.schemas import CREDIT, FRAUD, Dataset

FRAUD_RATES = f"{FRAUD_COUNTS}, count(*) FILTER (class = 1) / count(*) AS fraud_rate"

LABELLED_TABLES = {FRAUD: FEATURE_TABLE, CREDIT: CLEAN_CARDS}


def for_both_datasets(build_query: Callable[[Dataset], str]) -> str:
    """Return SQL that runs a query on each dataset's ``labelled`` CTE and unions the results."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{dataset.name}' AS dataset, *
        FROM (WITH labelled AS MATERIALIZED ({table_sql}) FROM ({build_query(dataset)}))"""
        for dataset, table_sql in LABELLED_TABLES.items()
    )


FEATURE_VALUES = for_both_datasets(
    lambda dataset: " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, {position} AS vector_position, class AS label,
            CAST({name} AS DOUBLE) AS value FROM labelled"""
        for position, name in enumerate(dataset.numeric)
    )
)


def _iqr_fences_sql(source_sql: str, group_by: str) -> str:
    return f"""
SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
    CASE WHEN low_fence - value > 1e-9 THEN 'low' WHEN value - high_fence > 1e-9 THEN 'high'
    END AS side
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1,
        quantile_cont(value, 0.5) OVER box AS median, quantile_cont(value, 0.75) OVER box AS q3
    FROM ({source_sql})
    WHERE isfinite(value)
    WINDOW box AS (PARTITION BY {group_by}))"""


def _box_stats_sql(source_sql: str, group_by: str) -> str:
    return f"""
SELECT {group_by}, count(*) AS value_count, q1, median, q3,
    least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high, count(side) AS outlier_count
FROM ({_iqr_fences_sql(source_sql, group_by)})
GROUP BY {group_by}, q1, median, q3"""


def _class_shares_sql(source_sql: str) -> str:
    return f"""
SELECT dataset, label, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM ({source_sql})
GROUP BY dataset, label"""


_RAW_VALUES = """
SELECT 'fraud' AS dataset, txn_id, class AS label, purchase_value AS value
FROM shop_purchases WHERE NOT isnan(class)
UNION ALL SELECT 'credit', txn_id, class, NULL FROM card_payments WHERE NOT isnan(class)"""

RAW_CLASS_OVERVIEW = f"""
SELECT * EXCLUDE (value_count)
FROM ({_class_shares_sql(_RAW_VALUES)})
LEFT JOIN ({_box_stats_sql(_RAW_VALUES, "dataset, label")}) USING (dataset, label)"""

VALUE_OUTLIERS = f"""
SELECT txn_id, label, value AS purchase_value, side,
    CASE side WHEN 'low' THEN low_fence ELSE high_fence END AS fence
FROM ({_iqr_fences_sql(_RAW_VALUES, "label")})
WHERE side IS NOT NULL"""

CLASS_BALANCE = _class_shares_sql(f"""
SELECT 'fraud' AS dataset, class AS label FROM ({CLEAN_PURCHASES})
UNION ALL SELECT 'credit', class FROM ({CLEAN_CARDS})""")

FEATURE_BOX_STATS = _box_stats_sql(FEATURE_VALUES, "dataset, feature, label")


def _correlations_sql(dataset: Dataset) -> str:
    pairs = ", ".join(
        f"{{column_a: '{a}', column_b: '{b}', x: {a}::DOUBLE, y: {b}::DOUBLE}}"
        for a, b in combinations(sorted([*dataset.numeric, "class"]), 2)
    )
    return f"""
SELECT column_a, column_b, count(x + y) AS pair_count,
    CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x)
        THEN corr(x, y) END AS correlation
FROM (SELECT unnest([{pairs}], recursive := true) FROM (SELECT 1) LEFT JOIN labelled ON true)
GROUP BY column_a, column_b"""


FEATURE_CORRELATIONS = for_both_datasets(_correlations_sql)

RATES_BY_COUNTRY = f"""
SELECT country, {FRAUD_RATES}, count(DISTINCT user_id) AS user_count,
    coalesce(sum(purchase_value), 0) AS total_value,
    coalesce(sum(purchase_value) FILTER (class = 1), 0) AS fraud_value
FROM ({LOCATED})
GROUP BY country"""

RATES_BY_HOUR_AND_WEEKDAY = f"""
SELECT day_of_week, hour_of_day, {FRAUD_RATES}
FROM ({FEATURE_TABLE})
GROUP BY CUBE (day_of_week, hour_of_day)
HAVING count(*) > 0"""

RATES_BY_SIGNUP_DELAY = f"""
SELECT *, fraud_purchases / nullif(sum(fraud_purchases) OVER (), 0) AS share_of_fraud
FROM (
    SELECT CASE WHEN purchase_time < signup_time THEN 'before_signup'
            WHEN purchase_time < signup_time + INTERVAL 1 MINUTE THEN 'under_1_minute'
            WHEN purchase_time < signup_time + INTERVAL 1 HOUR THEN 'under_1_hour'
            WHEN purchase_time < signup_time + INTERVAL 1 DAY THEN 'under_1_day'
            WHEN purchase_time < signup_time + INTERVAL 30 DAY THEN 'under_30_days'
            ELSE 'later' END AS delay_band,
        {FRAUD_RATES}
    FROM ({LOCATED})
    GROUP BY delay_band)"""

RATES_BY_CATEGORY = f"""
SELECT feature, category, {FRAUD_RATES},
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM ({LOCATED}) UNPIVOT INCLUDE NULLS (category FOR feature IN (source, browser, sex))
GROUP BY feature, category"""

SHARED_DEVICES_AND_ADDRESSES = f"""
SELECT key_kind, key_value, count(DISTINCT user_id) AS user_count, {FRAUD_RATES},
    min(purchase_time) AS first_seen, max(purchase_time) AS last_seen
FROM ({LOCATED}) UNPIVOT (key_value FOR key_kind IN (device_id, ip_address))
GROUP BY key_kind, key_value
HAVING user_count >= 2"""
