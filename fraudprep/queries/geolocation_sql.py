"""DuckDB SQL equivalents of the queries in :mod:`fraudprep.queries.geolocation`."""

from fraudprep.queries.cleaning_sql import (
    CLEAN_PURCHASES,
    CLEAN_RANGES,
    ipv4_to_long_sql,
    clean_ranges_sql,
)

FRAUD_COUNTS = "count(*) AS purchases, count(*) FILTER (class = 1) AS fraud_purchases"


def containing_range_sql(source_sql: str, ranges_sql: str = CLEAN_RANGES) -> str:
    """Return SQL that maps each distinct ``ip_int`` contained in a range to its ``country``."""
    return f"""
SELECT ip_int, country
FROM (SELECT DISTINCT ip_int FROM ({source_sql}))
JOIN ({ranges_sql}) ON ip_int BETWEEN lower_int AND upper_int
QUALIFY row_number() OVER (
    PARTITION BY ip_int ORDER BY lower_int DESC, upper_int, country NULLS LAST) = 1"""


def located(source_sql: str) -> str:
    """Return SQL that adds ``country`` to each row, dropping rows outside every IP range."""
    return f"""
WITH unplaced AS MATERIALIZED ({source_sql})
SELECT unplaced.*, country
FROM unplaced JOIN ({containing_range_sql("FROM unplaced")}) USING (ip_int)"""


LOCATED = located(CLEAN_PURCHASES)

LOCATED_PURCHASES = f"SELECT * EXCLUDE (ip_int) FROM ({LOCATED})"

TOP_COUNTRIES = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS country_rank,
    country, count(*) AS purchases
FROM ({located(f"SELECT {ipv4_to_long_sql('ip_address')} AS ip_int FROM shop_purchases")})
WHERE country IS NOT NULL
GROUP BY country
ORDER BY country_rank
LIMIT 10"""

WITH_NEXT_RANGE = f"""
SELECT purchases.*, lower_int, upper_int, country
FROM ({CLEAN_PURCHASES}) AS purchases
ASOF LEFT JOIN (
    FROM ({CLEAN_RANGES})
    QUALIFY row_number() OVER (PARTITION BY lower_int ORDER BY upper_int, country NULLS LAST) = 1
) ON ip_int <= lower_int"""

NEXT_RANGES = (
    f"SELECT txn_id, ip_int, lower_int, upper_int, country FROM ({WITH_NEXT_RANGE})"
)

MODE_COMPARISON = f"""
WITH forward AS ({WITH_NEXT_RANGE})
SELECT holder.ip_int IS NOT NULL AS contained, holder.country AS containing_country,
    lower_int IS NOT NULL AS forward_matched, forward.country AS forward_country, {FRAUD_COUNTS}
FROM forward
LEFT JOIN ({containing_range_sql("FROM forward")}) AS holder ON forward.ip_int = holder.ip_int
GROUP BY ALL"""

COVERAGE_SEGMENTS = f"""
WITH ranges AS ({CLEAN_RANGES}),
edges AS (
    SELECT lower_int AS ip_int FROM ranges
    UNION SELECT upper_int + 1 FROM ranges WHERE upper_int < 4294967295
    UNION SELECT 0),
changes AS (
    SELECT edges.ip_int AS first_ip, holder.ip_int IS NOT NULL AS covered, country
    FROM edges
    LEFT JOIN ({containing_range_sql("FROM edges")}) AS holder ON edges.ip_int = holder.ip_int
    QUALIFY lag(covered) OVER (ORDER BY first_ip) IS DISTINCT FROM covered
        OR lag(country) OVER (ORDER BY first_ip) IS DISTINCT FROM country)
SELECT first_ip, lead(first_ip, 1, 4294967296) OVER (ORDER BY first_ip) - 1 AS last_ip,
    covered, country
FROM changes"""

UNLOCATED_BLOCKS = f"""
SELECT (ip_int // 16777216) || '.' || (ip_int // 65536 % 256) || '.0.0/16' AS address_block,
    {FRAUD_COUNTS}, count(DISTINCT ip_int) AS addresses
FROM ({CLEAN_PURCHASES})
WHERE txn_id NOT IN (SELECT txn_id FROM ({LOCATED}))
GROUP BY address_block"""

LOCATION_CHANGES = f"""
WITH purchases AS ({CLEAN_PURCHASES}),
was AS ({containing_range_sql("FROM purchases")}),
will_be AS ({containing_range_sql("FROM purchases", clean_ranges_sql("ip_ranges_next"))})
SELECT txn_id, purchases.ip_int, was.country AS old_country, will_be.country AS new_country,
    CASE WHEN was.ip_int IS NULL THEN 'gained' WHEN will_be.ip_int IS NULL THEN 'lost'
        ELSE 'moved' END AS change_kind
FROM purchases
LEFT JOIN was ON purchases.ip_int = was.ip_int
LEFT JOIN will_be ON purchases.ip_int = will_be.ip_int
WHERE was.ip_int IS DISTINCT FROM will_be.ip_int OR was.country IS DISTINCT FROM will_be.country"""
