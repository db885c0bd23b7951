"""DuckDB SQL equivalents of the queries in :mod:`fraudprep.queries.cleaning`."""

from fraudprep.schemas import CARD_FEATURES, RAW_PURCHASES


def ipv4_to_long_sql(column: str) -> str:
    """Return SQL that converts a dotted IPv4 address to an integer, or null if it is invalid."""
    trimmed = f"regexp_replace({column}, '^ +| +$', '', 'g')"
    a, b, c, d = (
        f"TRY_CAST(split_part({trimmed}, '.', {n}) AS BIGINT)" for n in (1, 2, 3, 4)
    )
    return f"""CASE WHEN regexp_full_match({trimmed}, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}')
        AND greatest({a}, {b}, {c}, {d}) <= 255
        THEN {a} * 16777216 + {b} * 65536 + {c} * 256 + {d} END"""


def _time(column: str) -> str:
    pattern = " *[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})? *"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND trim({column}) NOT LIKE '0000%'
        THEN TRY_CAST(trim({column}) AS TIMESTAMP) END"""


_LABEL_EXPR = "CASE WHEN trunc(class) IN (0, 1) THEN CAST(trunc(class) AS INTEGER) END"

IS_VALID = """(signup_time IS NOT NULL AND purchase_time IS NOT NULL
    AND ip_int IS NOT NULL AND class IS NOT NULL)"""


def parsed_rows_sql(table: str) -> str:
    """Return SQL that deduplicates and parses a purchase or message table, keeping invalid rows."""
    return f"""
SELECT * REPLACE (
        {_time("signup_time")} AS signup_time,
        {_time("purchase_time")} AS purchase_time,
        CASE WHEN isfinite(purchase_value) THEN purchase_value END AS purchase_value,
        nullif(device_id, '') AS device_id, nullif(source, '') AS source,
        nullif(browser, '') AS browser, nullif(sex, '') AS sex, {_LABEL_EXPR} AS class),
    {ipv4_to_long_sql("ip_address")} AS ip_int
FROM (SELECT DISTINCT * FROM {table})"""


def clean_ranges_sql(table: str) -> str:
    """Return SQL that selects the valid, deduplicated IP ranges from ``table``."""
    return f"""
SELECT lower_int, upper_int, country, count(*) AS source_rows
FROM (
    SELECT {ipv4_to_long_sql("lower_bound_ip_address")} AS lower_int,
        {ipv4_to_long_sql("upper_bound_ip_address")} AS upper_int, nullif(country, '') AS country
    FROM {table})
WHERE lower_int <= upper_int
GROUP BY ALL"""


CLEAN_PURCHASES = (
    f"SELECT * FROM ({parsed_rows_sql('shop_purchases')}) WHERE {IS_VALID}"
)

FIRST_CLEAN_PURCHASES = f"{CLEAN_PURCHASES} ORDER BY txn_id LIMIT 5"

REJECTED_PURCHASES = f"""
SELECT *, count(*) AS copies
FROM (
    SELECT txn_id, signup_time, purchase_time, ip_address,
        {_time("signup_time")} IS NULL AS bad_signup_time,
        {_time("purchase_time")} IS NULL AS bad_purchase_time,
        {ipv4_to_long_sql("ip_address")} IS NULL AS bad_ip_address,
        {_LABEL_EXPR} IS NULL AS bad_class
    FROM shop_purchases)
WHERE bad_signup_time OR bad_purchase_time OR bad_ip_address OR bad_class
GROUP BY ALL"""

CLEAN_CARDS = f"""
SELECT txn_id,
    {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in CARD_FEATURES)},
    {_LABEL_EXPR} AS class
FROM (SELECT DISTINCT * FROM card_payments)
WHERE trunc(class) IN (0, 1)"""

CLEAN_RANGES = clean_ranges_sql("ip_ranges")

_MISSING_VALUE_BY_TYPE = {"string": "''", "double": "'NaN'::DOUBLE", "bigint": "NULL"}
_NORMALIZED_COLUMNS = ", ".join(
    f"nullif({c}, {_MISSING_VALUE_BY_TYPE[dtype]}) AS {c}"
    for c, dtype in RAW_PURCHASES.items()
)
_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END" for c in RAW_PURCHASES
)

KEY_CONFLICTS = f"""
WITH versions AS (
    SELECT {_NORMALIZED_COLUMNS}, count(*) AS copies
    FROM (FROM shop_purchases UNION ALL BY NAME FROM purchase_feed)
    GROUP BY ALL)
SELECT txn_id, count(*) AS version_count, CAST(sum(copies) AS BIGINT) AS raw_rows,
    string_split(concat_ws(',', {_CONFLICTING_COLUMNS}), ',') AS differing_columns
FROM versions
GROUP BY txn_id
HAVING count(*) > 1"""
