"""DuckDB SQL reference queries for :mod:`fraudprep.queries.audits`."""

from fraudprep.queries.cleaning_sql import CLEAN_CARDS, CLEAN_PURCHASES
from fraudprep.queries.exploration_sql import for_both_datasets
from fraudprep.schemas import (
    CREDIT,
    FRAUD,
    RAW_CARDS,
    RAW_PURCHASES,
    RAW_RANGES,
    Dataset,
)

_IS_PRESENT_BY_TYPE = {
    "string": "{} <> ''",
    "double": "isfinite({})",
    "bigint": "{} IS NOT NULL",
}
_AUDITED_TABLES = {
    "shop_purchases": RAW_PURCHASES,
    "card_payments": RAW_CARDS,
    "ip_ranges": RAW_RANGES,
}

MISSING_VALUES = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count(*) FILTER ({_IS_PRESENT_BY_TYPE[data_type].format(column)}) AS missing_count,
    missing_count / nullif(row_count, 0) AS missing_share
FROM {table}"""
    for table, schema in _AUDITED_TABLES.items()
    for column, data_type in schema.items()
)

_RAW_AND_CLEAN_SOURCES = {
    FRAUD: ("shop_purchases", CLEAN_PURCHASES),
    CREDIT: ("card_payments", CLEAN_CARDS),
}


def _row_reconciliation_sql(dataset: Dataset) -> str:
    raw_table, clean_sql = _RAW_AND_CLEAN_SOURCES[dataset]
    return f"""
SELECT raw_rows, raw_rows - different AS repeated_rows, different - cleaned AS rejected_rows,
    cleaned - kept AS unlocated_rows, kept - usable_rows AS incomplete_rows, usable_rows
FROM (
    SELECT (SELECT count(*) FROM {raw_table}) AS raw_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {raw_table})) AS different,
        (SELECT count(*) FROM ({clean_sql})) AS cleaned,
        count(*) AS kept, count({" + ".join(dataset.numeric)}) AS usable_rows
    FROM labelled)"""


ROW_RECONCILIATION = for_both_datasets(_row_reconciliation_sql)

REPLAYED_CHARGES = f"""
SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, count(*) AS charges,
    count(*) FILTER (class = 1) AS fraud_charges
FROM ({CLEAN_CARDS})
GROUP BY {", ".join(CREDIT.numeric)}
HAVING charges > 1"""
