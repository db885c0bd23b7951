"""DuckDB SQL equivalents of :mod:`fraudprep.queries.updates`, each as a full recompute."""

from fraudprep.queries.cleaning_sql import CLEAN_PURCHASES, IS_VALID, parsed_rows_sql
from fraudprep.queries.encoding_sql import COMPACT_COLUMNS, encode_sql
from fraudprep.queries.features_sql import add_features_sql
from fraudprep.queries.geolocation_sql import located
from fraudprep.schemas import FRAUD

TYPED_MESSAGES = parsed_rows_sql("purchase_feed")

LATEST_VALID_MESSAGES = f"""
SELECT * EXCLUDE (message_id, received_at), message_id, received_at
FROM ({TYPED_MESSAGES})
WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, message_id DESC) = 1"""

MERGED_PURCHASES = f"""
WITH saved AS ({CLEAN_PURCHASES}), winners AS ({LATEST_VALID_MESSAGES})
SELECT *, CAST(NULL AS BIGINT) AS message_id, 'kept' AS change_kind
FROM saved WHERE txn_id NOT IN (SELECT txn_id FROM winners)
UNION ALL
SELECT * EXCLUDE (received_at),
    CASE WHEN txn_id IN (SELECT txn_id FROM saved) THEN 'replaced' ELSE 'inserted' END
FROM winners"""

_UPDATED = add_features_sql(located(MERGED_PURCHASES))

UPDATED_FEATURE_TABLE = (
    f"SELECT * EXCLUDE (ip_int, message_id, change_kind) FROM ({_UPDATED})"
)

_ENCODED_FEED = encode_sql(f"FROM ({_UPDATED}) WHERE change_kind <> 'kept'")

ENCODED_FEED_PURCHASES = f"SELECT {COMPACT_COLUMNS} FROM ({_ENCODED_FEED})"


def _drift_sql(name: str) -> str:
    z_score = f"{name}_z" if name in FRAUD.numeric else "NULL::DOUBLE"
    unseen_count = (
        "NULL::BIGINT"
        if name in FRAUD.numeric
        else f"count(*) - count({name}_category_no)"
    )
    return f"""
SELECT '{name}' AS feature, count(*) AS row_count, count(*) - count({name}) AS missing_count,
    avg({z_score}) AS mean_z, stddev_pop({z_score}) AS deviation_z, {unseen_count} AS unseen_count
FROM arrived"""


FEATURE_DRIFT = f"""
WITH arrived AS MATERIALIZED ({_ENCODED_FEED})
{" UNION ALL ".join(map(_drift_sql, FRAUD.features))}"""
