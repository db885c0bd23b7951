"""Table schemas and the model features of each dataset."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fraudprep.errors import InputError
from fraudprep.functions.values import quoted

KEY = "txn_id"
LABEL = "class"
# Ordering columns for the versions of a purchase; the greatest is the latest.
VERSION_ORDER = ("received_at", "message_id")

RAW_PURCHASES = {
    "txn_id": "bigint",
    "user_id": "bigint",
    "signup_time": "string",
    "purchase_time": "string",
    "purchase_value": "double",
    "device_id": "string",
    "source": "string",
    "browser": "string",
    "sex": "string",
    "age": "bigint",
    "ip_address": "string",
    "class": "double",
}
RAW_FEED = {"message_id": "bigint", "received_at": "timestamp_ntz", **RAW_PURCHASES}
REJECTED_MESSAGES = {
    **RAW_FEED,
    **{
        f"bad_{name}": "boolean"
        for name in ("signup_time", "purchase_time", "ip_address", LABEL)
    },
    "copies": "bigint",
}
RAW_RANGES = {
    "lower_bound_ip_address": "string",
    "upper_bound_ip_address": "string",
    "country": "string",
}
CARD_FEATURES = (
    "elapsed_seconds",
    *(f"v{number}" for number in range(1, 29)),
    "amount",
)
TEXT_LINES = {"file_path": "string", "line_no": "bigint", "line_text": "string"}


def raw_card_columns(features: Iterable[str]) -> dict[str, str]:
    """Return the schema of a card export with the given numeric features."""
    return {KEY: "bigint", **dict.fromkeys(features, "double"), LABEL: "double"}


RAW_CARDS = raw_card_columns(CARD_FEATURES)

_TYPED_PURCHASES = {
    **RAW_PURCHASES,
    "signup_time": "timestamp_ntz",
    "purchase_time": "timestamp_ntz",
    "class": "int",
}
MERGED_PURCHASES = {
    **_TYPED_PURCHASES,
    "ip_int": "bigint",
    "message_id": "bigint",
    "change_kind": "string",
    "received_at": "timestamp_ntz",
}
LOCATED_PURCHASES = {**_TYPED_PURCHASES, "country": "string"}
DERIVED_FEATURES = {
    "hour_of_day": "int",
    "day_of_week": "int",
    "time_since_signup_hours": "double",
    "user_transaction_count": "bigint",
    "time_diff_prev_purchase_hours": "double",
    "user_avg_gap_hours": "double",
    "device_usage_count": "bigint",
    "ip_usage_count": "bigint",
}
FEATURED_PURCHASES = {**LOCATED_PURCHASES, **DERIVED_FEATURES}

# Columns that identify who made a purchase. Any of them can be heavily skewed by a hot key.
ENTITY_KEYS = {"user": "user_id", "device": "device_id", "ip": "ip_address"}


@dataclass(frozen=True)
class Dataset:
    """A labelled dataset and its features, in feature vector order."""

    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


FRAUD = Dataset(
    "fraud",
    numeric=("purchase_value", "age", *DERIVED_FEATURES),
    categorical=("source", "browser", "sex", "country"),
)
CREDIT = Dataset("credit", numeric=CARD_FEATURES)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def require_columns(df: DataFrame, expected: Iterable[str], table_name: str) -> None:
    """Raise an error listing every missing column, rather than failing deep inside a query plan."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in expected if name.lower() not in present]
    if missing:
        raise InputError(f"{table_name} lacks the columns {', '.join(missing)}")
