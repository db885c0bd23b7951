"""Streaming jobs for the change feed, where each message is a full version of one purchase."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)
from pyspark.sql.types import StructType

from fraudprep.functions.times import interval, truncate_to_hour
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.dedup import deduplicate_by_key
from fraudprep.operators.joins import Lookup
from fraudprep.operators.key_windows import (
    KeyWindow,
    max_aggregate,
    min_aggregate,
    total,
    with_key_windows,
)
from fraudprep.plans.classifiers import FraudModel
from fraudprep.plans.cleaning import (
    get_rejected_purchases,
    is_valid_purchase,
    parse_purchases,
    filter_valid_purchases,
)
from fraudprep.plans.features import (
    PURCHASE_ORDER,
    USAGE_COUNT_COLUMNS,
    with_gap_features,
    with_time_features,
)
from fraudprep.plans.feed import get_latest_versions
from fraudprep.plans.geolocation import Geolocator
from fraudprep.schemas import FEATURED_PURCHASES, KEY, LABEL, VERSION_ORDER, to_ddl
from fraudprep.session import run_concurrently
from fraudprep.streaming.history import StaticHistory, UserHistory
from fraudprep.streaming.runner import RunningStream, StreamOutput

LATENESS_THRESHOLD = timedelta(hours=24)

_FEATURED_MESSAGE_COLUMNS = {"message_id": "bigint", **FEATURED_PURCHASES}
_SCORES_SCHEMA = (
    "message_id bigint, txn_id bigint, label int, scored boolean, score double"
)


def current_versions(feed: DataFrame, output: StreamOutput) -> RunningStream:
    """Upsert each purchase's latest valid version into ``purchases`` and quarantine invalid ones.

    The upsert table resolves conflicts in favor of the newer version, so the stream is stateless.
    """
    metadata_columns = ["message_id", "received_at"]
    columns = [
        *filter_valid_purchases(feed).drop(*metadata_columns).columns,
        *metadata_columns,
    ]
    schema = filter_valid_purchases(feed).select(columns).schema
    table = output.upsert_table("purchases", schema, [KEY], newest_by=VERSION_ORDER)
    quarantine = output.upsert_table(
        "quarantine", get_rejected_purchases(feed).schema, ["message_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.write_batch(
            deduplicate_by_key(get_rejected_purchases(batch_df), "message_id"), batch_id
        )
        table.write_batch(
            get_latest_versions(filter_valid_purchases(batch_df)), batch_id
        )

    return output.start(feed, upsert_batch, table)


def feed_health(feed: DataFrame, output: StreamOutput) -> RunningStream:
    """Maintain counts of deliveries and of distinct, invalid and late messages per hour received."""
    is_valid = is_valid_purchase()
    is_late = is_valid & (
        col("received_at") - col("purchase_time") > interval(LATENESS_THRESHOLD)
    )
    deliveries = parse_purchases(feed).select(
        "message_id",
        truncate_to_hour(col("received_at")).alias("received_hour"),
        is_valid.alias("is_valid"),
        is_late.alias("is_late"),
    )
    # Union one row per distinct message (with its ID) and one row per delivery (with a null ID).
    events = deduplicate_by_key(deliveries, "message_id").unionByName(
        deliveries.select("received_hour"), allowMissingColumns=True
    )
    hourly_counts = events.groupBy("received_hour").agg(
        count_if(col("message_id").isNull()).alias("deliveries"),
        count("message_id").alias("messages"),
        count_if(~col("is_valid")).alias("invalid_messages"),
        count_if("is_late").alias("late_messages"),
    )
    return output.maintain("health", hourly_counts, ["received_hour"])


def feed_features(
    feed: DataFrame, geolocator: Geolocator, history: DataFrame, output: StreamOutput
) -> RunningStream:
    """Append each new message to ``features`` using :func:`compute_features_from_history`."""
    table = output.append_table(
        "features", StructType.fromDDL(to_ddl(_FEATURED_MESSAGE_COLUMNS))
    )
    static_history = StaticHistory.of(history, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write_batch(
            compute_features_from_history(batch_df, static_history), batch_id
        )

    return output.start(_geolocate_messages(feed, geolocator), append_batch, table)


def feed_scores(
    feed: DataFrame,
    geolocator: Geolocator,
    history: DataFrame,
    model: FraudModel,
    output: StreamOutput,
) -> RunningStream:
    """Score each new message and append the result to ``scores``. The model is not retrained."""
    table = output.append_table("scores", StructType.fromDDL(_SCORES_SCHEMA))
    static_history = StaticHistory.of(history, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores = model.score(
            compute_features_from_history(batch_df, static_history)
        ).selectExpr(
            "message_id",
            KEY,
            f"{LABEL} AS label",
            "score IS NOT NULL AS scored",
            "score",
        )
        table.write_batch(scores, batch_id)

    return output.start(_geolocate_messages(feed, geolocator), append_batch, table)


def compute_features_from_history(
    messages: DataFrame, history: StaticHistory
) -> DataFrame:
    """Compute each geolocated message's features as if it were the only row added to the history.

    Messages for purchases that are already in the history are excluded.
    """

    def build_usage_lookup(key: str) -> Lookup:
        return Lookup.of(history.usage[key].matching(messages))

    with_history_df, existing_keys, *usage_lookups = run_concurrently(
        messages.sparkSession,
        lambda: _with_user_history(messages, history.users),
        lambda: Lookup.of(history.keys.matching(messages)),
        *(partial(build_usage_lookup, key) for key in USAGE_COUNT_COLUMNS),
    )
    new_messages = existing_keys.join_onto(
        checkpoint(with_history_df), [KEY], "left_anti"
    )
    features_df = with_time_features(with_gap_features(new_messages))
    for (key, count_column), lookup in zip(USAGE_COUNT_COLUMNS.items(), usage_lookups):
        incremented_count = when(
            col(key).isNotNull(), coalesce(count_column, lit(0)) + 1
        )
        features_df = lookup.join_onto(features_df, [key]).withColumn(
            count_column, incremented_count
        )
    return features_df.select(*_FEATURED_MESSAGE_COLUMNS)


def _geolocate_messages(feed: DataFrame, geolocator: Geolocator) -> DataFrame:
    return deduplicate_by_key(
        geolocator.locate(filter_valid_purchases(feed)), "message_id"
    )


def _with_user_history(messages: DataFrame, history: UserHistory) -> DataFrame:
    """Add per-user history columns by windowing over the union of messages and historical runs.

    Only the runs contribute to the aggregates, so messages do not affect each other.
    """
    runs = history.around(messages).selectExpr(
        "user_id",
        "last.*",
        "purchases",
        "first.purchase_time AS run_start",
        "last.purchase_time AS run_end",
    )
    user_window = KeyWindow(
        "user_id",
        before={"previous_time": max_aggregate("run_end")},
        whole={
            "past_purchases": total("purchases"),
            "first_time": min_aggregate("run_start"),
            "last_time": max_aggregate("run_end"),
        },
    )
    return (
        with_key_windows(
            messages.unionByName(runs, allowMissingColumns=True),
            PURCHASE_ORDER,
            user_window,
        )
        .filter(col("message_id").isNotNull())
        .withColumns(
            {
                "user_transaction_count": col("past_purchases") + 1,
                "first_time": least("first_time", "purchase_time"),
                "last_time": greatest("last_time", "purchase_time"),
            }
        )
    )
