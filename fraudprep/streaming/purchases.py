"""Streaming jobs for raw purchases.

No job uses a watermark: each purchase is processed exactly once by event time, even if it is late
or duplicated. Results therefore do not depend on arrival order, batch boundaries or restarts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, inline, lit
from pyspark.sql.types import StructType

from fraudprep.operators.dedup import deduplicate_by_key
from fraudprep.operators.reshape import unpivot_as_strings
from fraudprep.plans.cleaning import get_rejected_purchases, filter_valid_purchases
from fraudprep.plans.features import PURCHASE_ORDER, gap_hours
from fraudprep.plans.fraud_rates import fraud_rate_aggs
from fraudprep.plans.geolocation import Geolocator
from fraudprep.plans.velocity import with_previous_purchase
from fraudprep.schemas import ENTITY_KEYS, KEY, LABEL
from fraudprep.streaming.history import UserHistory
from fraudprep.streaming.runner import RunningStream, StreamOutput

_GAPS_SCHEMA = """txn_id bigint, user_id bigint, purchase_time timestamp_ntz, ip_int bigint,
    previous_txn_id bigint, time_diff_prev_purchase_hours double"""


def clean_and_geolocate(
    raw_df: DataFrame, geolocator: Geolocator, output: StreamOutput
) -> RunningStream:
    """Append valid, geolocated purchases to ``purchases`` and invalid ones to ``quarantine``."""

    def geolocate_valid(df: DataFrame) -> DataFrame:
        return geolocator.locate(filter_valid_purchases(df)).drop("ip_int")

    table = output.append_table("purchases", geolocate_valid(raw_df).schema)
    quarantine = output.append_table(
        "quarantine", get_rejected_purchases(raw_df).schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.write_batch(get_rejected_purchases(batch_df), batch_id)
        table.write_batch(geolocate_valid(batch_df), batch_id)

    return output.start(deduplicate_by_key(raw_df, KEY), append_batch, table)


def daily_class_balance(
    raw_df: DataFrame, geolocator: Geolocator, output: StreamOutput
) -> RunningStream:
    """Maintain the purchase count, fraud count and fraud rate per date and country."""
    date = col("purchase_time").cast("date").alias("purchase_date")
    purchases = _deduplicate_purchases(
        geolocator.locate(filter_valid_purchases(raw_df)), date, "country", LABEL
    )
    keys = ["purchase_date", "country"]
    return output.maintain(
        "balance", purchases.groupBy(*keys).agg(*fraud_rate_aggs()), keys
    )


def usage_counts(
    raw_df: DataFrame, geolocator: Geolocator, output: StreamOutput
) -> RunningStream:
    """Maintain the purchase count and latest purchase time per user, device and IP address."""
    geolocated_df = geolocator.locate(filter_valid_purchases(raw_df))
    purchases = _deduplicate_purchases(
        geolocated_df, "purchase_time", *ENTITY_KEYS.values()
    )
    keys = ["key_kind", "key_value"]
    counts = (
        unpivot_as_strings(purchases, ["purchase_time"], ENTITY_KEYS.values(), *keys)
        .filter(col("key_value").isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("usage_count"), F.max("purchase_time").alias("last_seen"))
    )
    return output.maintain("counts", counts, keys)


def user_gaps(
    raw_df: DataFrame, geolocator: Geolocator, output: StreamOutput
) -> RunningStream:
    """Maintain the time gap between each purchase and the same user's previous purchase.

    A late purchase also updates the gap of the purchase that follows it. History is persisted in
    tables, so a user's purchases never have to fit into a single state store entry.
    """
    geolocated_df = geolocator.locate(filter_valid_purchases(raw_df)).filter(
        col("user_id").isNotNull()
    )
    incoming_df = deduplicate_by_key(
        geolocated_df.select("user_id", *PURCHASE_ORDER), KEY
    )
    history = UserHistory(output, incoming_df)
    table = output.upsert_table("gaps", StructType.fromDDL(_GAPS_SCHEMA), [KEY])
    output.require_history(table)

    def upsert_gaps(batch_df: DataFrame, batch_id: int) -> None:
        run_boundaries = inline(array_distinct(array("first", "last")))
        history_df = history.around(batch_df).select("user_id", run_boundaries)
        combined_df = batch_df.withColumn("is_new", lit(True)).unionByName(
            history_df.withColumn("is_new", lit(False))
        )
        changed_df = with_previous_purchase(combined_df, "is_new").filter(
            "is_new OR previous.is_new"
        )
        gaps = changed_df.withColumns(
            {
                "previous_txn_id": col("previous.txn_id"),
                "time_diff_prev_purchase_hours": gap_hours(
                    col("previous.purchase_time")
                ),
            }
        )
        table.write_batch(gaps.select(table.schema.names), batch_id)
        # Update the history last, so it never contains a batch whose gaps have not been written.
        history.add(batch_df, batch_id)

    return output.start(incoming_df, upsert_gaps, table)


def _deduplicate_purchases(purchases: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the purchase key and the given columns, keeping the first occurrence of each key."""
    return deduplicate_by_key(purchases.select(KEY, *columns), KEY)
