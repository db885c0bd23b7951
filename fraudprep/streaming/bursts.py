"""Alerts for devices on which several users make purchases in quick succession."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lit, when
from pyspark.sql.types import StructType

from fraudprep.functions.times import interval, time_bucket
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.dedup import deduplicate_by_key
from fraudprep.operators.joins import Lookup
from fraudprep.plans.cleaning import filter_valid_purchases
from fraudprep.plans.fraud_rates import fraud_count_aggs
from fraudprep.schemas import KEY, LABEL
from fraudprep.session import run_concurrently
from fraudprep.streaming.runner import RunningStream, StreamOutput

BURST_GAP = timedelta(minutes=30)
MIN_BURST_USERS = 3

_INPUT_COLUMNS = ("device_id", "user_id", "purchase_time", LABEL)
_DEVICE_SLOT_KEY = ("device_id", "slot")
_BURSTS_SCHEMA = """device_id string, first_purchase_time timestamp_ntz,
    last_purchase_time timestamp_ntz, purchases bigint, user_count bigint, fraud_purchases bigint"""


def device_bursts(raw_df: DataFrame, output: StreamOutput) -> RunningStream:
    """Sessionize purchases by device, and maintain an alert for each burst with several users.

    Each micro-batch is aggregated by device, time slot and user. The affected bursts are then
    recomputed from those aggregates, because a late-arriving row can merge two bursts. A batch
    reads only the time spans of its own devices and the aggregates of the affected bursts.
    """
    with_device_df = filter_valid_purchases(raw_df).filter(col("device_id").isNotNull())
    purchases_df = deduplicate_by_key(with_device_df.select(KEY, *_INPUT_COLUMNS), KEY)
    activity_table = output.bucketed_table(
        "activity", _aggregate_user_activity(purchases_df).schema, _DEVICE_SLOT_KEY
    )
    spans_table = output.bucketed_table(
        "spans", _aggregate_slot_spans(purchases_df).schema, ["device_id"]
    )
    alert_keys = ["device_id", "first_purchase_time"]
    alerts_table = output.upsert_table(
        "alerts", StructType.fromDDL(_BURSTS_SCHEMA), alert_keys
    )
    output.require_history(alerts_table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            output.spark,
            lambda: activity_table.write_batch(
                _aggregate_user_activity(batch_df), batch_id
            ),
            lambda: spans_table.write_batch(_aggregate_slot_spans(batch_df), batch_id),
        )
        device_spans_df = checkpoint(spans_table.matching(batch_df))
        affected_slots = Lookup.of(
            _find_affected_burst_slots(device_spans_df, batch_df)
        )
        activity_df = affected_slots.join_onto(
            activity_table.matching(affected_slots.table), _DEVICE_SLOT_KEY, "inner"
        )
        current_alerts = Lookup.of(_build_alerts(activity_df))
        # Bursts only grow, so a stale alert's start time matches a later span of a current burst.
        later_spans_df = affected_slots.join_onto(
            device_spans_df, _DEVICE_SLOT_KEY, "inner"
        ).filter("first > first_purchase_time")
        stale_keys_df = current_alerts.join_onto(
            later_spans_df, alert_keys, "left_semi"
        ).select("device_id", "first")
        alerts_table.write_batch(
            current_alerts.table,
            batch_id,
            removed=stale_keys_df.distinct().toDF(*alert_keys),
        )

    return output.start(purchases_df, process_batch, alerts_table)


def _burst_slot(time_col: str) -> Column:
    """Bucket timestamps into slots of ``BURST_GAP``, so that a slot never spans two bursts."""
    return time_bucket(col(time_col), BURST_GAP)


def _aggregate_by_slot(
    purchases_df: DataFrame, extra_keys: list[str], aggs: list[Column]
) -> DataFrame:
    first_time = F.min("purchase_time").alias("first")
    last_time = F.max("purchase_time").alias("last")
    with_slot_df = purchases_df.withColumn("slot", _burst_slot("purchase_time"))
    return with_slot_df.groupBy(*_DEVICE_SLOT_KEY, *extra_keys).agg(
        first_time, last_time, *aggs
    )


def _aggregate_slot_spans(purchases_df: DataFrame) -> DataFrame:
    return _aggregate_by_slot(purchases_df, [], [])


def _aggregate_user_activity(purchases_df: DataFrame) -> DataFrame:
    return _aggregate_by_slot(purchases_df, ["user_id"], fraud_count_aggs())


def _find_affected_burst_slots(spans_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the slots and ``first_purchase_time`` of every burst containing a row of the batch."""
    batch_slots_df = batch_df.select(
        "device_id", _burst_slot("purchase_time").alias("slot")
    )
    # Skew is bounded in these windows: a device has at most 48 slots a day, whatever its volume.
    device_window = Window.partitionBy("device_id").orderBy("slot")
    burst_window = Window.partitionBy("device_id", "first_purchase_time")
    continues_burst = col("first") - lag("last").over(device_window) <= interval(
        BURST_GAP
    )
    return (
        spans_df.unionByName(
            batch_slots_df.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .groupBy(*_DEVICE_SLOT_KEY)
        .agg(F.min("first"), F.max("last"), F.max("is_new"))
        .toDF(*_DEVICE_SLOT_KEY, "first", "last", "is_new")
        .withColumn("start", when(continues_burst, None).otherwise(col("first")))
        .withColumn("first_purchase_time", F.max("start").over(device_window))
        .withColumn("is_touched", F.max("is_new").over(burst_window))
        .filter("is_touched")
        .select(*_DEVICE_SLOT_KEY, "first_purchase_time")
    )


def _build_alerts(activity_df: DataFrame) -> DataFrame:
    return (
        activity_df.groupBy("device_id", "first_purchase_time")
        .agg(
            F.max("last").alias("last_purchase_time"),
            F.sum("purchases").alias("purchases"),
            count_distinct("user_id").alias("user_count"),
            F.sum("fraud_purchases").alias("fraud_purchases"),
        )
        .filter(col("user_count") >= MIN_BURST_USERS)
    )
