"""Purchase history, stored in bucketed tables so each micro-batch reads only what it needs."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fraudprep.functions.times import time_bucket
from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.joins import join_lookup
from fraudprep.plans.features import PURCHASE_ORDER, USAGE_COUNT_COLUMNS, with_ip_int
from fraudprep.schemas import KEY
from fraudprep.session import map_concurrently, run_concurrently
from fraudprep.sources.bucketed import BucketedTable
from fraudprep.streaming.runner import StreamOutput

SLOT_DURATION = timedelta(minutes=10)

_USER_SLOT_KEY = ("user_id", "slot")


class UserHistory:
    """Per-user purchase history, stored as time slot summaries and as individual purchases.

    Individual purchases are read only for slots that an incoming purchase falls into.
    ``template_df`` is any batch or streaming DataFrame with ``user_id`` and the ``PURCHASE_ORDER``
    columns; only its schema is used.
    """

    def __init__(self, output: StreamOutput, template_df: DataFrame):
        self._spark = output.spark
        slotted_df = _assign_slots(template_df)
        self._slots = output.bucketed_table(
            "user_slots", _summarize_by_slot(slotted_df).schema, ["user_id"]
        )
        self._singles = output.bucketed_table(
            "user_purchases", slotted_df.schema, _USER_SLOT_KEY
        )

    def add(self, purchases: DataFrame, batch_id: int) -> None:
        """Write the purchases to the history. Idempotent for a given batch."""
        slotted_df = _assign_slots(purchases)
        run_concurrently(
            self._spark,
            lambda: self._singles.write_batch(slotted_df, batch_id),
            lambda: self._slots.write_batch(_summarize_by_slot(slotted_df), batch_id),
        )

    def around(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming users' history as runs of purchases that no incoming row splits.

        Each run has ``user_id``, a ``purchases`` count, and its ``first`` and ``last`` purchase as
        structs of the ``PURCHASE_ORDER`` columns. A slot with no incoming row is a single run, so
        the amount read for a very active user is bounded by the time range of their history.
        """
        incoming_slots = (
            _assign_slots(incoming_df)
            .select(*_USER_SLOT_KEY, lit(True).alias("is_split"))
            .distinct()
        )
        slots = checkpoint(
            join_lookup(
                _merged(self._slots.matching(incoming_df)),
                incoming_slots,
                _USER_SLOT_KEY,
            )
        )
        single_runs = _to_single_purchase_runs(
            self._singles.matching(slots.filter("is_split"))
        )
        return (
            slots.filter("is_split IS NULL")
            .drop("is_split")
            .unionByName(single_runs)
            .drop("slot")
        )


@dataclass(frozen=True)
class StaticHistory:
    """A feature table snapshot: user history, purchase keys, and device and IP usage counts."""

    users: UserHistory
    keys: BucketedTable
    usage: dict[str, BucketedTable]

    @classmethod
    def of(cls, features: DataFrame, output: StreamOutput) -> Self:
        """Build the history tables from ``features``.

        ``features`` is read only on the stream's first start and must not change afterwards.
        """

        def write_lookup_table(key: str) -> BucketedTable:
            lookup_df = features.select(key).dropna()
            if key in USAGE_COUNT_COLUMNS:
                lookup_df = lookup_df.groupBy(key).agg(
                    count("*").alias(USAGE_COUNT_COLUMNS[key])
                )
            table = output.bucketed_table(key, lookup_df.schema, [key])
            table.write_batch(lookup_df, batch_id=0)
            return table

        purchases = with_ip_int(features)
        user_history = UserHistory(output, purchases)
        user_history.add(purchases, batch_id=0)
        key_table, *usage_tables = map_concurrently(
            output.spark, write_lookup_table, [KEY, *USAGE_COUNT_COLUMNS]
        )
        return cls(
            user_history, key_table, dict(zip(USAGE_COUNT_COLUMNS, usage_tables))
        )


def _assign_slots(purchases: DataFrame) -> DataFrame:
    slot = time_bucket(col("purchase_time"), SLOT_DURATION).alias("slot")
    return purchases.filter("user_id IS NOT NULL").select(
        "user_id", slot, *PURCHASE_ORDER
    )


def _to_single_purchase_runs(slotted_df: DataFrame) -> DataFrame:
    sort_key = f"struct({', '.join(PURCHASE_ORDER)})"
    return slotted_df.selectExpr(
        *_USER_SLOT_KEY, "1L AS purchases", f"{sort_key} first", f"{sort_key} last"
    )


def _merged(runs: DataFrame) -> DataFrame:
    aggs = F.sum("purchases"), F.min("first"), F.max("last")
    return runs.groupBy(*_USER_SLOT_KEY).agg(*aggs).toDF(*runs.columns)


def _summarize_by_slot(slotted_df: DataFrame) -> DataFrame:
    return _merged(_to_single_purchase_runs(slotted_df))
