"""Incremental updates to a saved feature table from feeds, rewriting only the affected rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from fraudprep.operators.checkpoints import checkpoint
from fraudprep.operators.joins import Lookup, join_lookup
from fraudprep.plans.feed import compute_changed_features
from fraudprep.plans.geolocation import Geolocator
from fraudprep.schemas import FEATURED_PURCHASES, KEY, VERSION_ORDER
from fraudprep.sources.incremental import UpsertTable

FEATURE_CHANGE_COLUMNS = {
    **FEATURED_PURCHASES,
    "received_at": "timestamp_ntz",
    "message_id": "bigint",
    "is_located": "boolean",
}


@dataclass(frozen=True)
class IncrementalFeatureTable:
    """A base snapshot ``built`` from the export, merged on read with all later ``changes``.

    Each change records its message version, including tombstones for removed purchases. Applying
    feeds is therefore idempotent and order-independent.
    """

    built: DataFrame
    changes: UpsertTable

    def read(self) -> DataFrame:
        return self._overlaid(self.changes.read()).select(*FEATURED_PURCHASES)

    def apply(self, latest_messages: Lookup, geolocator: Geolocator) -> None:
        """Upsert the rows affected by ``latest_messages`` as a single atomic batch."""
        changes_df = checkpoint(self.changes.read())
        version = struct(*VERSION_ORDER)
        applied_df = changes_df.filter("message_id IS NOT NULL").select(
            KEY, version.alias("applied")
        )
        is_newer = col("applied").isNull() | (version > col("applied"))
        new_messages = Lookup.of(
            latest_messages.table.join(applied_df, KEY, "left")
            .filter(is_newer)
            .drop("applied")
        )
        if new_messages.is_empty:
            return
        updated_df = compute_changed_features(
            self._overlaid(changes_df).drop("is_located"), new_messages, geolocator
        )
        unlocated_df = new_messages.table.join(
            geolocator.locate(new_messages.table).select(KEY), KEY, "left_anti"
        )
        batch_df = updated_df.withColumn("is_located", lit(True)).unionByName(
            unlocated_df.select(KEY, *VERSION_ORDER, lit(False).alias("is_located")),
            allowMissingColumns=True,
        )
        self.changes.write_batch(batch_df, self.changes.next_batch_id())

    def _overlaid(self, changes_df: DataFrame) -> DataFrame:
        unchanged_df = join_lookup(
            self.built, changes_df.select(KEY), [KEY], "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter("is_located"), allowMissingColumns=True
        )
