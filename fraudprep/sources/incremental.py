"""Incrementally updated Parquet tables with exactly-once batch writes.

Each batch is committed under its ID, so a batch replayed after a stream restart is skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, xxhash64
from pyspark.sql.types import StructType

from fraudprep.operators.dedup import top_n_per_key
from fraudprep.operators.joins import Lookup
from fraudprep.settings import COMPACT_AFTER
from fraudprep.sources.tables import create_small_df
from fraudprep.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class AppendTable(VersionedFolder):
    """An append-only table."""

    schema: StructType

    def has_batch(self, batch_id: int) -> bool:
        return any(
            version.is_done and version.batch_id == batch_id
            for version in self.versions()
        )

    def next_batch_id(self) -> int:
        """Return an unused batch ID, for non-streaming writers."""
        return 1 + max(
            (version.batch_id or 0 for version in self.versions()), default=-1
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        if not self.has_batch(batch_id):
            with self.new_version(batch_id) as path:
                df.write.parquet(path)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch; it is empty before the first commit."""
        return self._read(self.live(), self.schema)

    def _read(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key. Each batch writes only the rows it changes.

    Reads return the latest row per key, ordered by the ``newest_by`` columns and then by batch ID.
    Changes are periodically compacted into one version, which keeps reads cheap.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def write_batch(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, and delete the keys listed in ``removed``."""
        changes_df = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        batch_col = (
            lit(batch_id).cast("bigint").alias("_batch", metadata=self._how_to_merge())
        )
        super().write_batch(
            changes_df.select(*self.schema.names, "_removed", batch_col), batch_id
        )
        if len(self.live()) > COMPACT_AFTER.read(self.spark):
            with self.new_version() as path:
                self._current_rows().write.parquet(path)

    def read(self) -> DataFrame:
        return self._current_rows().drop("_batch", "_removed")

    def unmerged(self) -> DataFrame:
        """Read both current and superseded rows. Avoids a shuffle, and suits immutable columns."""
        return super().read()

    def _how_to_merge(self) -> dict[str, list[str]]:
        """Return the merge settings, stored as column metadata for :func:`open_table`."""
        return {"keys": list(self.keys), "newest_by": list(self.newest_by)}

    def _current_rows(self) -> DataFrame:
        versions = self.live()
        stored_schema = StructType([*self.schema]).add("_removed", "boolean")
        stored_schema = stored_schema.add(
            "_batch", "long", metadata=self._how_to_merge()
        )
        df = self._read(versions[:1], stored_schema)
        if versions[1:]:
            df = self._merged(df, self._read(versions[1:], stored_schema))
        return df.filter(~col("_removed"))

    def _merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge in the changes. Unchanged rows skip the shuffle if the changed keys broadcast."""
        latest_first = [*map(desc_nulls_last, self.newest_by), desc("_batch")]
        key_hash = xxhash64(*self.keys).alias("_key_hash")
        changed_keys = Lookup.of(changes_df.select(key_hash))
        if not changed_keys.is_small:
            return top_n_per_key(base_df.union(changes_df), self.keys, latest_first)
        matched_df, unmatched_df = (
            changed_keys.join_onto(
                base_df.select("*", key_hash), ["_key_hash"], how
            ).drop("_key_hash")
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.union(
            top_n_per_key(matched_df.union(changes_df), self.keys, latest_first)
        )


def open_table(spark: SparkSession, root: str) -> AppendTable:
    """Open the table at ``root``, inferring its schema and any merge keys from its files."""
    stored_schema = spark.read.parquet(VersionedFolder(spark, root).current()).schema
    if "_batch" not in stored_schema.names:
        return AppendTable(spark, root, stored_schema)
    schema = StructType(
        [field for field in stored_schema if field.name not in ("_batch", "_removed")]
    )
    return UpsertTable(spark, root, schema, **stored_schema["_batch"].metadata)
