"""An append-only, hash-bucketed table that supports key lookups without a full scan."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from fraudprep.functions.values import is_in_numbers
from fraudprep.operators.checkpoints import checkpoint_with_count
from fraudprep.operators.joins import Lookup
from fraudprep.operators.reshape import union_all
from fraudprep.settings import BUCKET_ROWS, COMPACT_AFTER
from fraudprep.sources.folders import list_names
from fraudprep.sources.incremental import AppendTable
from fraudprep.sources.tables import create_small_df

# Caps the directories per version and the bucket IDs in a query plan. Beyond it, buckets grow.
MAX_BUCKETS = 1 << 16


class _BucketedVersion(NamedTuple):
    """A version's bucket count and its rows, including the ``_bucket`` column."""

    buckets: int
    rows: DataFrame


@dataclass(frozen=True)
class BucketedTable(AppendTable):
    """An append-only table partitioned by the hash bucket of its ``keys``.

    Each version's bucket count is a power of two chosen from its row count, so buckets stay
    small as the table grows. Versions are periodically compacted into one.
    """

    keys: Sequence[str]
    _opened: dict[str, _BucketedVersion] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        if not self.has_batch(batch_id):
            self._write(df, batch_id)
        if len(self.live()) > COMPACT_AFTER.read(self.spark):
            self._write(self.read(), None)

    def read(self) -> DataFrame:
        return self._together([version.rows for version in self._parts()])

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys occur in ``keys_df``. Null keys never match."""
        key_lookup = Lookup.of(keys_df.select(*self.keys).distinct())
        return key_lookup.join_onto(
            self.buckets_of(key_lookup.table), self.keys, "left_semi"
        )

    def buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets that the keys in ``keys_df`` hash to, pruning the rest."""
        versions = self._parts()
        bucket_col = self._bucket(
            max((version.buckets for version in versions), default=1)
        )
        bucket_ids = [
            bucket for (bucket,) in keys_df.select(bucket_col).distinct().collect()
        ]

        def prune_buckets(version: _BucketedVersion) -> DataFrame:
            version_bucket_ids = sorted(
                {bucket % version.buckets for bucket in bucket_ids}
            )
            return version.rows.filter(is_in_numbers("_bucket", version_bucket_ids))

        return self._together(
            [prune_buckets(version) for version in versions if bucket_ids]
        )

    def _bucket(self, num_buckets: int) -> Column:
        # Cast to the table's types, because equal values of different types hash differently.
        key_cols = (col(key).cast(self.schema[key].dataType) for key in self.keys)
        return pmod(xxhash64(*key_cols), lit(num_buckets)).alias("_bucket")

    def _write(self, df: DataFrame, batch_id: int | None) -> None:
        df, row_count = checkpoint_with_count(df.select(*self.schema.names))
        num_buckets = min(
            1 << (row_count // BUCKET_ROWS.read(self.spark)).bit_length(), MAX_BUCKETS
        )
        # Unlike a repartition, rebalancing splits a hot key's bucket across tasks.
        bucketed_df = df.select("*", self._bucket(num_buckets)).hint(
            "rebalance", "_bucket"
        )
        with self.new_version(batch_id) as path:
            bucketed_df.write.partitionBy("_bucket").parquet(f"{path}/{num_buckets}")

    def _parts(self) -> list[_BucketedVersion]:
        """Return the live versions. They are immutable, so their file listings are cached."""
        paths = [version.path for version in self.live()]
        for path in self._opened.keys() - paths:
            del self._opened[path]
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("_bucket", "long")
        )
        for path in paths - self._opened.keys():
            (num_buckets,) = list_names(self.spark, path, only_folders=True)
            self._opened[path] = _BucketedVersion(
                int(num_buckets), reader.parquet(f"{path}/{num_buckets}")
            )
        return [self._opened[path] for path in paths]

    def _together(self, dfs: list[DataFrame]) -> DataFrame:
        if not dfs:
            return create_small_df(self.spark, [], self.schema)
        return union_all(dfs).drop("_bucket")
