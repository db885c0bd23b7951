"""Helpers for starting streaming queries that write micro-batches to persisted tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fraudprep.errors import InputError
from fraudprep.operators.checkpoints import checkpoint_with_count
from fraudprep.sources.bucketed import BucketedTable
from fraudprep.sources.folders import list_names
from fraudprep.sources.incremental import AppendTable, UpsertTable, open_table
from fraudprep.sources.versions import PROGRESS

# Duplicates and late rows can arrive at any time, so keys never expire. RocksDB keeps state on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on start, so only one stream may override it at a time.
_START_LOCK = Lock()
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its main output table."""

    query: StreamingQuery
    table: AppendTable

    def drained(self) -> DataFrame:
        """Wait for the query to terminate and return the contents of its output table."""
        self.query.awaitTermination()
        return self.table.read()


@dataclass(frozen=True)
class StreamOutput:
    """The directory for one stream's tables and checkpoint. Reusing it resumes the stream.

    Without a trigger ``interval``, such as ``"1 minute"``, the stream processes the available data
    and stops.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    def read(self, name: str) -> DataFrame:
        """Read an output table as of its last committed batch. Safe from any job at any time."""
        return open_table(self.spark, f"{self.root}/{name}").read()

    def append_table(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/{name}", schema)

    def upsert_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.root}/{name}", schema, keys, newest_by)

    def bucketed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> BucketedTable:
        """Return a history table for this stream, bucketed by ``keys`` for micro-batch lookups."""
        return BucketedTable(self.spark, f"{self.root}/history/{name}", schema, keys)

    def require_history(self, table: AppendTable) -> None:
        """Raise ``InputError`` if ``table`` has committed batches but the history is missing."""
        commits = list_names(self.spark, f"{self.root}/{PROGRESS}/commits")
        committed_ids = range(
            1 + max(map(int, filter(str.isdigit, commits)), default=-1)
        )
        has_results = any(
            version.is_done and version.batch_id in committed_ids
            for version in table.versions()
        )
        if has_results and not list_names(self.spark, f"{self.root}/history"):
            raise InputError(
                f"{self.root} has results without their history; use a new folder"
            )

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        table: AppendTable,
        output_mode: str = "append",
    ) -> RunningStream:
        """Start a query that calls ``batch_handler`` with each non-empty micro-batch and its ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the whole batch once, so state is updated even if the handler skips rows.
            checkpointed_df, row_count = checkpoint_with_count(batch_df)
            if row_count:
                # Stateful queries disable AQE. The handler is stateless, so restore the setting.
                with _override_settings(
                    checkpointed_df.sparkSession,
                    {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)},
                ):
                    batch_handler(checkpointed_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _START_LOCK, _override_settings(
            self.spark, _get_state_store_settings(self.spark)
        ):
            query = writer.option(
                "checkpointLocation", f"{self.root}/{PROGRESS}"
            ).start()
        return RunningStream(query, table)

    def maintain(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> RunningStream:
        """Upsert a streaming aggregate into a table, writing only the groups each batch changes."""
        table = self.upsert_table(name, aggregate_df.schema, keys)
        return self.start(aggregate_df, table.write_batch, table, output_mode="update")


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    return {
        name: spark.conf.get(name, default)
        for name, default in STATE_STORE_DEFAULTS.items()
    }


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
