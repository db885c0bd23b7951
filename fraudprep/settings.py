"""Size thresholds that select an execution strategy. They never change an exact result.

Each is read from the session config, so ``--conf spark.fraudprep.sliceRows=500000`` overrides it.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config entry with a default value."""

    name: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = IntSetting("spark.fraudprep.broadcastBytes", 32 * 1024 * 1024)

# Maximum rows of a single key that one task sorts. Hot keys above this are split into slices.
SLICE_ROWS = IntSetting("spark.fraudprep.sliceRows", 100_000)

# Target vectors per cell in the neighbour search. High-dimensional vectors use larger cells.
CELL_ROWS = IntSetting("spark.fraudprep.cellRows", 8192)

# Approximate maximum number of vectors that a task reads and caches when fitting a classifier.
FIT_ROWS = IntSetting("spark.fraudprep.fitRows", 250_000)

# Maximum input size per streaming micro-batch.
BATCH_BYTES = IntSetting("spark.fraudprep.batchBytes", 8 * 1024**3)

# Approximate maximum number of rows per hash bucket in a stream's history table.
BUCKET_ROWS = IntSetting("spark.fraudprep.bucketRows", 250_000)

# Upsert tables and stream history tables are compacted after this many batches.
COMPACT_AFTER = IntSetting("spark.fraudprep.compactAfter", 32)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
